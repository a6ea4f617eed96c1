"""Test maximal scoring segments against brute force, and toxicity scoring on synthetic and held-out documents."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotelake.llm import queries
from quotelake.llm.corpus import read_labels
from quotelake.llm.segments import find_maximal_segments
from quotelake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import documents, words
from tests.support import get_executed_plan, make_df, values

# Nonsense words used as placeholders for real insults.
INSULTS = ["grumbo", "snarfle", "blörg", "zonk"]
NEUTRAL_WORDS = words(random.Random(7), 3000)


def generate_text(rng, num_neutral, num_insults=0):
    tokens = rng.choices(NEUTRAL_WORDS, k=num_neutral) + rng.choices(
        INSULTS, k=num_insults
    )
    return " ".join(rng.sample(tokens, len(tokens)))


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def find_max_scoring_segments(scores, offset=0):
    """Find the shortest highest-scoring segment by brute force, then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    best = (offset + start, offset + end - 1, total)
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best,
        *find_max_scoring_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-6, 5), max_size=25))
def test_finds_all_maximal_segments(scores):
    positive_steps = [
        (n, total - score, total)
        for n, (score, total) in enumerate(zip(scores, accumulate(scores)))
        if score > 0
    ]
    segments = find_maximal_segments(step[1:] for step in positive_steps)
    assert [
        (positive_steps[s.first][0], positive_steps[s.last][0], s.after - s.before)
        for s in segments
    ] == find_max_scoring_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [(n, generate_text(rng, 100, 3 * (n % 5 == 0))) for n in range(600)] + [
        (600, None),
        (601, ""),
        (None, "zonk"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 0),
        (600, 0),
        (601, None),
        (None, 1),
        (1, 7),
        (999, 1),
    ]
    near_duplicates = [
        (n, f"{rows[0][1]} {generate_text(rng, n % 4)}") for n in range(1000, 1300)
    ]
    return train_toxicity_model(
        documents(spark, rows + near_duplicates),
        make_labels_df(spark, labels + [(n, 1) for n, _ in near_duplicates]),
    )


def test_lexicon_contains_insults_but_not_neutral_words_from_duplicated_toxic_text(
    model,
):
    assert (
        set(model.lexicon.words[:4].to_pylist()) == set(INSULTS)
        and len(model.lexicon.words) < 8
    )
    assert model.lexicon.others < 0 < model.lexicon.log_odds[:, :4].min()


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(9)
    passages = ["GRUMBO, you snarfle... BLÖRG", "zonk zonk “grumbo” zonk"]
    text = f"😀é {generate_text(rng, 50_000)} {passages[0]}! {generate_text(rng, 50_000)} ({passages[1]})"
    scored = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [
        text[passage.start : passage.end] for passage in scored.passages
    ] == passages
    assert scored.score >= 0.7


def test_scores_edge_case_rows_and_drops_only_toxic_rows_in_one_pass(spark, model):
    rng = random.Random(10)
    clean_rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "?!"),
        *[(4, generate_text(rng, 80))] * 2,
    ]
    docs_df = documents(spark, [*clean_rows, (5, generate_text(rng, 80, 3))])
    scores = values(score_toxicity(docs_df, model), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if 0 < score < 0.1] == [
        doc_id for doc_id, _ in clean_rows
    ]
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and values(filtered_df, "doc_id", "text") == clean_rows
    )
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert values(score_toxicity(documents(spark, []), model)) == []


@pytest.fixture(scope="module")
def inflected_model(spark):
    """Train on fake insults: "wörzl" never repeats a suffix, and "plinkless" shares a prefix with clean words."""
    rng = random.Random(11)
    inflected = [
        " ".join(f"wörzl{suffix}" for suffix in words(rng, 4)) for _ in range(20)
    ]
    phrases = (
        inflected
        + ["plinkless you plinkless"] * 20
        + ["plink plinky plinks"] * 60
        + [""] * 200
    )
    rows = [
        (n, f"{generate_text(rng, 100)} {phrase}") for n, phrase in enumerate(phrases)
    ]
    rows.append((-1, " ".join(f"lonely{suffix}" for suffix in words(rng, 50))))
    return train_toxicity_model(
        documents(spark, rows),
        make_labels_df(spark, [(n, int(n < 40)) for n, _ in rows]),
    )


def test_flags_unseen_inflections_but_not_clean_words_with_same_prefix(
    spark, inflected_model
):
    rng = random.Random(12)
    phrases = [
        "Wörzle, wörzlen, WÖRZLES",
        "plinkless and plinkless",
        "plink plinky plinked",
        "lonelya lonelyb lonelyc",
    ]
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(rng, 100)} {phrase}")
            for n, phrase in enumerate(phrases)
        ],
    )
    assert values(drop_toxic(docs_df, inflected_model), "doc_id") == [(2,), (3,)]


def test_training_examples_use_leave_one_out_stem_scores(inflected_model):
    forms = pa.array(["wörzla", "wörzla", "wörzla", "wörzlb", "wörzlc"])
    baseline_score, one_form_score, *three_form_scores = inflected_model.lexicon.scores(
        np.array([0, 1, 2, 2, 2]), forms, np.array([0, 1, 1])
    )
    assert (
        baseline_score > one_form_score > three_form_scores[0] > 0
        and len(set(three_form_scores)) == 1
    )


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)], [(1, 0), (2, 0)]])
def test_drops_nothing_unless_trained_on_both_classes(spark, known):
    docs_df = documents(spark, [(1, "zonk zonk"), (2, "zonk")])
    assert (
        drop_toxic(
            docs_df, train_toxicity_model(docs_df, make_labels_df(spark, known))
        ).count()
        == 2
    )


def test_toxicity_scores_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir)
    outcomes = values(
        scores_df.join(read_labels(spark, large_dir), "doc_id").filter("held_out"),
        "toxic",
        "predicted",
    )
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.95 * (true_positives + outcomes.count((0, 1)))
    # One in sixteen sample texts labelled toxic contains no toxic word, which caps recall for any model.
    assert true_positives > 0.9 * (true_positives + outcomes.count((1, 0)))
