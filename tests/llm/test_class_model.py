"""Test the class-based bigram model against a pure Python reference and on held-out text."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import queries, word_classes
from quotelake.llm.class_model import score_texts, train_class_model
from quotelake.llm.word_classes import Clustering, compute_move_gains
from tests.llm.support import documents, read_document_texts
from tests.support import assert_same_rows, values

END_TOKEN = b""
PARTS_OF_SPEECH = (
    ["the", "one", "any"],
    ["cat", "dog", "owl", "elk"],
    ["sees", "bit", "heard"],
)


def tokens(text):
    return [
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        END_TOKEN,
    ]


def compute_expected_base_columns(text, counts):
    doc_tokens = tokens(text)
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    base_score = sum(
        math.log10((counts[token] + 0.5) / denominator) for token in doc_tokens
    )
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        pytest.approx(base_score, rel=1e-11),
    )


def class_of(model, token):
    if token == END_TOKEN:
        return model.clustering.class_of[-1]
    token_array = pa.array([token])
    return model.clustering.class_of[
        model.frequent.sequence(token_array, model.frequent.ranks(token_array), [1])[0]
    ]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    sentences = [
        " ".join(rng.choice(pos_words) for pos_words in PARTS_OF_SPEECH * 4)
        for _ in range(150)
    ]
    return [
        *sentences,
        None,
        "",
        " \t\x0b",
        "The CAT École ÉCOLE a b rarely",
        sentences[0],
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    train_df = documents(spark, enumerate(training))
    return train_class_model(
        train_df, classes=4, words_alone=10, min_count_alone=2, words_in_tasks=10
    )


def test_move_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(0)
    bigram_counts, classes = rng.integers(0, 9, (7, 7)).astype(float), rng.integers(
        0, 3, 7
    )
    bigram_counts += bigram_counts.T

    def compute_log_likelihood(assignments):
        one_hot = np.eye(3)[assignments]
        return Clustering(
            assignments, one_hot.T @ bigram_counts @ one_hot
        ).log_likelihood()

    one_hot = np.eye(3)[classes]
    for unit, current_class in enumerate(classes):
        contexts = (
            bigram_counts[:, unit] @ one_hot,
            bigram_counts[unit] @ one_hot,
            bigram_counts[unit, unit],
        )
        new_log_likelihoods = [
            compute_log_likelihood(np.where(np.arange(7) == unit, target, classes))
            for target in range(3)
        ]
        assert compute_move_gains(
            one_hot.T @ bigram_counts @ one_hot, current_class, *contexts
        ) == pytest.approx(new_log_likelihoods - compute_log_likelihood(classes))


def test_parts_of_speech_get_disjoint_classes(model):
    classes_by_pos = [
        {class_of(model, word.encode()) for word in pos_words}
        for pos_words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes_by_pos)) == len(set.union(*classes_by_pos))
    assert model.transitions().sum(1) == pytest.approx(1)


def test_scores_match_reference_including_edge_cases(spark, training, model):
    counts = Counter(token for text in training for token in tokens(text))
    classes = {
        token: class_of(model, token) for token in [*counts, b"unseen", b"z" * 100_000]
    }
    class_bigram_counts = Counter(
        pair
        for text in training
        for pair in pairwise(classes[token] for token in [END_TOKEN, *tokens(text)])
    )
    assert {
        index: count for index, count in np.ndenumerate(model.clustering.pairs) if count
    } == class_bigram_counts

    def compute_expected_score(text):
        log_prob = 0
        for prev_token, token in pairwise([END_TOKEN, *tokens(text)]):
            class_total = (
                sum(
                    count + 0.5
                    for other, count in counts.items()
                    if classes[other] == classes[token]
                )
                + 0.5
            )
            emission_prob = (
                1 if token == END_TOKEN else (counts[token] + 0.5) / class_total
            )
            log_prob += math.log10(
                model.transitions()[classes[prev_token], classes[token]] * emission_prob
            )
        return pytest.approx(log_prob, rel=1e-11)

    long_text = "the elk bit rarely " * 2000 + "z" * 100_000
    rows = [
        (None, "the cat"),
        (1, None),
        (2, ""),
        *[(3, "École unseen RARELY unseen")] * 2,
        (4, long_text),
    ]
    scored_df = score_texts(documents(spark, rows), model).drop("perplexity")
    assert values(scored_df) == [
        (
            doc_id,
            *compute_expected_base_columns(text, counts),
            compute_expected_score(text),
        )
        for doc_id, text in rows
    ]


def test_model_is_independent_of_partitioning_salting_and_task_vocab_size(
    spark, training, model, monkeypatch
):
    monkeypatch.setattr(word_classes, "HOT_UNIT_SHARE", 2)
    train_df = documents(spark, enumerate(training)).repartition(5)
    retrained_model = train_class_model(
        train_df, classes=4, words_alone=10, min_count_alone=2
    )
    assert all(map(np.array_equal, retrained_model.clustering, model.clustering))
    assert_same_rows(
        score_texts(train_df, retrained_model), score_texts(train_df, model)
    )


def test_score_depends_on_word_order(spark, model):
    docs_df = documents(
        spark, [(1, "the cat sees one dog bit"), (2, "sees cat the bit dog one")]
    )
    scores = values(score_texts(docs_df, model), "doc_id", "base_score", "score")
    (_, base_score, grammatical_score), (_, scrambled_base_score, scrambled_score) = (
        scores
    )
    assert base_score == pytest.approx(scrambled_base_score)
    assert scrambled_score < base_score < grammatical_score


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert values(score_texts(empty_df, model)) == []
    scored_row = score_texts(
        documents(spark, [(1, "a b")]), train_class_model(empty_df, sweeps=1)
    ).first()
    assert (scored_row.n_tokens, scored_row.n_known, scored_row.base_score) == (
        3,
        0,
        pytest.approx(0),
    )
    assert -math.inf < scored_row.score < 0


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    texts = read_document_texts(sample_dir)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    rows = queries.class_model_scores(spark, sample_dir).collect()
    actual = {row.doc_id: (row.n_tokens, row.n_known, row.base_score) for row in rows}
    assert actual == {
        doc_id: compute_expected_base_columns(text, counts)
        for doc_id, text in texts.items()
    }
    assert {row.train_tokens for row in rows} == {counts.total()}
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
