"""Test source mixing: per-source targets, block packing and proportional scheduling."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from quotelake.llm import queries
from quotelake.llm.mixing import mix_sources, assign_cyclic_weights
from tests.llm.support import documents, read_document_texts
from tests.support import get_executed_plan, settings, values


def compute_expected_targets(sizes):
    """Allocate the budget by weight, repeatedly capping sources at their limit and redistributing the rest."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_targets_met(rows):
    sizes, sampled_word_counts = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_word_counts[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert all(
        row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        for row in rows
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(sampled_word_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["hot"] * 120 + ["Zulu", "é", "\U0001f600", "￮", "", None] * 15
    base_rows = [
        (doc_id, "w\t" * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (900, None, "blank"),
        (901, " ", "hot"),
        (902, "w " * 3000, "hot"),
        base_rows[0],
        (None, "w", "x"),
    ]
    return base_rows + edge_case_rows


def mix_with_small_blocks(rows):
    return mix_sources(
        rows, assign_cyclic_weights(5, 2, 1), budget=1.5, max_epochs=2, block_words=16
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_with_small_blocks(documents(spark, rows))


@pytest.fixture(scope="module")
def spans(mix):
    return mix.spans.orderBy("slot", "position").collect()


def test_each_source_meets_its_target(mix, rows):
    allocation_rows = mix.taken().collect()
    expected_sizes = {
        (doc_id, len((text or "").split()))
        for doc_id, text, _ in rows
        if doc_id is not None
    }
    assert sorted((row.doc_id, row.size) for row in allocation_rows) == sorted(
        expected_sizes
    )
    assert_targets_met(allocation_rows)


def test_blocks_are_full_except_last_per_source_and_do_not_overlap_within_epoch(spans):
    block_sizes = defaultdict(Counter)
    word_usage_counts = Counter()
    for span in spans:
        assert span.position == block_sizes[span.source][span.slot]
        block_sizes[span.source][span.slot] += span.n_words
        word_usage_counts.update(
            (span.doc_id, span.epoch, span.first_word + offset)
            for offset in range(span.n_words)
        )
    assert {
        size for blocks in block_sizes.values() for size in list(blocks.values())[:-1]
    } == {16}
    assert set(word_usage_counts.values()) == {1}


def test_every_schedule_prefix_preserves_source_proportions(spans):
    schedule = list({span.slot: span.source for span in spans}.values())
    totals = Counter(schedule)
    prefix_counts = Counter()
    for prefix_length, source in enumerate(schedule, 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[other] - prefix_length * total / len(schedule)) < 4
            for other, total in totals.items()
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, rows, spans):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_mix = mix_with_small_blocks(
            documents(spark, rows[::-1]).repartition(5)
        )
        assert repartitioned_mix.spans.orderBy("slot", "position").collect() == spans


def test_whole_documents_are_repeated_by_rounded_epoch_count(spark, mix, rows, spans):
    sampled_word_counts = Counter()
    texts = {doc_id: text for doc_id, text, _ in rows}
    for span in spans:
        sampled_word_counts[span.doc_id] += span.n_words
    whole_docs_df = mix.whole_documents()
    assert whole_docs_df.columns == documents(spark, []).columns
    expected = Counter(
        {
            (doc_id, texts[doc_id]): int(count / len(texts[doc_id].split()) + 0.5)
            for doc_id, count in sampled_word_counts.items()
        }
    )
    assert Counter(values(whole_docs_df, "doc_id", "text")) == +expected


def test_skips_null_weight_sources_and_caps_budget_at_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c d e", "y")])
    mix = mix_sources(
        docs_df, expr("IF(source = 'x', 1, NULL)"), budget=9, max_epochs=3
    )
    assert values(mix.taken(), "doc_id", "taken") == [(1, 6), (2, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    allocation_df = mix_with_small_blocks(documents(spark, rows)).taken()
    assert values(allocation_df, "doc_id", "target", "taken") == [
        (doc_id, 0.0, 0) for doc_id, *_ in rows
    ]


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed_df))
    rows = mixed_df.collect()
    expected_sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    assert {row.doc_id: row.size for row in rows} == expected_sizes
    assert_targets_met(rows)
