"""Mix sources to target weights on a low-discrepancy schedule, using only built-in functions.

Each source's documents are shuffled, concatenated once per epoch, and split into blocks with a fixed word count. The
slots of the mix are mapped to van der Corput points, and the points to sources by cumulative weight, so that every
contiguous range of slots approximates the target proportions. A source's n-th slot gets its n-th block.

Only ids and sizes are shuffled. No window spans a whole source, and sources stay in a DataFrame, so there can be any
number of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from quotelake.functions.values import array_literal
from quotelake.llm.corpus import deduplicate_by_id
from quotelake.llm.spans import quoted
from quotelake.llm.words import WORD_PATTERN
from quotelake.operators.skew import join_lookup
from quotelake.session import materialize, shuffle_partitions, workspace


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``documents``.

    ``sizes`` has one row per ``doc_id`` with its ``size``, ``source``, ``source_size`` and the source's ``target``.
    ``spans`` is the mix itself, to be read in order of ``slot`` and ``position``. Each row selects ``n_words`` words
    of ``doc_id`` starting at ``first_word``, in the given ``epoch`` of its source. Slot numbers may have gaps.
    """

    documents: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, the number of words sampled from each document, including repeats."""
        totals = self.spans.groupBy("doc_id").agg(expr("sum(n_words) AS taken"))
        return self.sizes.join(totals, "doc_id", "left").fillna({"taken": 0})

    def whole_documents(self) -> DataFrame:
        """Return whole documents, once per epoch sampled. A source's last one counts if at least half is sampled."""
        copies = (
            self.taken()
            .filter("taken > 0")
            .selectExpr("doc_id", "int(round(taken / size)) AS copies")
        )
        rows = self.documents.select("doc_id", struct("*").alias("row")).join(
            copies.filter("copies > 0"), "doc_id"
        )
        return rows.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def assign_cyclic_weights(*weights: float) -> Column:
    """Assign the weights to sources round-robin, in code point order with the null source last."""
    return expr(
        f"{array_literal(map(float, weights))}[int(source_no % {len(weights)})]"
    )


def _add_offset(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    group_cols: Sequence[str],
    bucket_expr: str,
    order_by: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value_expr`` within each group, ordered by ``order_by``.

    ``bucket_expr`` must be non-decreasing in that order. Each bucket is summed separately, then offset by the total
    of the preceding buckets.
    """
    keys = [*group_cols, "_stretch"]
    bucketed = df.selectExpr("*", f"{bucket_expr} AS _stretch")
    totals = bucketed.groupBy(*keys).agg(expr(f"sum({value_expr}) AS _total"))
    window_spec = f"{'PARTITION BY ' + ', '.join(group_cols) if group_cols else ''} ORDER BY _stretch"
    bucket_offsets = totals.selectExpr(
        *keys, f"sum(_total) OVER ({window_spec}) - _total AS _earlier"
    )
    running_sum = f"sum({value_expr}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return bucketed.join(bucket_offsets, keys).selectExpr(
        *df.columns, f"_earlier + {running_sum} - {value_expr} AS {output_col}"
    )


def _allocate_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Return the words per unit of weight, redistributing the budget until no source exceeds its cap (water-filling)."""
    level = 0.0
    while True:
        is_capped = f"{max_epochs} * source_size <= {level!r}D * weight"
        remaining_budget = f"{budget!r}D * sum(source_size) - sum(IF({is_capped}, {max_epochs} * source_size, 0))"
        (next_level,) = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-14):
            return level
        level = next_level


def _schedule_blocks(sources: DataFrame, bucket_bits: int) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block`` of that source.

    Cumulative weights are measured in blocks. The first 2**n van der Corput points (the bit-reversed slot numbers)
    are a permutation of range(2**n), so every source gets exactly its number of blocks. Surplus slots are unused.
    """
    num_blocks, num_sources = sources.selectExpr(
        "nvl(sum(blocks), 0)", "count(*)"
    ).first()
    bits = max(num_blocks - 1, 1).bit_length()
    point_expr = f"bigint(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10))"
    points = sources.sparkSession.range(2**bits).selectExpr(
        "id AS slot", f"{point_expr} AS point"
    )
    # Binning into at least as many cells as there are sources turns the point-in-interval range join into an equi-join.
    cell_size = num_blocks // max(num_sources, 2**bucket_bits) + 1
    cells_expr = f"explode(sequence(first_block div {cell_size}, (first_block + blocks - 1) div {cell_size})) AS cell"
    intervals = sources.filter("blocks > 0").selectExpr(
        "source_no", "first_block", "blocks", cells_expr
    )
    slots = points.selectExpr("*", f"point div {cell_size} AS cell").join(
        intervals, "cell"
    )
    slots = slots.filter(
        "point >= first_block AND point < first_block + blocks"
    ).select("slot", "source_no")
    return _add_offset(
        slots,
        "block",
        "1",
        ["source_no"],
        f"shiftright(slot, {max(bits - bucket_bits, 0)})",
        "slot",
    )


def _build_source_blocks(
    sizes: DataFrame, block_words: int, seed: int, bucket_bits: int
) -> DataFrame:
    """Return the document spans that make up each ``block`` of each source, up to the source's quota."""
    epochs_expr = "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
    doc_epochs = sizes.filter("size > 0 AND quota > 0")
    doc_epochs = doc_epochs.selectExpr(
        "doc_id", "source", "source_no", "size", "source_size", "quota", epochs_expr
    )
    sort_key = f"xxhash64(doc_id, epoch, {seed}L)"
    bucket_expr = f"shiftright({sort_key}, {64 - bucket_bits})"
    positioned = _add_offset(
        doc_epochs,
        "offset",
        "size",
        ["source_no", "epoch"],
        bucket_expr,
        f"{sort_key}, doc_id",
    )
    positioned = positioned.selectExpr(
        "*", "epoch * source_size + offset AS start"
    ).filter("start < quota")
    positioned = positioned.selectExpr("*", "least(start + size, quota) AS end")
    spans = positioned.selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (end - 1) div {block_words})) AS block",
    )
    span_start = f"greatest(start, block * {block_words})"
    return spans.selectExpr(
        "source_no",
        "block",
        f"{span_start} - block * {block_words} AS position",
        "source",
        "doc_id",
        "epoch",
        f"{span_start} - start AS first_word",
        f"least(end, (block + 1) * {block_words}) - {span_start} AS n_words",
    )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count, with at most ``max_epochs`` passes over any source.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no`` (the index in code point order).
    Sources without a positive weight are excluded. Each source contributes its target, rounded to a whole word, so
    only its last block may be short. The plan depends on ``seed`` but not on input order or partitioning.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0 and are never sampled. Rows
    with a null id are dropped, and duplicate ids keep the greatest text. A long text spans multiple blocks, and ties
    in the shuffle order go to the smaller id. Other columns pass through, and empty input gives an empty mix.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_id(documents, "doc_id", "text")
    size_expr = f"bigint(regexp_count(nvl(text, ''), {quoted(WORD_PATTERN)})) AS size"
    sizes = materialize(documents.selectExpr("doc_id", "source", size_expr), "sizes")
    with workspace(spark, "sources") as store:
        sources = sizes.groupBy("source").agg(expr("sum(size) AS source_size"))
        sources = sources.repartitionByRange(asc_nulls_last("source"))
        sources = store(sources.withColumn("part", spark_partition_id()))
        sources = _add_offset(
            sources, "source_no", "1", [], "part", "source NULLS LAST"
        )
        sources = store(
            sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        )

        words_per_weight = _allocate_words_per_weight(
            sources, float(budget), max_epochs
        )
        sources = sources.selectExpr(
            "*",
            f"least({max_epochs}D * source_size, {words_per_weight!r}D * weight) AS target",
        )
        sources = sources.selectExpr("*", "bigint(rint(target)) AS quota")
        sources = sources.selectExpr(
            "*", f"(quota + {block_words - 1}) div {block_words} AS blocks"
        )
        sources = materialize(
            _add_offset(sources, "first_block", "blocks", [], "part", "source_no"),
            "targets",
        )

    bucket_bits = (8 * shuffle_partitions(spark)).bit_length()
    sizes = join_lookup(sizes, sources, ["source"])
    blocks = _build_source_blocks(sizes, block_words, seed, bucket_bits)
    spans = _schedule_blocks(sources, bucket_bits).join(blocks, ["source_no", "block"])
    return MixPlan(
        documents,
        sizes.select("doc_id", "size", "source", "source_size", "target"),
        spans.drop("source_no"),
    )
