"""Ranks and running values over an order that is too long for one task.

A window sorts each of its groups in a single task. Here the ordering number is first cut into ranges of
about equal size. Each range gets a window of its own, and a summary with one row per range tells it what
came before. A number common enough to be a bound is a range by itself; its rows are all tied, so they can
be scattered over tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quotelake.functions.values import array_literal
from quotelake.operators.skew import join_lookup
from quotelake.session import shuffle_partitions

MAX_RANGES = 8192

# Ranges are hashed to tasks, so it takes several per task to load them evenly.
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 40


def compute_range_bounds(rows: DataFrame, value: str) -> list:
    """Ascending bounds that cut the finite number ``value`` into ranges of about equal size.

    Any bounds give the right result, so they may come from a cheaper frame than the one they are used on. They
    are read off a sample of fixed size; a percentile sketch from every task would swamp the one that merges them.
    """
    wanted = SAMPLES_PER_RANGE * min(
        RANGES_PER_TASK * shuffle_partitions(rows.sparkSession), MAX_RANGES
    )
    sample = rows.select(value).sample(
        fraction=wanted / max(rows.count(), wanted), seed=0
    )
    ordered = sorted(number for (number,) in sample.collect())
    return sorted(set(ordered[::SAMPLES_PER_RANGE]))


def _add_bucket_index(rows: DataFrame, value: str, listed: str, most: int) -> DataFrame:
    """Add ``_below``: how many of the ascending array ``listed``, of ``most`` entries at most, lie below ``value``."""
    rows = rows.selectExpr("*", "0 AS _below")
    # A binary search, unrolled into one projection per step so that it stays in generated code.
    for bit in reversed(range(most.bit_length())):
        step = f"IF(get({listed}, _below + {2**bit - 1}) < {value}, _below + {2**bit}, _below)"
        rows = rows.withColumn("_below", expr(step))
    return rows


def _add_range(rows: DataFrame, value: str, row_id: str, bounds: Sequence) -> DataFrame:
    """Add ``_range``, 2i just below bound i and 2i + 1 on it, and the ``_slice`` that scatters the latter."""
    listed = array_literal(bounds)
    rows = _add_bucket_index(rows, value, listed, len(bounds))
    on_bound = f"get({listed}, _below) <=> {value}"
    scatter = f"IF({on_bound}, pmod(xxhash64({row_id}), {shuffle_partitions(rows.sparkSession)}), 0)"
    return rows.selectExpr(
        "*", f"2 * _below + int({on_bound}) AS _range", f"{scatter} AS _slice"
    ).drop("_below")


def add_rank(
    rows: DataFrame,
    name: str,
    group: str,
    value: str,
    row_id: str,
    bounds: Sequence,
    descending: bool = False,
    total: str | None = None,
) -> DataFrame:
    """Add the bigint column ``name``: the SQL rank of the non-null number ``value`` within ``group``.

    If ``total`` names a column, it gets the group's sum of ``value``, which costs no further pass.
    """
    ranged = _add_range(rows, value, row_id, bounds)
    direction = "DESC" if descending else "ASC"
    earlier = f"sum(count) OVER (PARTITION BY {group} ORDER BY _range {direction}) - count AS _earlier"
    summary = ranged.groupBy(group, "_range").agg(
        expr("count(1) AS count"), expr(f"try_sum({value}) AS sum")
    )
    offsets = summary.selectExpr(
        group, "_range", earlier, f"try_sum(sum) OVER (PARTITION BY {group}) AS _total"
    )
    within = f"rank() OVER (PARTITION BY {group}, _range, _slice ORDER BY {value} {direction})"
    added = [
        f"_earlier + {within} AS {name}",
        *([f"_total AS {total}"] if total else []),
    ]
    return join_lookup(ranged, offsets, [group, "_range"]).selectExpr(
        *rows.columns, *added
    )


def add_chunk_index(
    rows: DataFrame, name: str, group: str, value: str, run_size: int
) -> DataFrame:
    """Add ``name``: the row's run, from 0, when each ``group`` is cut into runs of so many distinct numbers ``value``.

    Only those two columns are shuffled. The rows learn their run from a broadcast of one number per full run.
    """
    keys = rows.select(group, value)
    ranked = add_rank(
        keys.distinct(), "_nth", group, value, value, compute_range_bounds(keys, value)
    )
    last_values = ranked.filter(f"_nth % {run_size} = 0")
    ends = last_values.groupBy(group).agg(
        expr(f"sort_array(collect_list({value})) AS _ends")
    )
    joined = join_lookup(rows, broadcast(ends), [group], "left")
    return _add_bucket_index(
        joined, value, "_ends", keys.count() // run_size
    ).selectExpr(*rows.columns, f"_below AS {name}")


def add_running_max(
    rows: DataFrame, name: str, value: str, order: str, row_id: str, bounds: Sequence
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among all rows whose non-null number ``order`` is at most the row's own.

    With a struct that starts with a time as the value, this is an as-of join that never pairs rows.
    """
    ranged = _add_range(rows, order, row_id, bounds)
    closing = ranged.groupBy("_range").agg(expr(f"max({value}) AS _closing"))
    before = "max(_closing) OVER (ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # The scattered rows on a bound cannot see one another, yet as ties they all count for each other.
    earlier = f"greatest({before}, IF(_range % 2 = 1, _closing, NULL)) AS _earlier"
    # The summary has at most 2 * MAX_RANGES rows, whatever the size of the input.
    opening = broadcast(closing.selectExpr("_range", earlier))
    within = f"max({value}) OVER (PARTITION BY _range, _slice ORDER BY {order})"
    return ranged.join(opening, "_range", "left").selectExpr(
        *rows.columns, f"greatest(_earlier, {within}) AS {name}"
    )
