"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, struct

from quotelake.session import shuffle_partitions

# Any key outside the 10,000 most frequent holds under 0.01% of the rows, so it is not a hot key.
MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have at most one row per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly from a shuffle
    and nothing downstream depends on their partitioning. A lookup just aggregated by the same keys does
    not qualify, so the keys are wrapped in a struct to make the join eligible.
    """
    join_key = struct(*keys).alias("_key")
    value_cols = [name for name in lookup_df.columns if name not in keys]
    return (
        df.select("*", join_key)
        .join(lookup_df.select(join_key, *value_cols), "_key", how)
        .drop("_key")
    )


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add per-group SQL ``aggregates`` to each row, like a window but without sending a whole group to one task."""
    agg_df = df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return join_lookup(df, agg_df, keys)


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_bucket: int,
) -> DataFrame:
    """Inner join ``left_df`` to ``right_df`` with hot keys salted, for high fan-out or expensive per-row work.

    The output of such a join is skewed long before its input is large enough for AQE to detect skew.
    Keys with more than ``rows_per_bucket`` left rows are split into salt buckets by hashing the ``salt_by`` column,
    and the matching right rows are replicated once per bucket. Other keys are not split.
    """
    keys = list(keys)
    n_partitions = shuffle_partitions(left_df.sparkSession)
    key_counts_df = left_df.groupBy(*keys).count().filter(f"count > {rows_per_bucket}")
    hot_keys_df = key_counts_df.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    buckets_df = broadcast(
        hot_keys_df.selectExpr(
            *keys, f"least(ceil(count / {rows_per_bucket}), {n_partitions}) AS _slices"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = (
            df.join(buckets_df, keys, "left")
            .selectExpr("*", f"{salt_expr} AS _salt")
            .drop("_slices")
        )
        # Repartition explicitly, or Spark would broadcast a small side or coalesce its partitions, defeating the salt.
        return salted_df.repartition(n_partitions, *keys, "_salt")

    salted_left_df = add_salt(left_df, f"pmod(xxhash64({salt_by}), nvl(_slices, 1))")
    salted_right_df = add_salt(right_df, "explode(sequence(0L, nvl(_slices, 1) - 1))")
    return salted_left_df.join(salted_right_df, [*keys, "_salt"]).drop("_salt")
