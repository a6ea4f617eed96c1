"""Metrics for time series with at most one row per key and date.

The date range bounds the size of each series (a century is under 37,000 rows), so a window partitioned
by key never produces a hot partition, however skewed the raw data was.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from quotelake.functions.values import is_positive, percent_change
from quotelake.schemas import DAILY_KEY

# Window sizes, in rows, of the moving averages in gold.
AVERAGE_ROWS = (7, 30)

# Per-coin window ordered by date. ROWS frames count rows, and RANGE frames count calendar days.
BY_DATE = "PARTITION BY coin_id ORDER BY date"

# Number of partial sums combined in each pass of add_decayed_sums.
FAN_IN = 8


def add_metrics(
    df: DataFrame,
    keys: Sequence[str] = ("coin_id",),
    value: str = "price_usd",
    window_sizes: Sequence[int] = AVERAGE_ROWS,
) -> DataFrame:
    """Add ``return_1d_pct`` and an ``ma_<n>`` column per window size, using one shuffle and one sort.

    Windows are row-based: the return is relative to the previous row regardless of date gaps, and is null if that
    value is null or zero. Moving averages use the non-null values of the last n rows, or fewer at the series start.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY date"
    ma_exprs = [
        f"avg({value}) OVER ({window_spec} ROWS {size - 1} PRECEDING) AS ma_{size}"
        for size in window_sizes
    ]
    windowed_df = df.selectExpr(
        "*", f"lag({value}) OVER ({window_spec}) AS _previous", *ma_exprs
    )
    return_pct = percent_change(value, "_previous").alias("return_1d_pct")
    return windowed_df.select(
        *df.columns, return_pct, *(f"ma_{size}" for size in window_sizes)
    )


def outer_join_series(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Full outer join two coin series whose non-key columns have distinct names.

    The result is partitioned by coin only, so downstream windows and per-coin aggregates need no further
    shuffle. A regular join would partition by coin and date.
    """
    df = left_df.unionByName(right_df, allowMissingColumns=True).repartition("coin_id")
    return df.groupBy(*DAILY_KEY).agg(
        *(expr(f"max({c}) AS {c}") for c in df.columns if c not in DAILY_KEY)
    )


def find_consecutive_runs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per run of a coin's consecutive rows with equal values in ``columns`` (gaps and islands).

    Each run has a 1-based ``run`` number, ``first_date``, ``last_date``, ``n_rows`` and ``next_date``,
    which is the start of the following run, or null for the coin's last run.
    """
    struct_expr = f"struct({', '.join(columns)})"
    flagged_df = df.selectExpr(
        "*", f"NOT {struct_expr} <=> lag({struct_expr}) OVER ({BY_DATE}) AS starts"
    )
    numbered_df = flagged_df.selectExpr(
        "*", f"int(count_if(starts) OVER ({BY_DATE} ROWS UNBOUNDED PRECEDING)) AS run"
    )
    runs_df = numbered_df.groupBy("coin_id", "run", *columns).agg(
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("count(1) AS n_rows"),
    )
    return runs_df.selectExpr(
        "*", "lead(first_date) OVER (PARTITION BY coin_id ORDER BY run) AS next_date"
    )


def filter_valid_prices(silver_df: DataFrame) -> DataFrame:
    """Return silver rows with a valid price, excluding zero-filled, null and otherwise invalid values."""
    return silver_df.filter(is_positive("price_usd"))


def add_daily_returns(silver_df: DataFrame) -> DataFrame:
    """Add ``daily_return`` (a fraction) and ``log_return`` relative to the previous calendar date.

    Both are null unless both dates have a valid price, so gaps and zero-filled
    days do not produce misleading returns.
    """
    lag_expr = f"IF(datediff(date, lag(date) OVER ({BY_DATE})) = 1, lag(price_usd) OVER ({BY_DATE}), NULL) AS _before"
    ratio = when(
        is_positive("price_usd") & is_positive("_before"), expr("price_usd / _before")
    )
    # The ratio of two extreme prices can overflow or underflow a double; their logarithms cannot.
    log_return_expr = "IF(_ratio IN (0, double('inf')), ln(price_usd) - ln(_before), ln(_ratio)) AS log_return"
    ratios_df = silver_df.selectExpr("*", lag_expr).withColumn("_ratio", ratio)
    return ratios_df.selectExpr(
        *silver_df.columns, "_ratio - 1 AS daily_return", log_return_expr
    )


def daily_returns(silver_df: DataFrame) -> DataFrame:
    """Apply :func:`add_daily_returns` and keep the silver rows with a non-null return."""
    return add_daily_returns(filter_valid_prices(silver_df)).filter(
        "daily_return IS NOT NULL"
    )


def build_return_vectors(silver_df: DataFrame, min_returns: int) -> DataFrame:
    """Build a ``returns`` array and ``n_returns`` count for each coin with at least ``min_returns`` log returns.

    Element i is the return for epoch day ``first_day`` + i, or null if missing. This lets two coins be
    aligned by array offset instead of a join on date.
    """
    gap_days_expr = f"nvl(datediff(date, lag(date) OVER ({BY_DATE})) - 1, 0) AS skipped"
    returns_df = daily_returns(silver_df).selectExpr(
        "coin_id", "unix_date(date) AS day", gap_days_expr, "log_return"
    )
    vectors_df = returns_df.groupBy("coin_id").agg(
        expr("count(1) AS n_returns"),
        expr("min(day) AS first_day"),
        expr(
            "flatten(sort_array(collect_list("
            "struct(day, array_append(array_repeat(double(NULL), skipped), log_return) AS run))).run) AS returns"
        ),
    )
    return vectors_df.filter(f"n_returns >= {min_returns}")


def add_decayed_sums(df: DataFrame, decays: Mapping[str, float]) -> DataFrame:
    """Replace each column x in ``decays`` with the per-coin recurrence s[i] = x[i] + decay * s[i - 1].

    Uses a parallel prefix scan. Each sum covers the last 8 rows after one pass, the last 64 after two,
    and so on until the weight of older rows underflows to zero in a double. All passes share one sort,
    and no series is collected into an array or sent to Python.
    """
    if not all(0 <= decay < 1 for decay in decays.values()):
        raise ValueError("a decay must be at least 0 and below 1")

    def build_scan_expr(name: str, decay: float, stride: int) -> str:
        offsets = [lag for lag in range(stride, FAN_IN * stride, stride) if decay**lag]
        return " + ".join(
            [
                name,
                *(
                    f"{decay**lag} * lag({name}, {lag}, 0D) OVER ({BY_DATE})"
                    for lag in offsets
                ),
            ]
        )

    stride = 1
    while max(decays.values()) ** stride:
        df = df.withColumns(
            {
                name: expr(build_scan_expr(name, decay, stride))
                for name, decay in decays.items()
            }
        )
        stride *= FAN_IN
    return df
