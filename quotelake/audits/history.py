"""Data quality checks on the daily history in silver, and drift detection for gold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, isnull, when

from quotelake.functions.values import is_finite
from quotelake.operators.columns import add_column_without_inlining
from quotelake.operators.series import (
    BY_DATE,
    add_metrics,
    outer_join_series,
    daily_returns,
    filter_valid_prices,
    find_consecutive_runs,
)
from quotelake.schemas import DAILY_KEY

COMPARED_METRICS = ("price_usd", "ma_7", "ma_30")


def find_date_gaps(silver: DataFrame) -> DataFrame:
    """Find the missing date ranges in each coin's history. Returns in gold silently span these gaps."""
    with_previous = silver.selectExpr(
        "*",
        f"lag(date) OVER ({BY_DATE}) AS before",
        f"lag(price_usd) OVER ({BY_DATE}) AS price_before",
    )
    return with_previous.filter("datediff(date, before) > 1").selectExpr(
        "coin_id",
        "date_add(before, 1) AS gap_start",
        "date_sub(date, 1) AS gap_end",
        "datediff(date, before) - 1 AS days_missing",
        "price_before",
        "price_usd AS price_after",
    )


def find_price_spikes(
    silver: DataFrame, half_window: int = 3, factor: float = 5.0
) -> DataFrame:
    """Find prices more than ``factor`` times above or below the median of the ``half_window`` prices on either side.

    Prices with fewer than ``half_window`` neighbours are skipped.
    """
    neighbours_expr = ", ".join(
        f"lag(price_usd, {offset}) OVER ({BY_DATE})"
        for offset in range(-half_window, half_window + 1)
        if offset
    )
    with_neighbours = filter_valid_prices(silver).selectExpr(
        *DAILY_KEY,
        "price_usd",
        # Sort descending so that nulls (missing neighbours) come last.
        f"sort_array(array({neighbours_expr}), false) AS near",
        f"count(1) OVER ({BY_DATE} ROWS BETWEEN {half_window} PRECEDING AND {half_window} FOLLOWING) - 1 AS n",
    )
    median_expr = "get(near, int((n - 1) DIV 2)) / 2 + get(near, int(n DIV 2)) / 2"
    with_median = add_column_without_inlining(
        with_neighbours.filter(f"n >= {half_window}"), "typical_price", median_expr
    )
    with_ratio = with_median.selectExpr(
        *DAILY_KEY,
        "price_usd",
        "typical_price",
        "try_divide(price_usd, typical_price) AS ratio",
    )
    return with_ratio.filter(f"ratio > {factor} OR ratio < {1 / factor}")


def find_stale_price_runs(silver: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` identical valid prices, such as when a feed repeats a stale quote.

    In gold, these runs look like low volatility. A run is ``ongoing`` if the coin has had no other price since.
    """
    prices = filter_valid_prices(silver).select(*DAILY_KEY, "price_usd")
    runs = find_consecutive_runs(prices, ["price_usd"]).filter(
        col("n_rows") >= min_rows
    )
    return runs.selectExpr(
        "coin_id",
        "first_date",
        "last_date",
        "n_rows",
        "price_usd",
        "next_date IS NULL AS ongoing",
    )


def count_reported_change_mismatches(
    silver: DataFrame, tolerance_points: float = 1.0
) -> DataFrame:
    """Count mismatches per coin between the source's 24-hour change and the return computed from stored prices.

    A reported change of 0 is skipped, since it may represent a missing value.
    """
    comparable = (
        daily_returns(silver)
        .filter(is_finite("price_change_24h_pct"))
        .filter("price_change_24h_pct <> 0")
    )
    deviations = comparable.selectExpr(
        *DAILY_KEY, "abs(100 * daily_return - price_change_24h_pct) AS deviation"
    )
    is_mismatch = f"deviation > {tolerance_points}"
    return deviations.groupBy("coin_id").agg(
        expr("count(1) AS compared"),
        expr(f"count_if({is_mismatch}) AS mismatches"),
        expr(f"max(deviation) FILTER (WHERE {is_mismatch}) AS max_deviation"),
        expr(
            f"min_by(date, struct(-deviation, date)) FILTER (WHERE {is_mismatch}) AS worst_date"
        ),
    )


def _has_drifted(column: str, tolerance: float) -> Column:
    recomputed_finite = is_finite(column).eqNullSafe(True)
    stored_finite = is_finite(f"stored_{column}").eqNullSafe(True)
    exceeds_tolerance = expr(
        f"abs({column} - stored_{column}) > {tolerance} * abs({column})"
    )
    return when(recomputed_finite & stored_finite, exceeds_tolerance).otherwise(
        recomputed_finite != stored_finite
    )


def detect_gold_drift(
    silver: DataFrame, gold: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Per coin, count missing, orphaned, drifted and within-tolerance gold rows, and find the refresh start date."""
    prices = silver.selectExpr(*DAILY_KEY, "price_usd", "true AS in_silver")
    stored = gold.selectExpr(
        *DAILY_KEY,
        *(f"{name} AS stored_{name}" for name in COMPARED_METRICS),
        "true AS in_gold",
    )
    # Put orphaned gold rows in their own window partition to keep them out of the silver rows' window frames.
    joined = add_metrics(
        outer_join_series(prices, stored), keys=("coin_id", "in_silver")
    )
    state = (
        when(isnull("in_gold"), "missing")
        .when(isnull("in_silver"), "orphan")
        .when(
            greatest(*(_has_drifted(name, tolerance) for name in COMPARED_METRICS)),
            "drifted",
        )
        .otherwise("close")
    )
    return (
        joined.withColumn("state", state)
        .groupBy("coin_id")
        .agg(
            *(
                expr(f"count_if(state = '{name}') AS n_{name}")
                for name in ("missing", "orphan", "drifted", "close")
            ),
            expr(
                "min(date) FILTER (WHERE state IN ('missing', 'drifted')) AS refresh_from"
            ),
        )
    )
