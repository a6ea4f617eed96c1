"""Approximate aggregations using fixed-size sketches. Only sketches are shuffled, never the raw ids or values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, when

from quotelake.operators.series import daily_returns
from quotelake.plans.records import filter_identified_records

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
REGISTER_BITS = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_distinct_coins(records: DataFrame) -> DataFrame:
    """Estimate the feed's distinct coin count per date, per trailing week and cumulatively.

    A single scan builds one HyperLogLog sketch per date. The longer windows are unions of the daily sketches.
    """
    daily_sketches = records.groupBy("dt").agg(
        expr(f"hll_sketch_agg(nullif(id, ''), {REGISTER_BITS}) AS coins")
    )
    return daily_sketches.selectExpr(
        "dt",
        "hll_sketch_estimate(coins) AS coins_1d",
        "hll_sketch_estimate(hll_union_agg(coins) OVER (ORDER BY dt RANGE 6 PRECEDING)) AS coins_7d",
        "hll_sketch_estimate(hll_union_agg(coins) OVER (ORDER BY dt)) AS coins_to_date",
    )


def estimate_return_quantiles(
    silver: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each date's 5th, 50th and 95th return percentiles, with relative rank error at most ``rank_error``."""
    estimates = percentile_approx(
        "daily_return", list(QUANTILES.values()), int(1 / rank_error)
    )
    daily_quantiles = (
        daily_returns(silver)
        .groupBy("date")
        .agg(expr("count(1) AS n_returns"), estimates.alias("estimates"))
    )
    return daily_quantiles.selectExpr(
        "date",
        "n_returns",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def find_most_quoted_coins(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find coins that account for more than ``min_share`` of the feed's rows, including redeliveries.

    A frequent-items sketch returns at most 2 / ``min_share`` candidates, with no false negatives. A
    second scan counts the candidates, with all other ids in one group, so the reported counts are exact.
    """
    coin_ids = filter_identified_records(records).select("coin_id")
    candidates = coin_ids.freqItems(["coin_id"], min_share / 2).first()[0]
    counts = coin_ids.groupBy(
        when(col("coin_id").isin(candidates), col("coin_id")).alias("coin_id")
    ).count()
    with_total = counts.selectExpr(
        "coin_id", "count AS est_rows", "sum(count) OVER () AS total_rows"
    )
    return with_total.filter(
        f"coin_id IS NOT NULL AND est_rows > {min_share} * total_rows"
    )
