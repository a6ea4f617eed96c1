"""Betas and cross rates relative to a benchmark coin."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, unix_micros, when

from quotelake.functions.instants import MICROS_PER_HOUR
from quotelake.functions.values import correlation, has_multiple_values
from quotelake.operators.ranges import add_running_max, compute_range_bounds
from quotelake.operators.series import daily_returns
from quotelake.plans.records import filter_timestamped_quotes


def compute_betas(silver: DataFrame, benchmark: str, min_days: int = 20) -> DataFrame:
    """Compute each coin's beta and correlation against ``benchmark`` over dates where both have a log return."""
    # Safe to broadcast: the benchmark has at most one row per date.
    benchmark_returns = daily_returns(
        silver.filter(col("coin_id") == benchmark)
    ).selectExpr("date", "log_return AS x")
    joined = (
        daily_returns(silver)
        .selectExpr("coin_id", "date", "log_return AS y")
        .join(broadcast(benchmark_returns), "date")
    )
    beta = when(
        has_multiple_values("x"), expr("try_divide(covar_pop(x, y), var_pop(x))")
    )
    coin_stats = joined.groupBy("coin_id").agg(
        expr("count(1) AS n_days"),
        beta.alias("beta"),
        correlation("x", "y").alias("correlation"),
    )
    return coin_stats.filter(f"n_days >= {min_days}")


def compute_cross_rates(
    records: DataFrame, benchmark: str, max_age_hours: int = 24
) -> DataFrame:
    """Convert each polled price to ``benchmark`` units using the as-of quote, if at most ``max_age_hours`` old.

    The benchmark may account for much of the feed, so its quotes are neither broadcast nor joined.
    Instead, they are forward-filled across all records in timestamp order.
    """
    quotes = filter_timestamped_quotes(records).select(
        "record_id", "coin_id", "current_price", unix_micros("last_updated").alias("at")
    )
    benchmark_quote = when(
        col("coin_id") == benchmark, struct("at", "record_id", "current_price")
    )
    deduplicated = quotes.distinct().withColumn("offered", benchmark_quote)
    with_rate = add_running_max(
        deduplicated,
        "rate",
        "offered",
        "at",
        "record_id",
        compute_range_bounds(quotes, "at"),
    )
    is_fresh = f"at - rate.at <= {max_age_hours * MICROS_PER_HOUR}"
    return with_rate.selectExpr(
        "record_id",
        "coin_id",
        f"IF({is_fresh}, rate.record_id, NULL) AS rate_record_id",
        f"IF({is_fresh}, current_price / rate.current_price, NULL) AS cross_price",
    )
