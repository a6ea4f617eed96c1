"""Data quality checks on the polled records, and reconciliation against silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, when

from quotelake.functions.instants import MICROS_PER_DAY, date_literal
from quotelake.functions.values import has_text, is_finite, is_positive
from quotelake.operators.merge import latest_per_key
from quotelake.plans.records import filter_priced_records
from quotelake.schemas import DAILY_KEY, RECORD_ORDER


def _build_quality_checks(cap_tolerance: float) -> dict[str, Column]:
    has_finite_price = is_finite("current_price")
    below_low = is_finite("low_24h") & expr("current_price < low_24h")
    above_high = is_finite("high_24h") & expr("current_price > high_24h")
    cap_mismatch = expr(
        f"abs(market_cap - current_price * circulating_supply) > {cap_tolerance} * abs(market_cap)"
    )
    return {
        "no_id": ~has_text("id"),
        "bad_price": ~is_positive("current_price").eqNullSafe(True),
        "outside_range": has_finite_price & (below_low | above_high),
        "cap_mismatch": has_finite_price
        & is_finite("market_cap")
        & is_finite("circulating_supply")
        & cap_mismatch,
        "stale": expr(
            f"unix_micros(received_at) - unix_micros(last_updated) > {MICROS_PER_DAY}"
        ),
        "future": expr("last_updated > received_at"),
    }


def build_quality_report(records: DataFrame, cap_tolerance: float = 0.01) -> DataFrame:
    """Count redelivered records and those failing the ID, price, consistency or timestamp checks, per logical date.

    Checks are evaluated before deduplication, so only IDs and flags are shuffled.
    """
    checks = _build_quality_checks(cap_tolerance)
    deduplicated = records.groupBy(
        "dt",
        "record_id",
        *(condition.alias(name) for name, condition in checks.items()),
    ).count()
    return deduplicated.groupBy("dt").agg(
        expr("count(1) AS records"),
        expr("sum(count - 1) AS redelivered"),
        *(expr(f"count_if({name}) AS {name}") for name in checks),
    )


def reconcile_prices(
    records: DataFrame, silver: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Find the (coin, date) pairs where the polled records and silver do not match, within the records' date range."""
    polled = filter_priced_records(records).selectExpr(
        "coin_id", "dt AS date", "current_price AS raw_price", *RECORD_ORDER
    )
    raw_prices = latest_per_key(polled, DAILY_KEY, RECORD_ORDER)
    # Use literal date bounds so that the filter prunes the silver scan.
    min_date, max_date = map(
        date_literal, records.agg(F.min("dt"), F.max("dt")).first()
    )
    silver_prices = silver.filter(f"date BETWEEN {min_date} AND {max_date}")
    silver_prices = silver_prices.selectExpr(
        *DAILY_KEY, "price_usd AS silver_price", "true AS stored"
    )
    status = (
        when(isnull("stored"), "only_raw")
        .when(isnull("raw_price"), "only_silver")
        .when(~is_positive("silver_price").eqNullSafe(True), "no_silver_price")
        .when(
            expr(f"abs(raw_price - silver_price) > {tolerance} * silver_price"),
            "differs",
        )
    )
    joined = raw_prices.join(silver_prices, list(DAILY_KEY), "full_outer")
    return joined.select(
        *DAILY_KEY, status.alias("status"), "raw_price", "silver_price"
    ).filter("status IS NOT NULL")
