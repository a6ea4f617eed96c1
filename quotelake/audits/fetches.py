"""Audits of fetches from the source API. Log rows with the same ``fetch_id`` are duplicates and count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from quotelake.functions.instants import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    parse_timestamp,
)
from quotelake.operators.payloads import add_payload_shape
from quotelake.operators.skew import join_lookup
from quotelake.plans.bronze import is_successful_fetch

FETCH_OUTCOMES = ("mock", "ok", "rate_limited", "failed")


def summarize_fetch_health(fetch_log: DataFrame) -> DataFrame:
    """Count fetches by outcome, watchlists with no successful fetch and refetched watchlists per logical date."""
    outcome_expr = (
        "CASE WHEN mode = 'mock' THEN 'mock' WHEN status_code < 400 THEN 'ok'"
        " WHEN status_code = 429 THEN 'rate_limited' ELSE 'failed' END AS outcome"
    )
    fetches = fetch_log.selectExpr(
        "dt", "watchlist_id", "fetch_id", outcome_expr
    ).distinct()
    watchlist_counts = fetches.groupBy("dt", "watchlist_id").agg(
        expr("count(1) AS fetches"),
        *(expr(f"count_if(outcome = '{name}') AS n_{name}") for name in FETCH_OUTCOMES),
    )
    return watchlist_counts.groupBy("dt").agg(
        expr("sum(fetches) AS fetches"),
        *(expr(f"sum(n_{name}) AS n_{name}") for name in FETCH_OUTCOMES),
        expr("count(1) AS watchlists"),
        expr("count_if(n_mock + n_ok = 0) AS unserved"),
        expr("count_if(fetches > 1) AS refetched"),
    )


def find_missing_responses(fetch_log: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the (watchlist, date) pairs that have no payload and need a refetch, with the reason for each.

    A payload is expected on every date from the watchlist's first date through the latest date of any watchlist.
    """
    attempts = fetch_log.select(
        "watchlist_id", "dt", "fetch_id", is_successful_fetch().alias("succeeded")
    )
    arrivals = responses.selectExpr(
        "watchlist_id", "dt", "payload IS NOT NULL AS landed"
    )
    events = attempts.unionByName(arrivals, allowMissingColumns=True)
    daily_status = events.groupBy("watchlist_id", "dt").agg(
        expr("count(DISTINCT fetch_id) AS attempts"),
        expr("count_if(succeeded) > 0 AS succeeded"),
        expr("count_if(landed) > 0 AS landed"),
    )
    # Fill in dates with no events by expanding each event date through the day before the watchlist's next one.
    range_end = expr(
        "date_sub(lead(dt) OVER (PARTITION BY watchlist_id ORDER BY dt), 1)"
    )
    date_ranges = daily_status.withColumn(
        "through", coalesce(range_end, events.agg(F.max("dt")).scalar())
    )
    date_spine = date_ranges.selectExpr(
        "*", "explode(sequence(0, datediff(through, dt))) AS later"
    )
    missing = date_spine.filter("later > 0 OR NOT landed").selectExpr(
        "watchlist_id",
        "date_add(dt, later) AS dt",
        "IF(later = 0, attempts, 0L) AS attempts",
        "succeeded",
    )
    reason_expr = "CASE WHEN attempts = 0 THEN 'not_requested' WHEN succeeded THEN 'not_landed' ELSE 'fetch_failed' END"
    return missing.selectExpr(
        "watchlist_id", "dt", "attempts", f"{reason_expr} AS reason"
    )


def summarize_retries(fetch_log: DataFrame) -> DataFrame:
    """For each (watchlist, date) whose first fetch failed, report the failures before success and the recovery time.

    This shows whether the retry count and backoff are sufficient. If no fetch succeeded, ``recovered_by`` and
    ``recovery_seconds`` are null.
    """
    attempt = expr(
        f"struct({parse_timestamp('requested_at_utc')} AS at, fetch_id)"
    ).alias("attempt")
    keys = ["watchlist_id", "dt"]
    first_successes = (
        fetch_log.filter(is_successful_fetch())
        .groupBy(keys)
        .agg(F.min(attempt).alias("success"))
    )
    failures = (
        fetch_log.filter(~is_successful_fetch())
        .select(*keys, "status_code", attempt)
        .distinct()
    )
    initial_failures = join_lookup(failures, first_successes, keys, "left").filter(
        "success IS NULL OR attempt < success"
    )
    return initial_failures.groupBy(keys).agg(
        expr("count(1) AS failures"),
        expr("count_if(status_code = 429) AS rate_limited"),
        expr("max(success.fetch_id) AS recovered_by"),
        expr(
            "max(unix_micros(success.at) - unix_micros(attempt.at)) / 1e6 AS recovery_seconds"
        ),
    )


def landing_delays(
    fetch_log: DataFrame, responses: DataFrame, deadline_hours: float = 6.0
) -> DataFrame:
    """Per logical date, count the ``watchlists`` that landed and those within ``deadline_hours`` of end of day UTC.

    Only JSON array payloads count, since bronze accepts nothing else. ``complete_at`` is when the last watchlist
    received its first such payload, so a job that started earlier missed data. ``unserved`` counts the watchlists
    that were fetched but never received one.
    """
    arrivals = add_payload_shape(responses).selectExpr(
        "dt", "watchlist_id", "IF(shape = 'array', landed_at, NULL) AS at"
    )
    events = arrivals.unionByName(
        fetch_log.select("dt", "watchlist_id"), allowMissingColumns=True
    )
    first_arrivals = events.groupBy("dt", "watchlist_id").agg(
        expr("min(at) AS served_at")
    )
    delay_expr = f"(unix_micros(served_at) - (unix_date(dt) + 1) * {MICROS_PER_DAY}) / {MICROS_PER_HOUR}"
    return first_arrivals.groupBy("dt").agg(
        expr("count(served_at) AS watchlists"),
        expr(f"count_if({delay_expr} <= {deadline_hours}) AS on_time"),
        expr("count_if(served_at IS NULL) AS unserved"),
        expr(f"max({delay_expr}) AS worst_delay_hours"),
        expr("max(served_at) AS complete_at"),
    )
