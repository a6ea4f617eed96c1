"""Match the stream of successful requests to the stream of landed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.instants import MICROS_PER_HOUR
from quotelake.plans.bronze import get_successful_requests
from quotelake.plans.lake import Lake
from quotelake.streaming.runner import start_stream
from quotelake.streaming.tables import FETCH_OUTCOMES

# A response matches its request only if it lands within this many hours after it.
MAX_WAIT_HOURS = 1

# Outcomes are partitioned by fetch ID range. IDs increase over time, so a batch rewrites only a few partitions.
IDS_PER_BLOCK = 2**25
BLOCKS = 1024


def _merge_outcomes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Recompute fetch outcomes from the stored rows and the incoming, not yet matched requests and responses."""
    grouped = stored.unionByName(arrived).groupBy("fetch_id")
    fetches = grouped.agg(
        expr("bool_or(status <> 'no_request') AS requested"),
        *(
            expr(f"max({name}) AS {name}")
            for name in ("requested_at", "landed_at", "block")
        ),
    )
    is_matched = f"unix_micros(landed_at) - unix_micros(requested_at) BETWEEN 0 AND {MAX_WAIT_HOURS * MICROS_PER_HOUR}"
    unmatched_statuses = (
        "array(IF(requested, 'no_payload', NULL), nvl2(landed_at, 'no_request', NULL))"
    )
    outcomes = fetches.selectExpr(
        "*",
        f"explode(IF({is_matched}, array('matched'), {unmatched_statuses})) AS status",
    )
    return outcomes.filter("status IS NOT NULL").selectExpr(
        "fetch_id",
        "status",
        "IF(status = 'no_request', NULL, requested_at) AS requested_at",
        "IF(status = 'no_payload', NULL, landed_at) AS landed_at",
        "block",
    )


def _upsert_outcomes(lake: Lake, arrived: DataFrame) -> None:
    lake.table(FETCH_OUTCOMES).merge(arrived, _merge_outcomes)


def match_fetches(
    lake: Lake, fetch_log: DataFrame, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each fetch's status: 'matched', or 'no_payload' / 'no_request' if unmatched within the time limit.

    A request or response is recorded as unmatched on arrival, and that row is replaced if a match arrives later.
    """
    request_events = get_successful_requests(fetch_log).selectExpr(
        "fetch_id", "'no_payload' AS status", "requested_at"
    )
    response_events = responses.selectExpr(
        "fetch_id", "'no_request' AS status", "landed_at"
    )
    events = request_events.unionByName(response_events, allowMissingColumns=True)
    events_with_block = events.selectExpr(
        "*", f"int(pmod(fetch_id DIV {IDS_PER_BLOCK}, {BLOCKS})) AS block"
    )
    return start_stream(lake, "fetches", events_with_block, _upsert_outcomes, every)
