"""Specs for the tables written by the streaming jobs."""

from dataclasses import replace

from quotelake.plans.lake import SILVER
from quotelake.schemas import ORIGIN, RECORD_ORDER, Columns
from quotelake.sources.table import TableSpec

# Tables with one row per coin are hash-partitioned into this many buckets, so a small batch rewrites only a few.
COIN_BUCKETS = 16
COIN_BUCKET_EXPR = f"pmod(xxhash64(coin_id), {COIN_BUCKETS})"


def _date_partitioned_spec(name: str, columns: Columns, *keys: str) -> TableSpec:
    """Build a spec partitioned by month on ``date``, the UTC date of each row's timestamp."""
    return TableSpec(
        name, {**columns, "date": "date"}, keys, partition_by="date", by_month=True
    )


def _versioned_tick_spec(name: str, columns: Columns) -> TableSpec:
    """Build a date-partitioned spec that tags each record with the table version that wrote it."""
    return replace(
        _date_partitioned_spec(name, {**columns, "stored_by": "bigint"}, "record_id"),
        version_column="stored_by",
    )


def _latest_per_coin_spec(
    name: str, columns: Columns, newer_by: tuple[str, ...]
) -> TableSpec:
    """Build a spec for a table that holds the latest row per coin."""
    columns = {"coin_id": "string", **columns, "bucket": "int"}
    return TableSpec(
        name,
        columns,
        ("coin_id",),
        "bucket",
        defaults={"bucket": COIN_BUCKET_EXPR},
        newer_by=newer_by,
    )


# Silver spec for streaming writes. Batches can arrive out of order, so older rows must not overwrite newer ones.
STREAMED_SILVER = replace(SILVER, newer_by=tuple(ORIGIN))

QUOTE_BOARD = _latest_per_coin_spec(
    "quote_board",
    {
        "record_id": "bigint",
        "last_updated": "timestamp",
        "current_price": "double",
        "market_cap": "double",
        "total_volume": "double",
    },
    newer_by=("last_updated", "record_id"),
)
QUOTE_COLUMNS = {
    "coin_id": "string",
    "last_updated": "timestamp",
    "current_price": "double",
}
DISTINCT_QUOTES = _date_partitioned_spec(
    "distinct_quotes", {**QUOTE_COLUMNS, "record_id": "bigint"}, *QUOTE_COLUMNS
)

# A tick is a price plus the timestamp used for window assignment.
TICK_COLUMNS = {
    "record_id": "bigint",
    "coin_id": "string",
    "at": "timestamp",
    "price": "double",
}
QUOTED_TICKS = _versioned_tick_spec("quoted_ticks", TICK_COLUMNS)
RECEIVED_TICKS = _versioned_tick_spec("received_ticks", TICK_COLUMNS)
LATE_TICKS = _date_partitioned_spec(
    "late_ticks", {**TICK_COLUMNS, "received_at": "timestamp"}, "record_id"
)
CANDLE_COLUMNS = {
    "coin_id": "string",
    "hour_start": "timestamp",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "records": "bigint",
}
# Track each candle's opening and closing ticks so that new ticks can be merged incrementally.
CANDLE_BOUNDARY_COLUMNS = dict.fromkeys(
    ("first_tick", "last_tick"), "struct<at:timestamp,record_id:bigint>"
)
CANDLES = _date_partitioned_spec(
    "hourly_candles", CANDLE_COLUMNS | CANDLE_BOUNDARY_COLUMNS, "coin_id", "hour_start"
)
SLIDING_AVERAGES = _date_partitioned_spec(
    "sliding_averages",
    {
        "coin_id": "string",
        "window_start": "timestamp",
        "records": "bigint",
        "avg_price": "double",
    },
    "coin_id",
    "window_start",
)

ALERTS = _date_partitioned_spec(
    "price_alerts",
    {
        "record_id": "bigint",
        "coin_id": "string",
        "received_at": "timestamp",
        "current_price": "double",
        "anchor_price": "double",
        "move_pct": "double",
    },
    "record_id",
)
ARRIVAL_COLUMNS = {"received_at": "timestamp", "record_id": "bigint"}
ALERT_ANCHORS = _latest_per_coin_spec(
    "alert_anchors", {"anchor": "double", **ARRIVAL_COLUMNS}, RECORD_ORDER
)
WATCHED_TICKS = _date_partitioned_spec(
    "watched_ticks",
    {"coin_id": "string", **ARRIVAL_COLUMNS, "price": "double"},
    "record_id",
)

FETCH_OUTCOMES = TableSpec(
    "fetch_outcomes",
    {
        "fetch_id": "bigint",
        "status": "string",
        "requested_at": "timestamp",
        "landed_at": "timestamp",
        "block": "int",
    },
    keys=("fetch_id", "status"),
    partition_by="block",
)
