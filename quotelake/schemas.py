"""Explicit schema definitions. The library never infers a schema from data."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# The fields of a market response record, in source order.
SOURCE_FIELDS = {
    "id": "string",
    "symbol": "string",
    "name": "string",
    "image": "string",
    "current_price": "double",
    "market_cap": "double",
    "market_cap_rank": "bigint",
    "fully_diluted_valuation": "double",
    "total_volume": "double",
    "high_24h": "double",
    "low_24h": "double",
    "price_change_24h": "double",
    "price_change_percentage_24h": "double",
    "market_cap_change_24h": "double",
    "market_cap_change_percentage_24h": "double",
    "circulating_supply": "double",
    "total_supply": "double",
    "max_supply": "double",
    "ath": "double",
    "ath_change_percentage": "double",
    "ath_date": "timestamp",
    "atl": "double",
    "atl_change_percentage": "double",
    "atl_date": "timestamp",
    "roi": "struct<times:double,currency:string,percentage:double>",
    "last_updated": "timestamp",
}
ROI_FIELDS = {"times": "double", "currency": "string", "percentage": "double"}

# Source-to-silver column mappings for string and numeric fields.
LABEL_COLUMNS = {"id": "coin_id", "symbol": "symbol", "name": "name"}
AMOUNT_COLUMNS = {
    "current_price": "price_usd",
    "market_cap": "market_cap_usd",
    "total_volume": "volume_24h_usd",
    "price_change_percentage_24h": "price_change_24h_pct",
}

# The amount column names assume USD, so requests in any other currency are rejected.
QUOTE_CURRENCY = "usd"

# Used for silver rows that do not specify a source.
DEFAULT_SOURCE = "market_api"

DAILY_KEY = ("coin_id", "date")
DAILY_VALUES = ("symbol", "name", *AMOUNT_COLUMNS.values())
DAILY_ROW = {
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "date": "date",
    **dict.fromkeys(AMOUNT_COLUMNS.values(), "double"),
}
SILVER_ROW = {**DAILY_ROW, "source": "string", "ingested_at": "timestamp"}
METRICS_ROW = {
    "coin_id": "string",
    "date": "date",
    "price_usd": "double",
    "return_1d_pct": "double",
    "ma_7": "double",
    "ma_30": "double",
}
FETCH = {"fetch_id": "bigint", "watchlist_id": "bigint", "dt": "date"}

# Sort keys for responses, polled records and loaded rows. The highest value is the latest.
RESPONSE_ORDER = ("landed_at", "fetch_id")
RECORD_ORDER = ("received_at", "record_id")
LOAD_ORDER = ("loaded_at", "row_id")

# Lineage columns: the timestamp and id of the response or loaded row that last wrote a silver row.
ORIGIN = {"origin_at": "timestamp", "origin_id": "bigint"}

INPUTS: Mapping[str, Columns] = {
    "market_snapshots": {**FETCH, "landed_at": "timestamp", "payload": "string"},
    "fetch_log": {
        **FETCH,
        "mode": "string",
        "requested_at_utc": "string",
        "loaded_from": "string",
        "coins": "array<string>",
        "status_code": "int",
        "url": "string",
    },
    "watchlists": {
        "watchlist_id": "bigint",
        "vs_currency": "string",
        "coin_ids": "array<string>",
    },
    "market_records": {
        "record_id": "bigint",
        "dt": "date",
        "received_at": "timestamp",
        **SOURCE_FIELDS,
    },
    "market_loads": {
        "row_id": "bigint",
        "load_id": "bigint",
        "loaded_at": "timestamp",
        **DAILY_ROW,
        "source": "string",
    },
    "daily_market": SILVER_ROW,
    "daily_metrics": {**METRICS_ROW, "updated_at": "timestamp"},
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "value": "double",
    },
}


def to_ddl(columns: Columns) -> str:
    """Convert ``columns`` to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
