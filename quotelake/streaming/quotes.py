"""Maintain the latest quote per coin and a deduplicated quote history from the record stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.instants import utc_date
from quotelake.operators.merge import latest_per_key
from quotelake.plans.lake import Lake
from quotelake.plans.records import filter_identified_records, filter_timestamped_quotes
from quotelake.streaming.runner import start_stream
from quotelake.streaming.tables import DISTINCT_QUOTES, QUOTE_COLUMNS, QUOTE_BOARD


def _upsert_latest_quotes(lake: Lake, quotes: DataFrame) -> None:
    lake.table(QUOTE_BOARD).upsert(
        latest_per_key(quotes, QUOTE_BOARD.keys, QUOTE_BOARD.newer_by)
    )


def keep_board(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each coin's latest quote by event time. A late record never overwrites a newer quote."""
    quotes = filter_timestamped_quotes(records).select(
        *(name for name in QUOTE_BOARD.columns if name != "bucket")
    )
    return start_stream(lake, "board", quotes, _upsert_latest_quotes, every)


def _insert_distinct_quotes(lake: Lake, records: DataFrame) -> None:
    quotes = records.groupBy(*QUOTE_COLUMNS).agg(expr("min(record_id) AS record_id"))
    lake.table(DISTINCT_QUOTES).insert_new(
        quotes.withColumn("date", expr(utc_date("last_updated")))
    )


def keep_distinct_quotes(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append quotes deduplicated on coin, quote time and price, regardless of how late duplicates arrive."""
    valid_records = filter_identified_records(records).filter(
        "last_updated IS NOT NULL AND current_price IS NOT NULL"
    )
    quotes = valid_records.select(*QUOTE_COLUMNS, "record_id")
    return start_stream(
        lake,
        "quotes",
        quotes,
        _insert_distinct_quotes,
        every,
        appends_to=[DISTINCT_QUOTES],
    )
