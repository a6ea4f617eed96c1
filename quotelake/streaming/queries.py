"""Entry points that run each streaming job given a SparkSession and an input data directory.

Each creates a scratch lake under ``spark.checkpoint.dir``, processes all available files, and returns the
output table.
"""

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.instants import now
from quotelake.plans.lake import create_scratch_lake
from quotelake.schemas import DAILY_ROW, METRICS_ROW
from quotelake.sources.inputs import input_path, stream_input, stream_responses
from quotelake.streaming import alerts, fetches, layers, quotes, tables, windows


def stream_snapshots_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the response stream and return each row with its source fetch ID."""
    lake = create_scratch_lake(spark)
    layers.follow_responses(lake, stream_responses(spark, data_dir)).awaitTermination()
    return lake.silver.read().selectExpr(*DAILY_ROW, "origin_id AS fetch_id")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each coin."""
    lake = create_scratch_lake(spark)
    quotes.keep_board(
        lake, stream_input(spark, data_dir, "market_records")
    ).awaitTermination()
    return lake.table(tables.QUOTE_BOARD).read().drop("bucket")


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated quotes from the record stream."""
    lake = create_scratch_lake(spark)
    quotes.keep_distinct_quotes(
        lake, stream_input(spark, data_dir, "market_records")
    ).awaitTermination()
    return lake.table(tables.DISTINCT_QUOTES).read().drop("date")


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC candles per coin, excluding late records."""
    lake = create_scratch_lake(spark)
    windows.keep_candles(
        lake, stream_input(spark, data_dir, "market_records")
    ).awaitTermination()
    return lake.table(tables.CANDLES).read().select(*tables.CANDLE_COLUMNS)


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's average price over 24-hour windows that slide every six hours."""
    lake = create_scratch_lake(spark)
    windows.keep_averages(
        lake, stream_input(spark, data_dir, "market_records")
    ).awaitTermination()
    return lake.table(tables.SLIDING_AVERAGES).read().drop("date")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price moves of at least 10% since the coin's last alert."""
    lake = create_scratch_lake(spark)
    alerts.watch_prices(
        lake, stream_input(spark, data_dir, "market_records")
    ).awaitTermination()
    return lake.table(tables.ALERTS).read().drop("date")


def stream_fetch_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests matched to a response within one hour, plus unmatched requests and responses."""
    lake = create_scratch_lake(spark)
    streams = (
        stream_input(spark, data_dir, name)
        for name in ("fetch_log", "market_snapshots")
    )
    fetches.match_fetches(lake, *streams).awaitTermination()
    return lake.table(tables.FETCH_OUTCOMES).read().drop("block")
