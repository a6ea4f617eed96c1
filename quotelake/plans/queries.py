"""Job entry points that take a Spark session and a directory of input tables.

Inputs are read-only. Jobs that write run in a new lake under ``spark.checkpoint.dir``, seed it from the
stored silver and gold tables as needed, and return results read back from that lake.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import MissingPayloadError
from quotelake.functions.instants import now
from quotelake.operators.payloads import parse_typed_records
from quotelake.plans import bronze, daily, records, requests
from quotelake.plans.lake import (
    MANIFEST,
    QUARANTINE,
    RECORD_PAGES,
    Lake,
    create_scratch_lake,
)
from quotelake.plans.silver import load_documents
from quotelake.schemas import DAILY_KEY, DAILY_ROW, METRICS_ROW, SILVER_ROW
from quotelake.session import prepare_for_responses
from quotelake.sources.inputs import input_path, read_input, read_responses

# Default write timestamp for jobs that include it in their output; fixed so results are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 4, 10, tzinfo=UTC)


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_scratch_lake(spark)
    lake.silver.create(input_path(data_dir, "daily_market"))
    return lake


def _create_populated_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_lake_with_silver(spark, data_dir)
    lake.gold.create(input_path(data_dir, "daily_metrics"))
    return lake


def _archive_snapshots(lake: Lake, data_dir: str) -> DataFrame:
    prepare_for_responses(lake.spark)
    return bronze.archive_responses(
        lake, read_input(lake.spark, data_dir, "market_snapshots")
    )


def _run_daily(
    lake: Lake, data_dir: str, day: date | None, run_time: datetime
) -> DataFrame:
    spark = lake.spark
    day = (
        day
        or read_input(spark, data_dir, "market_snapshots").agg(F.max("dt")).first()[0]
    )
    if day is None:
        raise MissingPayloadError("there are no responses")
    daily.run_daily(
        lake,
        read_responses(spark, data_dir),
        read_input(spark, data_dir, "fetch_log"),
        day,
        run_time,
    )
    return lake.gold.read()


def daily_run(spark: SparkSession, data_dir: str, day: date | None = None) -> DataFrame:
    """Run the daily job for the logical date ``day`` (default: the latest with a response) and return gold."""
    return _run_daily(
        _create_populated_lake(spark, data_dir), data_dir, day, now()
    ).select(*METRICS_ROW)


def catch_up_run(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill from ``first`` through ``last`` (default: all dates) and return gold."""
    lake = _create_populated_lake(spark, data_dir)
    daily.run_backfill(
        lake,
        read_responses(spark, data_dir),
        read_input(spark, data_dir, "fetch_log"),
        first,
        last,
    )
    return lake.gold.read().select(*METRICS_ROW)


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return gold from the landed responses alone, without existing silver or gold data."""
    lake = create_scratch_lake(spark)
    bronze.land_responses(lake, read_responses(spark, data_dir))
    daily.rebuild(lake)
    return lake.gold.read().select(*METRICS_ROW)


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses and list the stored documents with their element count and SHA-256 hash."""
    lake = create_scratch_lake(spark)
    bronze.land_responses(lake, read_responses(spark, data_dir))
    return lake.bronze.read().selectExpr(
        "watchlist_id",
        "dt",
        "fetch_id",
        "bigint(json_array_length(payload)) AS elements",
        "sha2(payload, 256) AS payload_sha256",
    )


def trace_document_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses and return each stored document's lineage, including request time, mode and coin ids."""
    lake = create_scratch_lake(spark)
    bronze.land_responses(
        lake, read_responses(spark, data_dir), read_input(spark, data_dir, "fetch_log")
    )
    return bronze.read_document_lineage(lake)


def write_ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full fetch log's manifest: one entry per watchlist and date, with the access key removed."""
    lake = create_scratch_lake(spark)
    bronze.write_manifest(lake, read_input(spark, data_dir, "fetch_log"))
    return lake.table(MANIFEST).read()


def read_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all archived responses into records, with every source field in its declared type."""
    lake = create_scratch_lake(spark)
    return parse_typed_records(_archive_snapshots(lake, data_dir))


def quarantine_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every array element skipped by cleaning, with its position and the reason."""
    lake = create_scratch_lake(spark)
    bronze.quarantine_skipped_elements(lake, read_responses(spark, data_dir))
    return lake.table(QUARANTINE).read()


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load all archived responses, including reruns, and return silver. Raises if no rows are loaded."""
    lake = _create_lake_with_silver(spark, data_dir)
    documents_df = _archive_snapshots(lake, data_dir)
    load_documents(lake, documents_df, run_time).require_rows("any date")
    return lake.silver.read().select(*SILVER_ROW)


def create_tables_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and return a new silver table, using column defaults for the source and write timestamp.

    As in every job, calling ``create_tables`` again is a no-op once the tables exist.
    """
    lake = create_scratch_lake(spark).create_tables()
    lake.silver.insert_new(
        read_input(spark, data_dir, "daily_market").select(*DAILY_ROW)
    )
    return lake.create_tables().silver.read().select(*SILVER_ROW)


def compact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the polled records to one silver row per coin and logical date."""
    return records.compact(read_input(spark, data_dir, "market_records"))


def event_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and moving averages over each user's latest event value per day."""
    return records.compute_event_metrics(read_input(spark, data_dir, "events"))


def serialize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the polled records to raw JSON documents that the loader can replay."""
    lake = create_scratch_lake(spark)
    records.export_records(lake, read_input(spark, data_dir, "market_records"))
    return lake.table(RECORD_PAGES).read()


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each watchlist as a request and return it with its id and page size parameters."""
    return requests.validate_watchlists(read_input(spark, data_dir, "watchlists"))


def watchlist_market_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current records for each USD watchlist's coins, by descending market cap."""
    watchlists_df = read_input(spark, data_dir, "watchlists")
    return requests.build_watchlist_pages(
        watchlists_df, read_input(spark, data_dir, "market_records")
    )


def market_listing_page(
    spark: SparkSession, data_dir: str, page: int = 2, page_size: int = 17
) -> DataFrame:
    """Return one page of the full market listing, by descending market cap."""
    return requests.get_listing_page(
        read_input(spark, data_dir, "market_records"), page, page_size
    )
