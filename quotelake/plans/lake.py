"""Table definitions and storage layout of the lake."""

from dataclasses import replace

from pyspark.sql import SparkSession

from quotelake.schemas import (
    DAILY_KEY,
    DAILY_ROW,
    DEFAULT_SOURCE,
    FETCH,
    INPUTS,
    ORIGIN,
    RESPONSE_ORDER,
    SILVER_ROW,
)
from quotelake.session import scratch_folder
from quotelake.sources.table import Table, TableSpec

# Raw data is partitioned by logical date and stored as JSON Lines, with each payload as an unmodified string.
BRONZE = TableSpec(
    "bronze",
    INPUTS["market_snapshots"],
    keys=("dt", "watchlist_id"),
    partition_by="dt",
    newer_by=RESPONSE_ORDER,
    format="json",
)
ARCHIVE = TableSpec(
    "archive",
    INPUTS["market_snapshots"],
    keys=("dt", "fetch_id"),
    partition_by="dt",
    format="json",
)
MANIFEST = TableSpec(
    "manifest",
    {
        "watchlist_id": "bigint",
        "dt": "date",
        "fetch_id": "bigint",
        "mode": "string",
        "requested_at": "timestamp",
        "loaded_from": "string",
        "coins": "array<string>",
        "status_code": "int",
        "url": "string",
    },
    keys=("dt", "watchlist_id"),
    partition_by="dt",
    newer_by=("requested_at", "fetch_id"),
)
# Request metadata per bronze document. Unlike a manifest entry, it always describes the fetch that produced it.
DOCUMENT_REQUESTS = TableSpec(
    "document_requests",
    {
        **FETCH,
        "landed_at": "timestamp",
        "logged": "boolean",
        **{
            name: MANIFEST.columns[name]
            for name in ("mode", "requested_at", "loaded_from", "status_code", "url")
        },
        "requested_ids": "array<string>",
    },
    keys=BRONZE.keys,
    partition_by="dt",
    newer_by=RESPONSE_ORDER,
)
BROKEN_METADATA = TableSpec(
    "broken_metadata",
    {"watchlist_id": "bigint", "dt": "date", "problem": "string"},
    keys=BRONZE.keys,
    partition_by="dt",
    by_month=True,
)
RECORD_PAGES = TableSpec(
    "record_pages",
    {
        "dt": "date",
        "page": "int",
        "records": "bigint",
        "first_record_id": "bigint",
        "last_record_id": "bigint",
        "payload": "string",
    },
    keys=("dt", "page"),
    partition_by="dt",
    format="json",
)
QUARANTINE = TableSpec(
    "quarantine",
    {
        "fetch_id": "bigint",
        "pos": "int",
        "dt": "date",
        "reason": "string",
        "element": "string",
    },
    keys=("dt", "fetch_id", "pos"),
    partition_by="dt",
)
REJECTED_RESPONSES = TableSpec(
    "refused_responses",
    {**FETCH, "verdict": "string"},
    keys=("dt", "fetch_id"),
    partition_by="dt",
    by_month=True,
)
REJECTED_LOADS = TableSpec(
    "refused_loads", {"load_id": "bigint", "violation": "string"}, keys=("load_id",)
)
WITHDRAWN_LOADS = TableSpec("withdrawn_loads", {"load_id": "bigint"}, keys=("load_id",))
REPLAYED = TableSpec(
    "replayed",
    {"fetch_id": "bigint", **DAILY_ROW, "requested": "boolean"},
    keys=("date", "fetch_id", "coin_id"),
    partition_by="date",
    by_month=True,
)
SILVER = TableSpec(
    "silver",
    {**SILVER_ROW, **ORIGIN, "stored_by": "bigint"},
    keys=DAILY_KEY,
    partition_by="date",
    by_month=True,
    defaults={"source": f"'{DEFAULT_SOURCE}'", "ingested_at": "current_timestamp()"},
    insert_only=("source",),
    version_column="stored_by",
)
GOLD = TableSpec(
    "gold",
    INPUTS["daily_metrics"],
    keys=DAILY_KEY,
    partition_by="date",
    by_month=True,
    defaults={"updated_at": "current_timestamp()"},
)
# Each coin's latest prices, so gold rows for a new date can be computed without scanning silver history.
PRICE_TAILS = TableSpec(
    "price_tails",
    {"coin_id": "string", "tail": "array<struct<date:date,price_usd:double>>"},
    keys=("coin_id",),
)
OPEN_GAPS = TableSpec(
    "open_holes",
    {"coin_id": "string", "date": "date", "has_row": "boolean"},
    keys=DAILY_KEY,
    partition_by="date",
    by_month=True,
)
TRADES = TableSpec(
    "trades",
    {"coin_id": "string", "date": "date", "side": "string", "price_usd": "double"},
    keys=DAILY_KEY,
    partition_by="date",
    by_month=True,
)


class Lake:
    """A root directory with one subdirectory per table.

    Derived tables are partitioned by month to avoid the small files problem. A ``large`` lake partitions
    them by day, so a daily upsert rewrites only that day. It also compresses its raw documents, since it
    has enough files to use all cores without splitting any. The layout is chosen by the lake's owner
    and does not affect stored values.
    """

    def __init__(self, spark: SparkSession, root: str, large: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.large = large

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Lake":
        """Open the lake at ``root``, inferring ``large`` from the silver table's partitioning."""
        return cls(spark, root, large=not cls(spark, root).silver.current().by_month)

    def table(self, spec: TableSpec) -> Table:
        """Return this lake's table for ``spec``. The table is created on first write."""
        if self.large:
            spec = replace(
                spec,
                by_month=False,
                write_options={"compression": "gzip"} if spec.format == "json" else {},
            )
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    @property
    def bronze(self) -> Table:
        """The latest raw document for each watchlist and logical date."""
        return self.table(BRONZE)

    @property
    def silver(self) -> Table:
        """One cleaned row per coin and date."""
        return self.table(SILVER)

    @property
    def gold(self) -> Table:
        """The return and moving averages for each silver row."""
        return self.table(GOLD)

    def create_tables(
        self, silver_from: str | None = None, gold_from: str | None = None
    ) -> "Lake":
        """Create silver and gold if they do not exist, either empty or seeded from existing Parquet data."""
        self.silver.create(silver_from)
        self.gold.create(gold_from)
        return self


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory. ``spark.quotelake.large`` enables the large layout."""
    large = spark.conf.get("spark.quotelake.large", "false").lower() == "true"
    return Lake(spark, scratch_folder(spark, "lake"), large)
