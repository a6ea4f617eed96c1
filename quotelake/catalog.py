"""Registry of named queries, streams and lake tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.analytics import queries as analytics_queries
from quotelake.audits import queries as audit_queries
from quotelake.models import queries as model_queries
from quotelake.plans import lake as job_tables
from quotelake.plans import queries as job_queries
from quotelake.plans.lake import Lake
from quotelake.sources.inputs import BATCH_BYTES, stream_input
from quotelake.sources.table import Table, TableSpec
from quotelake.streaming import alerts, fetches, layers, quotes, windows
from quotelake.streaming import queries as stream_queries
from quotelake.streaming import tables as stream_tables

Query = Callable[[SparkSession, str], DataFrame]


def _get_public_functions(module: ModuleType) -> list[Query]:
    functions = (
        obj
        for obj in vars(module).values()
        if inspect.isfunction(obj) and inspect.getmodule(obj) is module
    )
    return [function for function in functions if not function.__name__.startswith("_")]


QUERIES = {
    query.__name__: query
    for module in (
        job_queries,
        audit_queries,
        analytics_queries,
        stream_queries,
        model_queries,
    )
    for query in _get_public_functions(module)
}

# Maps each stream name to its start function and input tables.
STREAMS = {
    "responses": (layers.follow_responses, ["market_snapshots"]),
    "corrections": (layers.follow_corrections, ["market_loads"]),
    "board": (quotes.keep_board, ["market_records"]),
    "quotes": (quotes.keep_distinct_quotes, ["market_records"]),
    "candles": (windows.keep_candles, ["market_records"]),
    "averages": (windows.keep_averages, ["market_records"]),
    "alerts": (alerts.watch_prices, ["market_records"]),
    "fetches": (fetches.match_fetches, ["fetch_log", "market_snapshots"]),
}

TABLES = {
    spec.name: spec
    for module in (stream_tables, job_tables)
    for spec in vars(module).values()
    if isinstance(spec, TableSpec)
}


def start(
    lake: Lake,
    name: str,
    data_dir: str,
    every: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> StreamingQuery:
    """Start the stream ``name`` on the input tables under ``data_dir``, resuming from its checkpoint."""
    start_stream, inputs = STREAMS[name]
    return start_stream(
        lake,
        *(stream_input(lake.spark, data_dir, table, batch_bytes) for table in inputs),
        every
    )


def list_existing_tables(lake: Lake) -> list[Table]:
    """Return the tables that exist in ``lake``, sorted by name."""
    tables = (lake.table(TABLES[name]) for name in sorted(TABLES))
    return [table for table in tables if table.exists()]


def register_views(lake: Lake) -> None:
    """Register the current snapshot of each existing table as a temporary view with the same name."""
    for table in list_existing_tables(lake):
        table.read().createOrReplaceTempView(table.spec.name)
