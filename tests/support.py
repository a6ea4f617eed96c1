"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.schemas import INPUTS, to_ddl
from quotelake.sources import versions
from quotelake.sources.folders import Folder
from quotelake.sources.versions import Version


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 March 2024."""
    return date(2024, 3, 1) + timedelta(offset)


def hour(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` hours after the start of ``day(0)``."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=offset)


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [r if isinstance(r, Mapping) else dict(zip(fields.names, r)) for r in rows],
        fields,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is an input table name or a DDL string; omitted values are null."""
    return spark.createDataFrame(
        _to_arrow_table(to_ddl(INPUTS[schema]) if schema in INPUTS else schema, rows)
    )


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of the input table ``table_name`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(to_ddl(INPUTS[table_name]), rows), path)


def make_response(
    fetch_id: int, payload: object, dt: date = day(0), watchlist_id: int = 1
) -> dict:
    """Build a raw response; higher ids land later. Lists and dicts are serialized to JSON; strings are used as is."""
    text = json.dumps(payload) if isinstance(payload, list | dict) else payload
    return {
        "fetch_id": fetch_id,
        "watchlist_id": watchlist_id,
        "dt": dt,
        "landed_at": hour(fetch_id),
        "payload": text,
    }


def quotes(**prices: object) -> list[dict]:
    """Build a response payload from ``coin=price`` keyword arguments."""
    return [{"id": coin, "current_price": price} for coin, price in prices.items()]


def make_price_rows(
    coin: str, prices: Iterable[float | None], first_day: int = 0
) -> list[dict]:
    """Build silver rows for one coin on consecutive dates."""
    return [
        {"coin_id": coin, "date": day(n), "price_usd": price}
        for n, price in enumerate(prices, first_day)
    ]


def make_load_row(
    row_id: int,
    coin: str | None,
    day_offset: int,
    price: float | None,
    **overrides: object,
) -> dict:
    """Build a load row for ``day(day_offset)``. By default each row is a separate load, and higher ids load later."""
    row = {
        "row_id": row_id,
        "load_id": row_id,
        "loaded_at": hour(row_id),
        "coin_id": coin,
        "date": day(day_offset),
    }
    return row | {"price_usd": price} | overrides


def make_record(
    record_id: int,
    coin: str | None,
    price: float | None,
    hours: float = 0,
    **overrides: object,
) -> dict:
    """Build a polled record that was quoted and received at ``hour(hours)``."""
    time_fields = {
        "dt": hour(hours).date(),
        "received_at": hour(hours),
        "last_updated": hour(hours),
    }
    return (
        {"record_id": record_id, "id": coin, "current_price": price}
        | time_fields
        | overrides
    )


def make_log_entry(fetch_id: int, dt: date = day(0), **overrides: object) -> dict:
    """Build a log entry for a successful API fetch of watchlist 1; higher ids are requested later."""
    entry = {
        "fetch_id": fetch_id,
        "watchlist_id": 1,
        "dt": dt,
        "mode": "api",
        "status_code": 200,
    }
    return entry | {"requested_at_utc": hour(fetch_id).isoformat()} | overrides


def values(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    column_values = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(zip(*column_values), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so floating-point error does not change the row order."""
    non_floats = [value for value in row if not isinstance(value, float)]
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [
        (type(value).__name__, str(value) if isinstance(value, list) else value)
        for value in non_floats + floats
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(statement).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        "list"
        if pa.types.is_list(dtype)
        else "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-14) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema}, expected {expected_schema}"
    diffs = [
        (a, b)
        for a, b in zip(values(actual), values(expected))
        if not all(map(_is_close, a, b))
    ]
    assert (
        not diffs
    ), f"{len(diffs)} rows differ; the first is {diffs[0][0]}, expected {diffs[0][1]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def read_all_files(path: str) -> dict[Path, bytes]:
    """Return the contents of every file under a directory, keyed by path."""
    return {file: file.read_bytes() for file in Path(path).rglob("*") if file.is_file()}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(table_name: str) -> Iterator[None]:
    """Simulate a job being killed after writing files for this table but before publishing the new version."""

    def publish(folder: Folder, version: Version) -> None:
        if version.number and folder.path.endswith(f"/{table_name}"):
            raise Stopped(table_name)
        versions.publish(folder, version)

    with mock.patch("quotelake.sources.table.publish", publish):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the shuffle bytes written by a local session while building and executing a DataFrame."""
    executor_metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    shuffle_counter = executor_metrics.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = shuffle_counter.getCount()
    build_df().write.format("noop").mode("overwrite").save()
    return shuffle_counter.getCount() - bytes_before


def measure_max_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of ``df``."""
    # Collect all columns; otherwise column pruning would remove the operators being measured.
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
