"""A primary-keyed table of plain Parquet or JSON files with atomic writes.

Spark has no MERGE for plain files, so a write reads the affected partitions, joins them with the incoming
rows, and rewrites them. Other files are left untouched. Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from quotelake.errors import LakeError
from quotelake.functions.instants import ISO_MICROS_FORMAT
from quotelake.operators.merge import enforce_primary_key, key_violations_raised, upsert
from quotelake.schemas import Columns, to_ddl
from quotelake.session import cached
from quotelake.sources.folders import GLOB_CHARACTERS, Folder
from quotelake.sources.versions import (
    Version,
    list_stale_version_files,
    read_latest_version,
    publish,
    get_write_version,
)

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampFormat": ISO_MICROS_FORMAT,
        "timeZone": "UTC",
        "lineSep": "\n",
        "mode": "FAILFAST",
        # By default the reader rejects strings over 20 million characters, but the writer has no such limit.
        "maxStringLen": str(2**31 - 1),
    },
}

# Rows are distributed by key at write time, so each task writes one file per table partition. Above this
# many partitions, shuffle by the partition column first to avoid small files.
MAX_FILES_PER_TASK = 4

# Partition values as strings. None means all partitions.
Partitions = set[str] | None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key, partitioning and write behavior."""

    name: str
    columns: Columns
    keys: tuple[str, ...]
    partition_by: str | None = None
    """Partition column: a date or small integer determined by the primary key."""
    by_month: bool = False
    """Whether to partition dates by month instead of by day."""
    defaults: Mapping[str, str] = field(default_factory=dict)
    """Default SQL expressions for missing columns. Missing columns without a default are null."""
    insert_only: tuple[str, ...] = ()
    """Columns that an upsert sets on insert and never updates."""
    newer_by: tuple[str, ...] = ()
    """Ordering columns for upserts. An incoming row must be at least as recent as the stored row to replace it."""
    version_column: str | None = None
    """Column automatically set to the table version that last wrote the row."""
    format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    """Spark writer options that are not needed for reading, such as compression."""


class Table:
    """A table defined by ``spec`` and stored under ``path``.

    Null or duplicate keys raise ``KeyViolationError``. Passing the ``dates`` of the incoming rows avoids a scan
    to find the affected partitions. ``notes`` holds small metadata values committed atomically with the data.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        if set(path) & set(GLOB_CHARACTERS):
            raise LakeError(
                f"a table's path must hold none of {GLOB_CHARACTERS}, or its files are not found: {path}"
            )
        self.spark, self.spec = spark, spec
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def create(self, source_path: str | None = None) -> "Table":
        """Create the table if it does not exist, either empty or backed by the dataset at ``source_path``.

        The source is read in place and never copied or modified. It must be unique on the primary key.
        """
        if not self.exists():
            source_dir = Folder(self.spark, source_path) if source_path else None
            if source_dir and not source_dir.exists():
                raise LakeError(
                    f"{self.spec.name} cannot start from {source_path}, which does not exist"
                )
            publish(
                self._folder,
                Version(self.spec.by_month, source_dir and source_dir.full_path()),
            )
        return self

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return read_latest_version(self._folder) is not None

    def current(self) -> Version:
        """Return the latest version, or an empty version if the table does not exist."""
        return read_latest_version(self._folder) or Version(self.spec.by_month)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only the rows for ``dates`` using partition pruning."""
        version = self.current()
        if dates is None:
            return self._read(version, None)
        df = self._read(version, _partition_values(dates, version.by_month))
        return (
            df.filter(self._within(set(map(str, dates)), by_month=False))
            if version.by_month
            else df
        )

    def written_since(self, since_version: int) -> DataFrame:
        """Read rows written after ``since_version``, or their entire partitions if there is no version column."""
        version = self.current()
        column = self.spec.version_column
        changed = {
            part
            for part, writes in version.writes.items()
            if any(get_write_version(w) > since_version for w in writes)
        }
        return self._read(version, changed).filter(
            f"`{column}` > {since_version}" if column else "true"
        )

    def upsert(
        self,
        df: DataFrame,
        dates: Collection[date] | None = None,
        notes: dict | None = None,
    ) -> int:
        """Upsert ``df`` according to the table spec and return the input row count."""
        version = self.current()
        spec = self.spec
        observation = Observation()
        with self._touched(version, self._checked(version, df), dates) as (
            df,
            partitions,
        ):
            df = df.observe(observation, expr("count(1) AS rows"))
            if not self._is_empty(version, partitions):
                df = upsert(
                    self._read(version, partitions),
                    df,
                    spec.keys,
                    spec.insert_only,
                    spec.newer_by,
                )
            has_rows = self._write(version, df, partitions, notes)
        return observation.get.get("rows", 0) if has_rows else 0

    def insert_new(self, df: DataFrame, dates: Collection[date] | None = None) -> None:
        """Append rows whose key is not already in the table. This operation is idempotent."""
        version = self.current()
        with self._touched(version, self._checked(version, df), dates) as (
            df,
            partitions,
        ):
            if self._is_empty(version, partitions):
                self._write(version, df, partitions)
                return
            existing_df = self._read(version, partitions)
            new_df = df.join(existing_df, list(self.spec.keys), "left_anti")
            if version.adopted:
                self._write(version, existing_df.unionByName(new_df), partitions)
            else:
                self._write(version, new_df, partitions, append=True)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        version = self.current()
        with self._touched(version, df, None) as (df, partitions):
            merged_df = merge_fn(self._read(version, partitions), df)
            self._write(version, self._checked(version, merged_df), partitions, notes)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, notes: dict | None = None
    ) -> None:
        """Atomically delete the rows matching ``keys_df`` and insert ``df``, whose keys must be in ``keys_df``."""
        version = self.current()
        with self._touched(version, keys_df, None) as (keys_df, partitions):
            retained_df = self._read(version, partitions).join(
                keys_df, list(self.spec.keys), "left_anti"
            )
            self._write(
                version,
                self._checked(version, df).unionByName(retained_df),
                partitions,
                notes,
            )

    def replace_dates(
        self, df: DataFrame, dates: Collection[date], grouped: bool = False
    ) -> None:
        """Overwrite all rows for ``dates`` with ``df``, which must be unique on the primary key.

        Set ``grouped`` to skip the shuffle when each task already holds only a few dates.
        """
        version = self.current()
        df = self._typed(version, df)
        partitions = _partition_values(dates, version.by_month)
        if version.by_month:
            other_dates_filter = (
                f"NOT ({self._within(set(map(str, dates)), by_month=False)})"
            )
            df = df.union(self._read(version, partitions).filter(other_dates_filter))
        self._write(version, df, partitions, regroup=False if grouped else None)

    def overwrite(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table. Keys are not validated, as ``df`` is assumed to be derived from keyed tables."""
        version = self.current()
        self._write(version, self._typed(version, df), None, notes)

    def compact(self) -> int:
        """Compact partitions that appends have fragmented across directories and return their count."""
        version = self.current()
        fragmented = {
            part for part, writes in version.writes.items() if len(writes) > 1
        }
        if fragmented:
            self._write(
                version, self._read(version, fragmented), fragmented, regroup=True
            )
        return len(fragmented)

    def superseded(self) -> list[str]:
        """List unreferenced data directories and stale version files for a retention policy to expire."""
        version = self.current()
        unreferenced = set(self._folder.matching("write=*/*=*")) - set(
            self._folders(version, None)
        )
        # A directory with a higher version number may belong to a write in progress.
        folders = [
            name
            for name in sorted(unreferenced)
            if get_write_version(name) <= version.number
        ]
        return [
            f"{self.path}/{name}"
            for name in folders + list_stale_version_files(self._folder)
        ]

    def _partitioning(self, version: Version) -> tuple[str, str]:
        """Return the physical partition column name and the SQL expression for its value."""
        column = self.spec.partition_by
        if column is None:
            return "part", "0"
        return (
            ("month", f"trunc(`{column}`, 'month')")
            if version.by_month
            else (column, f"`{column}`")
        )

    def _within(self, partitions: Collection[str], by_month: bool) -> str:
        """Build a SQL filter for ``partitions`` that supports predicate pushdown."""
        column = self.spec.partition_by
        if not partitions or column is None:
            return str(bool(partitions))
        values = [
            f"cast('{part}' AS {self.spec.columns[column]})"
            for part in sorted(partitions)
        ]
        if by_month:
            range_filter = f"`{column}` BETWEEN {values[0]} AND last_day({values[-1]})"
            return f"{range_filter} AND trunc(`{column}`, 'month') IN ({', '.join(values)})"
        return f"`{column}` IN ({', '.join(values)})"

    def _folders(self, version: Version, partitions: Partitions) -> list[str]:
        partition_col, _ = self._partitioning(version)
        selected = sorted(
            part for part in version.writes if partitions is None or part in partitions
        )
        return [
            f"write={write_id}/{partition_col}={part}"
            for part in selected
            for write_id in version.writes[part]
        ]

    def _is_empty(self, version: Version, partitions: Partitions) -> bool:
        return not version.adopted and not self._folders(version, partitions)

    def _scan(self, paths: list[str], **options: str) -> DataFrame:
        spec = self.spec
        reader = self.spark.read.schema(to_ddl(spec.columns)).options(
            **FORMAT_OPTIONS[spec.format], **options
        )
        return reader.load(paths, spec.format).selectExpr(
            *(f"`{name}`" for name in spec.columns)
        )

    def _read(self, version: Version, partitions: Partitions) -> DataFrame:
        scans = []
        if folders := self._folders(version, partitions):
            scans.append(
                self._scan(
                    [f"{self.path}/{folder}" for folder in folders], basePath=self.path
                )
            )
        if version.adopted:
            if partitions is None:
                unwritten_filter = (
                    f"NOT ({self._within(version.writes, version.by_month)})"
                )
            else:
                unwritten_filter = self._within(
                    partitions - set(version.writes), version.by_month
                )
            scans.append(self._scan([version.adopted]).filter(unwritten_filter))
        if not scans:
            null_exprs = (
                f"cast(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self.spec.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        return scans[0] if len(scans) == 1 else scans[0].union(scans[1])

    def _typed(self, version: Version, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with their defaults."""
        input_cols, spec = set(df.columns), self.spec
        exprs = {
            name: f"`{name}`" if name in input_cols else spec.defaults.get(name, "NULL")
            for name in spec.columns
        }
        if spec.version_column:
            exprs[spec.version_column] = str(version.number + 1)
        return df.selectExpr(
            *(
                f"cast({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in spec.columns.items()
            )
        )

    def _checked(self, version: Version, df: DataFrame) -> DataFrame:
        return enforce_primary_key(self._typed(version, df), self.spec.keys)

    @contextmanager
    def _touched(
        self, version: Version, df: DataFrame, dates: Collection[date] | None
    ) -> Iterator[tuple[DataFrame, Partitions]]:
        """Yield ``df`` and its affected partitions, using None (all) to skip the lookup for an empty table."""
        _, partition_expr = self._partitioning(version)
        if self.spec.partition_by is None:
            yield df, {partition_expr}
        elif dates is not None:
            yield df, _partition_values(dates, version.by_month)
        elif self._is_empty(version, None):
            yield df, None
        else:
            with cached(df):
                with key_violations_raised(self.spec.name):
                    partition_rows = (
                        df.selectExpr(f"cast({partition_expr} AS string)")
                        .distinct()
                        .collect()
                    )
                yield df, {part for (part,) in partition_rows}

    def _write(
        self,
        version: Version,
        df: DataFrame,
        partitions: Partitions,
        notes: dict | None = None,
        append: bool = False,
        regroup: bool | None = None,
    ) -> bool:
        """Write ``df`` to ``partitions``, commit a new version, and return whether any rows were written."""
        partition_col, partition_expr = self._partitioning(version)
        df = df.withColumn(partition_col, expr(partition_expr))
        if regroup is None:
            regroup = (
                len(partitions) > MAX_FILES_PER_TASK
                if partitions is not None
                else not version.by_month
            )
        if regroup:
            # Rebalancing splits large partitions and coalesces small ones to produce evenly sized files.
            df = df.hint("rebalance", partition_col)

        write_id = version.next_write()
        with key_violations_raised(self.spec.name):
            writer = df.write.partitionBy(partition_col).options(
                **FORMAT_OPTIONS[self.spec.format]
            )
            writer.save(
                f"{self.path}/write={write_id}",
                self.spec.format,
                **self.spec.write_options,
            )
        written = {
            folder.rpartition("=")[2]
            for folder in self._folder.matching(f"write={write_id}/{partition_col}=*")
        }

        if partitions is None:
            version = replace(version, adopted=None, writes={})
        elif not written <= partitions:
            raise LakeError(
                f"rows for {self.path} lie outside the given dates: {sorted(written - partitions)}"
            )
        replaced = () if append else partitions or ()
        publish(self._folder, version.after(write_id, written, replaced, notes or {}))
        return bool(written)


def _partition_values(dates: Collection[date], by_month: bool) -> set[str]:
    return {str(day.replace(day=1) if by_month else day) for day in dates}


def collect_distinct_dates(df: DataFrame, column: str = "date") -> set[date]:
    """Collect the distinct dates in ``column`` to the driver. The result is small: at most one value per day."""
    return {day for (day,) in df.select(column).distinct().collect()}
