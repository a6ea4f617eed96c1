"""Readers for responses stored as one JSON document per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from quotelake.functions.instants import parse_timestamp
from quotelake.schemas import FETCH, INPUTS, to_ddl
from quotelake.sources.file_trees import FILE_PATH, read_files_by_name
from quotelake.sources.folders import Folder


def strip_scheme(path: str) -> str:
    """Return SQL that strips the scheme and host from a path, so that ``file:/a`` and ``/a`` compare equal."""
    return f"regexp_replace({path}, '^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?', '')"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` as one row with its path (``file``) and contents (``payload``)."""
    if not Folder(spark, folder).exists():
        return spark.range(0).selectExpr(
            "string(NULL) AS file", "string(NULL) AS payload"
        )
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr(f"{strip_scheme(FILE_PATH)} AS file", "value AS payload")


def read_dated_files(
    spark: SparkSession,
    root: str,
    payload_name: str,
    metadata_name: str,
    watchlist_id: int = 0,
    staging: str | None = None,
) -> DataFrame:
    """Return one row per ``dt=YYYY-MM-DD`` partition under ``root`` with a response file, a metadata file or both.

    Each row has the response and fetch log columns (null where a file is missing) and a ``problem`` column for the
    metadata file: 'absent', 'unreadable' or null. ``root`` contains either the data for ``watchlist_id`` or one
    ``watchlist_id=N`` directory per watchlist. This layout records neither fetch ids nor arrival times, so the
    watchlist id is used as each date's ``fetch_id`` and the request time as ``landed_at``.

    Reading many watchlists from HDFS or an object store requires a ``staging`` directory that exists for as long as
    the result is used. It receives the raw file contents, including access keys, so it should be temporary.
    """

    def read_partition_files(name: str, text_column: str) -> DataFrame:
        files = read_files_by_name(spark, root, name, staging)
        watchlist_id_sql = "try_cast(regexp_extract(file, '/watchlist_id=([^/]+)/dt=[^/]+/[^/]+$') AS bigint)"
        dated_files = files.selectExpr(
            f"nvl({watchlist_id_sql}, {watchlist_id:d}L) AS watchlist_id",
            "try_cast(regexp_extract(file, '/dt=([0-9]{4}-[0-9][0-9]-[0-9][0-9])/[^/]+$') AS date) AS dt",
            f"text AS {text_column}",
        )
        return dated_files.filter("dt IS NOT NULL")

    fields = {
        name: data_type
        for name, data_type in INPUTS["fetch_log"].items()
        if name not in FETCH
    }
    parsed = from_json(
        "text",
        to_ddl(fields | {"broken": "string"}),
        {"columnNameOfCorruptRecord": "broken"},
    )
    metadata = read_partition_files(metadata_name, "text").withColumn("meta", parsed)
    partitions = read_partition_files(payload_name, "payload").join(
        metadata, ["watchlist_id", "dt"], "full_outer"
    )
    problem_sql = "CASE WHEN text IS NULL THEN 'absent' WHEN meta IS NULL OR meta.broken IS NOT NULL THEN 'unreadable' END"
    entries = partitions.selectExpr("*", f"{problem_sql} AS problem").selectExpr(
        "watchlist_id AS fetch_id",
        *("watchlist_id", "dt", "payload", "problem"),
        *(f"IF(problem IS NULL, meta.{name}, NULL) AS {name}" for name in fields),
    )
    return entries.selectExpr(
        "*", f"{parse_timestamp('requested_at_utc')} AS landed_at"
    )
