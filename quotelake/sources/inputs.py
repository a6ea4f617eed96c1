"""Readers for the input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import INPUTS, to_ddl
from quotelake.session import prepare_for_responses
from quotelake.sources.folders import Folder

# The typical size of a Parquet row group, the smallest unit a scan can assign to a task.
ROW_GROUP_BYTES = 128 * 2**20

# Streams process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
BATCH_BYTES = 256 * 2**30


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUTS[table_name])).parquet(
        input_path(data_dir, table_name)
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream an input table's existing and newly arriving files, oldest first.

    Each micro-batch reads up to ``batch_bytes``, but at least one file. With None, it reads all available files.
    """
    reader = spark.readStream.schema(to_ddl(INPUTS[table_name]))
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source requires a directory or glob, so wrap a single file's name in braces to make it a glob.
    is_single_file = Folder(spark, input_path(data_dir, table_name)).is_file()
    return reader.parquet(
        input_path(data_dir, f"{{{table_name}}}" if is_single_file else table_name)
    )


def repartition_small_input(
    rows: DataFrame, data_dir: str, table_name: str, partition_key: str
) -> DataFrame:
    """Repartition ``rows`` across all cores if the input table is too small for its scan to use them all.

    Parsing costs far more than scanning, so a few well-compressed files would leave the cluster idle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    table_dir = Folder(rows.sparkSession, input_path(data_dir, table_name))
    is_small = (
        table_dir.size() < num_cores * ROW_GROUP_BYTES
        and table_dir.file_count() < num_cores
    )
    return rows.repartition(num_cores, partition_key) if is_small else rows


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session for parsing and read the raw responses, repartitioning small inputs."""
    prepare_for_responses(spark)
    responses = read_input(spark, data_dir, "market_snapshots")
    return repartition_small_input(responses, data_dir, "market_snapshots", "fetch_id")


def stream_responses(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Configure the session for parsing and stream the raw responses, repartitioning small inputs."""
    prepare_for_responses(spark)
    responses = stream_input(spark, data_dir, "market_snapshots", batch_bytes)
    return repartition_small_input(responses, data_dir, "market_snapshots", "fetch_id")
