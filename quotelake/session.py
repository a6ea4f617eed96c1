"""Spark session setup, shared scratch space and concurrent job submission."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotelake.errors import LakeError
from quotelake.sources.folders import temporary_folder

# JSON may contain duplicate keys (the last value wins), but Spark rejects such documents by default.
ALLOW_REPEATED_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Only the first setting affects results, so the library works in any session that enables it.
SESSION_SETTINGS = {
    ALLOW_REPEATED_JSON_KEYS: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up this session's unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

COALESCE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = Lock()

Store = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("quotelake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare_for_responses(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, as response parsing requires, in a session not created by ``build_session``."""
    spark.conf.set(ALLOW_REPEATED_JSON_KEYS, "true")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder for the run.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise LakeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="quotelake-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/quotelake/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of ``frame`` with a reliable checkpoint, which survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _write_and_reload(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back, so later passes scan only the data they need."""
    return _write_and_reload(frame, scratch_folder(frame.sparkSession, label))


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames to temporary tables, which are deleted on exit.

    Spark cleans up each table's shuffle files once it is written, so a multi-step job only needs shuffle space for
    its largest step. Use ``materialize`` for anything that is read after the context exits.
    """
    with temporary_folder(spark, f"{shared_folder(spark)}/quotelake/{label}") as folder:

        def store(frame: DataFrame) -> DataFrame:
            with _temporarily_enable(spark, SHUFFLE_FILE_CLEANUP):
                return _write_and_reload(frame, f"{folder}/{uuid.uuid4().hex}")

        yield store


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    # By default, a cached DataFrame's small shuffle partitions are not coalesced, and each would become a file.
    with _settings_lock, _temporarily_enable(
        frame.sparkSession, COALESCE_CACHED_PARTITIONS
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish before raising the first failure, so none is left running.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
