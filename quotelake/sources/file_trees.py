"""Read files by name from directory trees that are too large to list on the driver.

Spark readers keep an entry in driver memory for every file under the input path. To avoid this, mounted file systems
are listed and read on the executors, and storage that only Spark can access is read in batches of directories.
"""

import math
import os
import re
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelake.session import shuffle_partitions
from quotelake.sources.folders import GLOB_CHARACTERS, Folder

# The URL-decoded file path. Plus signs are literal in file URIs, so escape them before decoding.
FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

# Names that Spark readers skip, characters they treat as glob syntax, and extensions they decompress.
HIDDEN_FILE_PATTERN = re.compile(rb"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
GLOB_CHARACTER_PATTERN = re.compile(rf"[{re.escape(GLOB_CHARACTERS)}\\]")
COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)

FOLDERS_PER_READ = 128
PATHS_PER_BATCH = 10_000
BYTES_PER_BATCH = 8 * 2**20


def read_files_by_name(
    spark: SparkSession, root: str, name: str, staging: str | None = None
) -> DataFrame:
    """Return the path (``file``) and contents (``text``) of each non-hidden, non-empty file ``name`` under ``root``.

    Storage that only Spark can access is read in batches if a ``staging`` directory is given, otherwise in one scan.
    """
    root_dir = Folder(spark, root)
    if (
        GLOB_CHARACTER_PATTERN.search(root)
        or not root_dir.exists()
        or root_dir.is_file()
    ):
        return _scan(spark, [root], name)
    scheme, _, path = root_dir.full_path().partition(":")
    if (
        scheme == "file"
        and not GLOB_CHARACTER_PATTERN.search(name)
        and not name.lower().endswith(COMPRESSED_EXTENSIONS)
    ):
        return _read_on_executors(spark, f"{path}/".encode(), name.encode())

    entries = (
        [
            entry
            for entry in root_dir.matching("*")
            if not HIDDEN_FILE_PATTERN.fullmatch(entry.encode())
        ]
        if staging
        else []
    )
    if len(entries) <= FOLDERS_PER_READ:
        return _scan(spark, [root], name)
    staging_path = f"{staging}/{uuid.uuid4().hex}"
    for batch in batched(
        (GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", entry) for entry in entries),
        FOLDERS_PER_READ,
    ):
        _scan(
            spark, [f"{root_dir.path}/{entry}" for entry in batch], name
        ).write.parquet(staging_path, mode="append")
    return spark.read.schema("file string, text string").parquet(staging_path)


def _scan(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    files = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True, pathGlobFilter=name
    )
    return files.selectExpr(f"{FILE_PATH} AS file", "value AS text")


def _walk_tree(path: bytes, name: bytes, max_depth: float) -> Iterator[bytes]:
    """Yield files named ``name`` down to ``max_depth``, and directories at that depth (with a trailing slash)."""
    if not max_depth or not path.endswith(b"/"):
        yield path
        return
    with os.scandir(path) as entries:
        for entry in entries:
            if HIDDEN_FILE_PATTERN.fullmatch(entry.name):
                continue
            if entry.is_dir():
                yield from _walk_tree(entry.path + b"/", name, max_depth - 1)
            elif entry.name == name and entry.is_file():
                yield entry.path


def _read_on_executors(spark: SparkSession, root: bytes, name: bytes) -> DataFrame:
    """List and read files on the executors, repartitioning after each of the first two levels to reduce skew."""

    def walk_batches(
        batches: Iterator[pa.RecordBatch], max_depth: float
    ) -> Iterator[bytes]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                yield from _walk_tree(path, name, max_depth)

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batched(walk_batches(batches, 1), PATHS_PER_BATCH):
            yield pa.record_batch({"file": list(paths)})

    def read_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in walk_batches(batches, math.inf):
            with open(path, "rb") as file:
                if text := file.read():
                    rows.append({"file": path, "text": text})
                    batch_bytes += len(path) + len(text)
            if batch_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    paths = spark.range(1, numPartitions=1).select(lit(root).alias("file"))
    for num_partitions in (
        spark.sparkContext.defaultParallelism,
        shuffle_partitions(spark),
    ):
        paths = paths.mapInArrow(list_level, "file binary").repartition(
            num_partitions, "file"
        )
    files = paths.mapInArrow(read_recursively, "file binary, text binary")
    return files.selectExpr(
        "concat('file:', string(file)) AS file", "string(text) AS text"
    )
