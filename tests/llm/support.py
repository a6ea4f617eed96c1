"""Helpers for building small test corpora and computing expected results."""

import random
import string
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "spans",
    "row",
    "root",
    "count",
    "start",
    "end",
    "kept",
    "toxic",
    "path",
    "scan",
    "_row",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to ``df`` to check that operators handle column name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and an optional ``source``."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ``vec_id`` and ``embedding``."""
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random lowercase words. Duplicates are possible but rare."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def read_document_texts(data_dir: str) -> dict[int, str]:
    """Read the documents in ``data_dir`` as a mapping from ``doc_id`` to text."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
