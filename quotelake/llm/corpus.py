"""Corpus table readers, and the deduplication and sampling helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from quotelake.sources.inputs import input_path, repartition_small_input

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Cast text to UTF-8 bytes, treating null as empty.
TEXT_AS_BINARY_EXPR = "binary(nvl(text, '')) AS text"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs for text processing."""
    return repartition_small_input(
        spark.read.parquet(input_path(data_dir, "documents")),
        data_dir,
        "documents",
        "doc_id",
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human-annotated labels for a subset of documents: ``doc_id`` and ``toxic`` (0 or 1)."""
    return spark.read.parquet(input_path(data_dir, "labels")).select("doc_id", "toxic")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(input_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` held out from training. False for null ids."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> 1")


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest ``order_col`` for each id.

    Ids are usually unique, so check the id column first to avoid shuffling full rows.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    packed_df = df.select(id_col, struct("*").alias("row"))
    return (
        packed_df.groupBy(id_col)
        .agg(expr(f"max_by(row, struct(row.{order_col}, to_json(row))) AS row"))
        .select("row.*")
    )


def bounded_sample(
    df: DataFrame, total_rows: int, max_rows: int, *keys: str
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of the ``total_rows`` rows by hashing ``keys``."""
    row_hash = pmod(xxhash64(*keys), lit(2**53))
    # Pre-filter so that each task does not send a full sample of its own.
    return (
        df.filter(row_hash < 2**53 * min(1.0, 1.2 * max_rows / max(total_rows, 1)))
        .orderBy(row_hash, *keys)
        .limit(max_rows)
    )
