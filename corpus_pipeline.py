"""Five-stage pipeline that turns raw documents into encoded training data.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last return
exactly the columns of the documents table. Null and empty texts pass through the first three stages as one duplicate
cluster and are excluded during mixing. Deduplication also drops rows without an id and keeps only one row per id.
Texts are never truncated, extra columns are dropped, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from quotelake.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_labels
from quotelake.llm.near_duplicates import drop_near_duplicates
from quotelake.llm.pieces import PieceModel, encode
from quotelake.llm.queries import standard_mix
from quotelake.llm.secret_examples import generate_training_findings
from quotelake.llm.secret_scan import redact_secrets, train_secret_filter
from quotelake.llm.toxicity import drop_toxic, train_toxicity_model
from quotelake.session import materialize, workspace


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_toxic(docs, train_toxicity_model(docs, read_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text length changes. No documents are dropped."""
    with_length = docs.select(*DOCUMENT_COLUMNS, length("text").alias("length_before"))
    redacted = redact_secrets(
        with_length, train_secret_filter(generate_training_findings(spark))
    )
    updated = redacted.withColumn(
        "n_chars", expr("IF(length(text) <> length_before, length(text), n_chars)")
    )
    return updated.select(*DOCUMENT_COLUMNS)


def mixed_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the standard mix weights. Each document appears zero, one or two times."""
    return standard_mix(docs.select(*DOCUMENT_COLUMNS)).whole_documents()


def encoded_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and check that they decode back to the original text."""
    return encode(docs, PieceModel.load())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed_to_target_weights),
    ("sentencepiece", encoded_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents under ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
