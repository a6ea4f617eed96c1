"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quotelake.llm.class_model import score_texts, train_class_model
from quotelake.llm.corpus import (
    is_held_out,
    read_documents,
    read_embeddings,
    read_labels,
)
from quotelake.llm.embedding_duplicates import find_embedding_components
from quotelake.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from quotelake.llm.near_duplicates import assign_near_duplicate_classes
from quotelake.llm.personal_data import find_personal_data
from quotelake.llm.pieces import PieceModel, encode
from quotelake.llm.pivot_search import (
    build_pivot_index,
    quantize,
    find_top_inner_products,
)
from quotelake.llm.repeats import remove_repeats
from quotelake.llm.secret_examples import generate_training_findings
from quotelake.llm.secret_scan import find_secrets, train_secret_filter
from quotelake.llm.toxicity import (
    REJECT_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)

# PII types that are detected by pattern matching alone.
PATTERN_ONLY_KINDS = ("email", "ip", "card", "phone")


def standard_mix(documents: DataFrame) -> MixPlan:
    """Mix sources with cyclic weights 5, 2 and 1, a budget of 150% of all words, and at most two epochs per source."""
    return mix_sources(
        documents, assign_cyclic_weights(5, 2, 1), budget=1.5, max_epochs=2
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model trained on 80% of the documents."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", is_held_out(5).alias("held_out")
    )
    model = train_class_model(documents.filter("NOT held_out"))
    scores = score_texts(documents, model, keep=["doc_id", "held_out"])
    return scores.selectExpr(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        f"{model.tokens}L AS train_tokens",
        *("base_score", "score", "perplexity"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    mix = standard_mix(
        read_documents(spark, data_dir).select("doc_id", "text", "source")
    )
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector, with a quantization step of 1/64."""
    index = build_pivot_index(quantize(read_embeddings(spark, data_dir), scale=64))
    return find_top_inner_products(index, index.table.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return assign_near_duplicate_classes(read_documents(spark, data_dir))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as a sampled SentencePiece segmentation, and check that it round-trips."""
    return encode(read_documents(spark, data_dir), PieceModel.load())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels of two thirds of the documents."""
    documents = read_documents(spark, data_dir)
    model = train_toxicity_model(
        documents, read_labels(spark, data_dir).filter(~is_held_out(3))
    )
    predicted = expr(f"int(score >= {REJECT_THRESHOLD}D) AS predicted")
    scores = score_toxicity(documents, model)
    return scores.select(
        "doc_id", is_held_out(3).alias("held_out"), "score", predicted, "passages"
    )


def _format_spans(spans_expr: str) -> str:
    return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the pattern-only types."""
    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERN_ONLY_KINDS
    )
    digest_expr = f"sha2({_format_spans(f'filter(spans, span -> span.kind IN {PATTERN_ONLY_KINDS})')}, 256) AS base_sha256"
    findings = find_personal_data(read_documents(spark, data_dir))
    return findings.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{_format_spans('spans')} AS spans"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document, filtered from pattern-matched candidates."""
    findings = find_secrets(
        read_documents(spark, data_dir),
        train_secret_filter(generate_training_findings(spark)),
    )
    return findings.selectExpr(
        "doc_id", "n_candidates", "bigint(size(secrets)) AS n_secrets", "secrets"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate edges and connected component at a cosine similarity threshold of 0.9."""
    return find_embedding_components(read_embeddings(spark, data_dir), threshold=0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    return remove_repeats(read_documents(spark, data_dir), width=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
