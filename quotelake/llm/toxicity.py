"""Detect toxic passages as maximal scoring segments and compute a calibrated toxicity score per document.

Lexicon words score their log-odds and all other words slightly below zero (see ``lexicon``), so surrounding clean text
does not dilute a passage. By extreme-value theory, a clean text of n words has about K * n * exp(-lambda * S) segments
scoring at least S (Karlin and Altschul, 1990 and 1993). This determines which passages are significant and how to sum
their scores, and a logistic curve maps the sum to a probability. Scoring takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct

from quotelake.llm.batches import (
    Batches,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    matrix_to_lists,
    find_runs,
    split_batches,
)
from quotelake.llm.corpus import bounded_sample
from quotelake.llm.lexicon import SLICE_BYTES, Lexicon, fit_lexicon, tokenize_lowercase
from quotelake.llm.probminhash import compute_signatures, build_weighted_shingles
from quotelake.llm.segments import find_maximal_segments
from quotelake.session import workspace

REJECT_THRESHOLD = 0.7

# A passage is significant if its E-value (expected count in a clean text of the same length) is below this.
MAX_E_VALUE = 0.5

# Upper bound on the score floor, regardless of how many toxic examples have no significant passage.
MAX_FLOOR = 0.25

# MinHash signature length and words per shingle. Examples are near-duplicates if any register matches.
COPY_REGISTERS, COPY_SHINGLE_WORDS = 3, 5

SCAN_SCHEMA = "struct<n_words long, segments array<struct<start long, end long, log_odds double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the ``rate`` (K) and ``decay`` (lambda) of clean segments, and a logistic curve from ``floor`` to 1."""

    lexicon: Lexicon
    rate: float
    decay: float
    floor: float
    slope: float
    intercept: float


def _compute_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SLICE_BYTES):
        signatures = compute_signatures(
            build_weighted_shingles(batch["text"], COPY_SHINGLE_WORDS), COPY_REGISTERS
        )
        yield batch.drop_columns("text").append_column(
            "signature", matrix_to_lists(signatures)
        )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return the id and label of roughly one example per near-duplicate group.

    Without deduplication, every word in a repeated toxic example would be learned as toxic.
    """
    signatures = examples.mapInArrow(
        _compute_signatures, "doc_id long, toxic int, signature array<int>"
    )
    registers = signatures.selectExpr(
        "doc_id", "toxic", "posexplode(signature) AS (register, winner)"
    )
    bucket_min_ids = registers.groupBy("toxic", "register", "winner").agg(
        F.expr("min(doc_id) AS doc_id")
    )
    return (
        bucket_min_ids.groupBy("doc_id", "toxic")
        .count()
        .filter(f"count >= {COPY_REGISTERS}")
        .drop("count")
    )


def _scan(lexicon: Lexicon, batch: pa.RecordBatch) -> pa.Array:
    """Return each text's word count and maximal scoring segments, with offsets in code points."""
    words, tokens = tokenize_lowercase(batch["text"])
    hits, token_offsets = lexicon.find(tokens), lengths_to_offsets(words.per_text)
    rows = np.searchsorted(token_offsets, hits, "right") - 1
    # Deduplicate hits by trigram: the same word with the same neighbours indicates a repeated line, not new evidence.
    trigram_cols = (
        tokens.take(
            np.clip(hits + shift, token_offsets[rows], token_offsets[rows + 1] - 1)
        )
        for shift in (-1, 0, 1)
    )
    contexts = np.column_stack(
        [rows, *(column.dictionary_encode().indices for column in trigram_cols)]
    )
    unique_idx = np.sort(np.unique(contexts, axis=0, return_index=True)[1])
    scores = lexicon.scores(
        rows[unique_idx], tokens.take(hits[unique_idx]), batch["side"].to_numpy()
    )
    hits, rows, scores = (
        hits[unique_idx][scores > 0],
        rows[unique_idx][scores > 0],
        scores[scores > 0],
    )

    data, offsets = flatten_bytes(batch["text"])
    spans, counts = [], np.zeros(len(batch), np.int64)
    for start, size in zip(*find_runs(rows)):
        row = rows[start]
        row_hits = hits[start : start + size]
        row_scores = scores[start : start + size]
        cumulative_scores = np.cumsum(row_scores) + lexicon.others * (
            row_hits - row_hits[0] - np.arange(size)
        )
        segments = find_maximal_segments(
            zip((cumulative_scores - row_scores).tolist(), cumulative_scores.tolist())
        )
        bounds = (
            words.starts[row_hits] - offsets[row] + [[0], [1]] * words.lengths[row_hits]
        )
        bounds -= np.searchsorted(
            np.flatnonzero(data[offsets[row] : offsets[row + 1]] >> 6 == 0b10), bounds
        )
        spans += [
            (bounds[0, seg.first], bounds[1, seg.last], seg.after - seg.before)
            for seg in segments
        ]
        counts[row] = len(segments)
    segments = pa.array(
        spans,
        pa.struct({"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}),
    )
    return pa.StructArray.from_arrays(
        [words.per_text, to_list_array(segments, counts)], ["n_words", "segments"]
    )


def _valid_text() -> Column:
    return F.expr("make_valid_utf8(nvl(text, ''))")


def _scan_text(lexicon: Lexicon, label_sign: Column) -> Column:
    @arrow_udf(SCAN_SCHEMA)
    def scan(texts: pa.Array, label_signs: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts, "side": label_signs})], SLICE_BYTES
        )
        return pa.concat_arrays([_scan(lexicon, batch) for batch in batches])

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return scan.asNondeterministic()(_valid_text(), label_sign).alias("scan")


def _add_evidence(scanned: DataFrame, rate: float, decay: float) -> DataFrame:
    """Add the significant ``passages`` and their combined ``evidence``, corrected for the number of passages."""
    significance = f"{decay}D * part.log_odds - ln({rate}D * scan.n_words)"
    passages = f"transform(scan.segments, part -> struct(part.start, part.end, part.log_odds, {significance} AS surprise))"
    with_passages = scanned.selectExpr(
        "*",
        f"filter({passages}, part -> part.surprise > -ln({MAX_E_VALUE})) AS passages",
    )
    # Multiple-testing correction: the passage ranked r is r times as likely to occur by chance.
    terms = "transform(sort_array(passages.surprise, false), (own, i) -> greatest(own - ln(i + 1), 0))"
    return with_passages.selectExpr(
        "*",
        f"ln(1 + aggregate({terms}, 0D, (total, term) -> total + term)) AS evidence",
    )


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression and return its floor, slope and intercept.

    A small ridge penalty handles perfectly separable data. Toxic examples with no evidence determine the floor. Kept
    as positives in the regression, they would flatten the curve until even the weakest passage caused a rejection.
    """
    no_evidence = evidence == 0
    floor = min(
        float((counts * labels)[no_evidence].sum() / (counts[no_evidence].sum() + 1)),
        MAX_FLOOR,
    )
    labels = labels * ~no_evidence
    features = np.column_stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(2)
    ridge = 0.01
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + ridge * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (counts * (labels - probs)) - ridge * weights
        )
    return floor, max(float(weights[0]), 0.0), min(float(weights[1]), 0.0)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    min_evidence: float = 15.0,
    max_words: int = 100_000,
) -> ToxicityModel:
    """Train a model on the full text of up to ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``toxic``. Values other than 0 and 1 are ignored, and conflicting labels resolve to 1.
    Exact and near-duplicates with the same label count as one example.
    The lexicon keeps the top ``max_words`` words whose G-test statistic for toxic use is at least ``min_evidence``,
    and as many stems. If either class has no examples, the lexicon is empty and no text is rejected.
    """
    texts = documents.select(col("doc_id").cast("long"), _valid_text().alias("text"))
    with workspace(documents.sparkSession, "toxicity") as store:
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        valid_labels = valid_labels.groupBy("doc_id").agg(
            F.expr("int(max(toxic)) AS toxic")
        )
        # Both broadcasts have at most ``max_examples`` rows.
        sampled = broadcast(
            bounded_sample(valid_labels, valid_labels.count(), max_examples, "doc_id")
        )
        examples = texts.join(
            broadcast(store(_drop_near_duplicates(texts.join(sampled, "doc_id")))),
            "doc_id",
        )

        lexicon = fit_lexicon(examples, min_evidence, max_words, store)
        scanned = store(
            examples.select("toxic", _scan_text(lexicon, F.expr("2 * toxic - 1")))
        )
        doc_log_odds = (
            "aggregate(scan.segments.log_odds, 0D, (total, own) -> total + own)"
        )
        sum_exprs = (
            f"nvl(sum({expr}), 0) + 1"
            for expr in ("scan.n_words", "size(scan.segments)", doc_log_odds)
        )
        num_words, num_segments, total_log_odds = (
            scanned.filter("toxic = 0").selectExpr(*sum_exprs).first()
        )
        rate = num_segments / num_words
        decay = num_segments / total_log_odds
        histogram = (
            _add_evidence(scanned, rate, decay)
            .groupBy(F.round("evidence", 2).alias("level"), "toxic")
            .count()
            .toArrow()
        )
    histogram = histogram.sort_by([("level", "ascending"), ("toxic", "ascending")])
    return ToxicityModel(
        lexicon,
        rate,
        decay,
        *_fit_logistic_curve(*(column.to_numpy() for column in histogram.columns)),
    )


def _score_documents(
    documents: DataFrame, model: ToxicityModel, passthrough_col: Column
) -> DataFrame:
    with_evidence = _add_evidence(
        documents.select(passthrough_col, _scan_text(model.lexicon, lit(0))),
        model.rate,
        model.decay,
    )
    denominator = f"1 + exp(-({model.slope}D * evidence + {model.intercept}D))"
    return with_evidence.selectExpr(
        "*",
        f"least({model.floor}D + {1 - model.floor}D / ({denominator}), 1D) AS score",
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a document-level toxicity ``score`` from 0 to 1, and the significant ``passages`` of ``text``.

    Each passage has a ``start`` and exclusive ``end`` in code points, ``log_odds``, and ``surprise``: the negative log
    of the expected number of passages scoring as high in a clean text. Tokenization is case-insensitive and splits on
    whitespace and punctuation. Texts with no passages, including null or empty ones, get the minimum score and are
    never rejected. The output has one row per input row, including duplicates and null ids. Other columns are ignored,
    and empty input returns no rows.
    """
    return _score_documents(documents, model, col("doc_id")).select(
        "doc_id", "score", "passages"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return (
        _score_documents(documents, model, struct("*").alias("row"))
        .filter(f"score < {threshold}D")
        .select("row.*")
    )
