"""Score texts with a class-based bigram model: P(word | previous) = P(class | previous class) * P(word | class).

Tokens are whitespace-separated, ASCII-lowercased words, plus one end-of-text token per text. Exchange clustering
assigns each word a class. Frequent words are clustered individually. Rarer words have too little context, so they are
clustered by suffix bucket, which also covers out-of-vocabulary (OOV) words. All counts use the full training text.

The full vocabulary stays in a DataFrame. Tasks receive the counts of a bounded number of the most frequent words, which
account for most tokens and would be skewed join keys; the remaining words are looked up with a join.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from quotelake.llm.batches import (
    Batches,
    flatten_bytes,
    hash_slices,
    to_list_array,
    split_batches,
)
from quotelake.llm.corpus import TEXT_AS_BINARY_EXPR
from quotelake.llm.word_classes import (
    NEIGHBOURS_SCHEMA,
    Clustering,
    count_neighbours,
    exchange_clustering,
    aggregate_neighbour_counts,
)
from quotelake.llm.words import split_words
from quotelake.session import materialize, workspace

# Additive smoothing constant, applied to every word and to the single slot shared by all OOV words.
PSEUDO_COUNT = 0.5

SUFFIX_BYTES = 3
SUFFIX_BUCKETS = 4096
SLICE_BYTES = 2**23


def _hash_suffixes_to_buckets(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    lengths = np.minimum(np.diff(offsets), SUFFIX_BYTES)
    return (
        hash_slices(data, offsets[1:] - lengths, lengths) % np.uint64(SUFFIX_BUCKETS)
    ).astype(np.int32)


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent training words by descending count; the first ``alone`` are clustered individually."""

    words: pa.Array
    counts: np.ndarray
    alone: int

    @property
    def units(self) -> int:
        """The number of clustering units: individual words, suffix buckets and the end-of-text token."""
        return self.alone + SUFFIX_BUCKETS + 1

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank, or ``len(self.words)`` if it is not a frequent word."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def sequence(
        self, words: pa.Array, ranks: np.ndarray, words_per_text: np.ndarray
    ) -> np.ndarray:
        """Return the clustering unit id of each token, including end-of-text tokens."""
        unit_ids = ranks.astype(np.int64)
        bucketed_idx = np.flatnonzero(ranks >= self.alone)
        unit_ids[bucketed_idx] = self.alone + _hash_suffixes_to_buckets(
            words.take(bucketed_idx)
        )
        return np.insert(unit_ids, np.cumsum(words_per_text), self.units - 1)


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` holds the ``count`` of every ``word``; the other fields are bounded in size."""

    vocabulary: DataFrame
    frequent: FrequentWords
    clustering: Clustering
    words_in_class: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.clustering.pairs.sum())

    @property
    def texts(self) -> int:
        """The number of training texts, which equals the number of end-of-text tokens."""
        return int(self.clustering.pairs[-1].sum())

    def class_masses(self) -> np.ndarray:
        """Return each class's smoothed token count, the denominator of the emission probability P(word | class)."""
        return self.clustering.pairs.sum(1) + PSEUDO_COUNT * (self.words_in_class + 1)

    def transitions(self) -> np.ndarray:
        """Return the class transition probabilities, smoothed towards the class unigram distribution."""
        bigrams = self.clustering.pairs
        masses = self.class_masses()
        return (bigrams + len(bigrams) * masses / masses.sum()) / (
            bigrams.sum(1, keepdims=True) + len(bigrams)
        )


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SLICE_BYTES):
        words, counts = pc.value_counts(split_words(batch["text"]).values()).flatten()
        yield pa.record_batch(
            {"word": words, "ending": _hash_suffixes_to_buckets(words), "count": counts}
        )


def _count_bigrams(
    frequent: FrequentWords, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SLICE_BYTES):
        words = split_words(batch["text"])
        tokens = words.values()
        yield count_neighbours(
            frequent.sequence(tokens, frequent.ranks(tokens), words.per_text),
            frequent.units,
        )


def _select_frequent_words(
    vocab_df: DataFrame, max_words: int, max_individual: int, min_count: int
) -> FrequentWords:
    """Select up to ``max_words`` top words. At both cutoffs, words with tied counts are all kept or all dropped."""
    histogram = vocab_df.groupBy(col("count").alias("level")).count()
    histogram = histogram.orderBy(desc("level")).limit(max_words + 1).toArrow()
    cumulative = np.cumsum(histogram["count"].to_numpy())
    cutoff, individual_cutoff = (
        histogram["level"].to_numpy()[cumulative > limit].max(initial=0)
        for limit in (max_words, max_individual)
    )
    top_words = vocab_df.filter(f"count > {cutoff}").select("word", "count").toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    counts = top_words["count"].to_numpy()
    num_individual = int(
        np.count_nonzero(counts > max(individual_cutoff, min_count - 1))
    )
    return FrequentWords(
        top_words["word"].combine_chunks().cast(pa.binary()), counts, num_individual
    )


def train_class_model(
    documents_df: DataFrame,
    classes: int = 32,
    sweeps: int = 6,
    words_alone: int = 2**14,
    min_count_alone: int = 20,
    words_in_tasks: int = 2**18,
) -> ClassModel:
    """Train on the full ``text`` of every row. Nulls are treated as empty, and duplicate rows each count.

    Up to ``words_alone`` words with at least ``min_count_alone`` occurrences are clustered individually. Counts for up
    to ``words_in_tasks`` words are sent to each task, which does not affect scores. Empty input produces a model with
    no known tokens.
    """
    texts_df = documents_df.selectExpr(TEXT_AS_BINARY_EXPR)
    counts_df = texts_df.mapInArrow(_count_words, "word binary, ending int, count long")
    vocab_df = materialize(
        counts_df.groupBy("word", "ending").agg(expr("sum(count) AS count")),
        "vocabulary",
    )
    frequent = _select_frequent_words(
        vocab_df, max(words_in_tasks, words_alone), words_alone, min_count_alone
    )
    with workspace(documents_df.sparkSession, "neighbours") as store:
        bigrams_df = texts_df.mapInArrow(
            partial(_count_bigrams, frequent), NEIGHBOURS_SCHEMA
        )
        clustering = exchange_clustering(
            store(aggregate_neighbour_counts(bigrams_df, frequent.units)),
            frequent.units,
            classes,
            sweeps,
        )

    buckets, bucket_sizes = vocab_df.groupBy("ending").count().toArrow().columns
    words_per_bucket = np.bincount(
        buckets.to_numpy(), bucket_sizes.to_numpy(), SUFFIX_BUCKETS
    )
    words_per_bucket -= np.bincount(
        _hash_suffixes_to_buckets(frequent.words[: frequent.alone]),
        minlength=SUFFIX_BUCKETS,
    )
    words_per_unit = np.concatenate([np.ones(frequent.alone), words_per_bucket, [0]])
    return ClassModel(
        vocab_df, frequent, clustering, np.bincount(clustering.class_of, words_per_unit)
    )


def _score_batches(
    frequent: FrequentWords, class_of: np.ndarray, steps: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores, listing in ``_rare`` the words whose counts still need a vocabulary lookup."""
    log_counts = np.append(np.log10(frequent.counts + PSEUDO_COUNT), 0)
    for batch in split_batches(batches, SLICE_BYTES):
        words = split_words(batch["text"])
        rows = np.arange(len(batch))
        tokens = words.values()
        token_rows = np.repeat(rows, words.per_text)
        ranks = frequent.ranks(tokens)
        classes = class_of[frequent.sequence(tokens, ranks, words.per_text)]
        rare_idx = np.flatnonzero(ranks == len(frequent.words))
        partial_scores = {
            "_words": words.per_text,
            "_steps": np.bincount(
                np.repeat(rows, words.per_text + 1), steps[np.roll(classes, 1), classes]
            ),
            "_log_counts": np.bincount(
                token_rows, log_counts[ranks], len(batch)
            ).astype(float),
            "_rare": to_list_array(
                tokens.take(rare_idx),
                np.bincount(token_rows[rare_idx], minlength=len(batch)),
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names[:-1]} | partial_scores
        )


def score_texts(
    documents_df: DataFrame, model: ClassModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the full ``text`` of every row, passing through the columns in ``keep``.

    Returns ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (smoothed unigram log10 probability),
    ``score`` (class model log10 probability) and per-token ``perplexity``. Each input row produces one output row,
    including duplicates and rows with a null id. A null or empty text has only the end-of-text token. Other columns
    are ignored, and empty input returns no rows.
    """
    # Fold the emission denominator into each transition. The last class emits only the end-of-text token.
    transition_scores = np.log10(
        model.transitions() / np.append(model.class_masses()[:-1], 1)
    )
    passthrough_ddl = documents_df.select(*keep).schema.toDDL()
    schema = f"{passthrough_ddl}, _words long, _steps double, _log_counts double, _rare array<binary>"
    score_partition = partial(
        _score_batches, model.frequent, model.clustering.class_of, transition_scores
    )
    partial_df = documents_df.selectExpr(*keep, TEXT_AS_BINARY_EXPR).mapInArrow(
        score_partition, schema
    )
    partial_df = partial_df.selectExpr(
        "*", "size(_rare) AS _n_rare", "monotonically_increasing_id() AS _row"
    )
    # Materialize so that row ids stay stable across task retries.
    partial_df = materialize(partial_df, "sums")

    rare_counts_df = partial_df.selectExpr("_row", "explode(_rare) AS word").join(
        model.vocabulary, "word"
    )
    # Use decimals so that the sum does not depend on row order.
    log_count_expr = f"CAST(log10(count + {PSEUDO_COUNT}) AS decimal(16, 14))"
    rare_totals_df = rare_counts_df.groupBy("_row").agg(
        expr("count(*) AS _n_found"), expr(f"double(sum({log_count_expr})) AS _found")
    )
    oov_count_expr = "(_n_rare - nvl(_n_found, 0))"
    log_numerator_expr = (
        f"_log_counts + nvl(_found, 0) + {oov_count_expr} * log10({PSEUDO_COUNT})"
    )
    has_end_token = int(model.texts > 0)
    log_denominator = math.log10(
        model.tokens + PSEUDO_COUNT * (model.words_in_class.sum() + has_end_token + 1)
    )
    scored_df = partial_df.join(rare_totals_df, "_row", "left").selectExpr(
        *keep,
        "_words + 1 AS n_tokens",
        f"_words - {oov_count_expr} + {has_end_token} AS n_known",
        f"{log_numerator_expr} + log10({model.texts + PSEUDO_COUNT}D) - (_words + 1) * {log_denominator}D AS base_score",
        f"{log_numerator_expr} + _steps AS score",
    )
    return scored_df.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")
