"""Lexicon of words that discriminate toxic from clean texts, with their scores.

A word's score is the log-odds ratio of toxic to clean usage, under a Dirichlet prior based on its overall frequency
(Monroe, Colaresi and Quinn, 2008). Inflection spreads an insult's counts over many forms, so words that are not
discriminative on their own are pooled by stem, which also lets unseen forms be scored. All other words share one
slightly negative default score.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.llm.batches import Batches, lists_to_matrix, split_batches
from quotelake.llm.words import WHITE_SPACE, Words, split_words
from quotelake.session import Store

# Prior pseudocounts: FLAT_PRIOR per word, plus SHARED_PRIOR distributed in proportion to overall frequency.
FLAT_PRIOR, SHARED_PRIOR = 0.5, 1000

# Stemming by truncation is language-independent (McNamee, Nicholas and Mayfield, 2009).
STEM_LETTERS = 5

# A text counts once per word. For a stem it counts once per distinct form, up to this cap, so no single text dominates.
MAX_FORMS = 3

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
UNICODE_PUNCTUATION = "“”„‘’«»‹›…—–¿¡"
SLICE_BYTES = 2**20

# Maps (row indices, words) to (row indices, terms, weights), where a term is a word or a stem.
TermExtractor = Callable[
    [np.ndarray, pa.Array], tuple[np.ndarray, pa.Array, np.ndarray]
]


def tokenize_lowercase(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Split texts on whitespace and punctuation, and return the words and their lowercase values."""
    words = split_words(texts, SEPARATORS)
    return words, pc.utf8_trim(
        pc.utf8_lower(words.values().view(pa.string())), UNICODE_PUNCTUATION
    )


def _stem_words(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, STEM_LETTERS)


def _index_row_word_pairs(
    rows: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct (row, word) pair, and the pair id of every word."""
    encoded = words.dictionary_encode()
    keys = rows * len(encoded.dictionary) + encoded.indices.to_numpy()
    return np.unique(keys, return_index=True, return_inverse=True)[1:]


def _count_stem_forms(
    rows: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each (row, stem) pair and, for every word, its pair's capped count of distinct forms."""
    first_indices, pair_ids = _index_row_word_pairs(rows, _stem_words(words))
    return (
        first_indices,
        np.minimum(
            np.bincount(pair_ids[_index_row_word_pairs(rows, words)[0]]), MAX_FORMS
        )[pair_ids],
    )


def _look_up_log_odds(
    vocabulary: pa.Array, log_odds: np.ndarray, words: pa.Array, held_out: np.ndarray
) -> np.ndarray:
    columns = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    scores, found = np.zeros(len(words)), columns >= 0
    scores[found] = log_odds[len(log_odds) // 2 + held_out[found], columns[found]]
    return scores


@dataclass(frozen=True)
class Lexicon:
    """Discriminative ``words`` and ``stems`` with their log-odds, and the default score for all ``others``.

    The middle row of each log-odds table scores unseen texts. The n-th row before it holds out n clean occurrences,
    and the n-th row after it n toxic ones, so that calibration gets leave-one-out scores for the training examples.
    A zero means that the term is not discriminative given that row's counts.
    """

    words: pa.Array
    log_odds: np.ndarray
    stems: pa.Array
    stem_log_odds: np.ndarray
    others: float

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the indices of the words that match the lexicon exactly or by stem."""
        return np.flatnonzero(
            pc.or_(
                pc.is_in(words, self.words), pc.is_in(_stem_words(words), self.stems)
            )
        )

    def scores(
        self, rows: np.ndarray, words: pa.Array, labels: np.ndarray
    ) -> np.ndarray:
        """Return each word's log-odds. ``labels`` marks each text as a clean example (-1), toxic (1) or unseen (0)."""
        scores = _look_up_log_odds(self.words, self.log_odds, words, labels[rows])
        pooled = np.flatnonzero(scores == 0)
        rows, words = rows[pooled], words.take(pooled)
        scores[pooled] = _look_up_log_odds(
            self.stems,
            self.stem_log_odds,
            _stem_words(words),
            labels[rows] * _count_stem_forms(rows, words)[1],
        )
        return scores


def _extract_word_terms(
    rows: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    first_indices = _index_row_word_pairs(rows, words)[0]
    return rows[first_indices], words.take(first_indices), np.ones(len(first_indices))


def _extract_stem_terms(
    telling: pa.Array, rows: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    pooled = np.flatnonzero(pc.invert(pc.is_in(words, telling)))
    rows, words = rows[pooled], words.take(pooled)
    first_indices, form_counts = _count_stem_forms(rows, words)
    return (
        rows[first_indices],
        _stem_words(words.take(first_indices)),
        form_counts[first_indices],
    )


def _count_terms(uses: TermExtractor, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SLICE_BYTES):
        words, values = tokenize_lowercase(batch["text"])
        rows, terms, weights = uses(
            np.repeat(np.arange(len(batch)), words.per_text), values
        )
        encoded = terms.dictionary_encode()
        bins = 2 * encoded.indices.to_numpy() + batch["toxic"].to_numpy()[rows]
        counts = np.bincount(bins, weights, 2 * len(encoded.dictionary)).astype(
            np.int64
        )
        yield pa.record_batch(
            {"word": encoded.dictionary, "toxic": counts[1::2], "clean": counts[0::2]}
        )


def _select_discriminative_terms(
    counts: DataFrame, max_per_text: int, min_evidence: float, max_entries: int
) -> tuple[pa.Array, np.ndarray, float]:
    """Return the top terms found in multiple toxic texts, their log-odds table, and the log-odds of all other terms."""
    total_toxic, total_clean = counts.selectExpr(
        "nvl(sum(toxic), 0) + 1", "nvl(sum(clean), 0) + 1"
    ).first()
    toxic_rate = total_toxic / (total_toxic + total_clean)

    def build_log_odds_expr(held_out: int) -> str:
        toxic = f"(toxic - {max(held_out, 0)})"
        clean = f"greatest(clean - {max(-held_out, 0)}, 0)"
        term_count = f"({toxic} + {clean})"
        g_statistic = f"""2 * (nvl({toxic} * ln({toxic} / {term_count} / {toxic_rate}D), 0)
                          + nvl({clean} * ln({clean} / {term_count} / {1 - toxic_rate}D), 0))"""
        prior = f"{FLAT_PRIOR} + {SHARED_PRIOR} * {term_count} / {total_toxic + total_clean}"
        odds = f"({toxic} + {prior}) / {total_toxic + SHARED_PRIOR} / ({clean} + {prior}) * {total_clean + SHARED_PRIOR}"
        return f"IF({toxic} > {toxic_rate}D * {term_count} AND {g_statistic} >= {min_evidence}, ln({odds}), 0)"

    log_odds_exprs = [
        build_log_odds_expr(held_out)
        for held_out in range(-max_per_text, max_per_text + 1)
    ]
    scored = counts.filter(f"toxic > {max_per_text}").selectExpr(
        "*", f"array({', '.join(log_odds_exprs)}) AS log_odds"
    )
    top_terms = (
        scored.filter("log_odds[0] > 0")
        .orderBy(expr("-toxic * log_odds[0]"), "word")
        .limit(max_entries)
        .toArrow()
    )
    log_odds = lists_to_matrix(top_terms["log_odds"], len(log_odds_exprs)).T
    toxic, clean = (
        top_terms[name].to_numpy()[log_odds[max_per_text] > 0].sum()
        for name in ("toxic", "clean")
    )
    default_log_odds = math.log((1 - toxic / total_toxic) / (1 - clean / total_clean))
    return (
        top_terms["word"].combine_chunks().cast(pa.string()),
        log_odds,
        default_log_odds,
    )


def fit_lexicon(
    examples: DataFrame, min_evidence: float, max_entries: int, store: Store
) -> Lexicon:
    """Fit a lexicon on rows of valid ``text`` and a 0/1 ``toxic`` label, in one pass for words and one for stems."""

    def aggregate_counts(uses: TermExtractor) -> DataFrame:
        partial_counts = examples.mapInArrow(
            partial(_count_terms, uses), "word string, toxic long, clean long"
        )
        return store(
            partial_counts.groupBy("word").agg(
                expr("sum(toxic) AS toxic"), expr("sum(clean) AS clean")
            )
        )

    words, log_odds, word_default = _select_discriminative_terms(
        aggregate_counts(_extract_word_terms), 1, min_evidence, max_entries
    )
    stem_counts = aggregate_counts(
        partial(_extract_stem_terms, words.filter(log_odds[1] > 0))
    )
    stems, stem_log_odds, stem_default = _select_discriminative_terms(
        stem_counts, MAX_FORMS, min_evidence, max_entries
    )
    return Lexicon(words, log_odds, stems, stem_log_odds, word_default + stem_default)
