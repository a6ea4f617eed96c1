"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

The signatures are from Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity" (2020). Each shingle is a Poisson process whose rate is its weight. Each arrival is assigned to a
random register, which keeps the shingle that arrives first. The probability that two texts collide in a register
equals their similarity, which reduces to the standard Jaccard similarity for texts without repeated shingles.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotelake.llm.batches import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges
from quotelake.llm.words import split_words

Bag = tuple[np.ndarray, np.ndarray]

MAX_ARRIVALS_PER_STEP = 256
HALF_WORD_BITS = np.uint64(32)


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts: hashes sorted within each text, their counts, and per-text offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> Bag:
        """Return the hashes and weights of one text."""
        text_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def build_weighted_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> Shingles:
    """Hash and count the shingles of ``shingle_size`` words. A shorter or empty text becomes one padded shingle."""
    words = split_words(texts)
    counts = np.maximum(words.per_text - shingle_size + 1, 1)
    padded_offsets = lengths_to_offsets(counts + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.per_text)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    hashes = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for start, end in zip(offsets[:-1], offsets[1:]):
        hashes[start:end].sort()
    is_run_start = hashes != np.roll(hashes, 1)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures, as one row of 32-bit registers per text.

    A shingle is dropped once its arrival time reaches the maximum over its text's registers, since it can no longer
    update any. Most are dropped after one arrival, so a long text costs about one hash per shingle rather than one per
    shingle and register.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint32)
    hashes = shingles.hashes
    weights = shingles.weights
    text_indices = np.repeat(np.arange(n_texts), np.diff(shingles.offsets))
    last_times = np.zeros(len(hashes))
    n_sampled = 0
    while len(hashes):
        n_arrivals = min(n_sampled // 2 + 1, MAX_ARRIVALS_PER_STEP)
        bits = mix64(
            hashes
            + np.arange(n_sampled + 1, n_sampled + n_arrivals + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        times = (
            np.log(((bits >> HALF_WORD_BITS).view(np.int64) + 0.5) / 2**32) / -weights
        )
        for wait_times in times:
            last_times = np.add(wait_times, last_times, out=wait_times)
        slots = (
            text_indices * n_registers
            + (bits.astype(np.uint32) * np.int64(n_registers) >> 32)
        ).ravel()
        np.minimum.at(min_times, slots, times.ravel())
        updates = np.flatnonzero(min_times[slots] == times.ravel())
        signatures[slots[updates]] = hashes[updates % len(hashes)]

        active = np.flatnonzero(
            last_times < min_times.reshape(n_texts, n_registers).max(1)[text_indices]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_times = last_times[active]
        n_sampled += n_arrivals
    return signatures.view(np.int32).reshape(n_texts, n_registers)


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / (sum over all j of max(a_j/a_i, b_j/b_i))."""
    (hashes, weights), (other_hashes, other_weights) = left, right
    positions = np.searchsorted(other_hashes, hashes) % len(other_hashes)
    shared = np.flatnonzero(other_hashes[positions] == hashes)
    a = weights[shared]
    b = other_weights[positions[shared]]
    # After sorting by a / b, the maximum comes from the right text up to shingle i, and from the left text after it.
    order = np.argsort(a / b, kind="stable")
    a, b = a[order], b[order]
    return float(
        np.sum(
            1
            / (
                (weights.sum() - a.cumsum()) / a
                + (other_weights.sum() - b.sum() + b.cumsum()) / b
            )
        )
    )


class SimilarityBounds:
    """Upper bounds on the similarity of one text to many others, using one table lookup per shingle.

    The bound merges all shared shingles into one. This never lowers the similarity, and is exact if no shingle repeats.
    """

    def __init__(self, shingles: Shingles):
        self.shingles = shingles
        self._codes = pa.array(shingles.hashes).dictionary_encode().indices.to_numpy()
        self._totals = np.add.reduceat(shingles.weights, shingles.offsets[:-1])
        self._table = np.zeros(self._codes.max() + 1, np.int64)

    def bounds(self, text_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return an upper bound on the similarity of text ``text_index`` to each text in ``other_indices``."""
        _, weights, offsets = self.shingles
        text_slice = slice(offsets[text_index], offsets[text_index + 1])
        sizes = offsets[other_indices + 1] - offsets[other_indices]
        other_positions = concat_ranges(offsets[other_indices], sizes)
        starts = lengths_to_offsets(sizes)[:-1]
        self._table[self._codes[text_slice]] = weights[text_slice]
        matched_weights = self._table[self._codes[other_positions]]
        self._table[self._codes[text_slice]] = 0
        a = np.add.reduceat(matched_weights, starts) / self._totals[text_index]
        b = (
            np.add.reduceat(weights[other_positions] * (matched_weights > 0), starts)
            / self._totals[other_indices]
        )
        return a * b / np.maximum(a + b - a * b, 1e-300)
