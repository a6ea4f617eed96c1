"""Column-wise construction of the suffix array, Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Follows Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of string collections"
(2013), with longest common prefix (LCP) lengths from Cox et al., "Lightweight LCP construction for very large
collections of strings" (2016). Suffixes are never compared directly. Each pass reads one more symbol of every string,
right to left, and merges the suffixes starting there into the sorted suffixes in one sequential scan.
"""

from typing import NamedTuple

import numpy as np


class SortedSuffixes(NamedTuple):
    """The non-empty suffixes in ascending order, with ties broken by input string order."""

    positions: np.ndarray
    common: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # With the ranges reversed, the gaps between them have start >= end, so reduceat does not scan them.
    bounds = np.column_stack([starts[::-1], ends[::-1]]).ravel()
    return np.minimum.reduceat(np.append(values, values[:1]), bounds)[-2::-2]


def _merged(
    old: np.ndarray, is_old: np.ndarray, insert_idx: np.ndarray, new: np.ndarray | int
) -> np.ndarray:
    merged = np.empty(len(is_old), old.dtype)
    merged[is_old] = old
    merged[insert_idx] = new
    return merged


def sort_suffixes(data: np.ndarray, offsets: np.ndarray) -> SortedSuffixes:
    """Sort the suffixes of the non-empty strings delimited by ``offsets`` in the byte array ``data``.

    ``positions`` holds each suffix's start offset in ``data``, and ``common`` its LCP length with the previous suffix.
    Prefixes never cross string boundaries. Runs one pass per symbol of the longest string.
    """
    num_strings = len(offsets) - 1
    max_length = int(np.diff(offsets).max(initial=0))
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    sentinel = codes[-1]
    symbols = (codes - 1).astype(np.min_scalar_type(sentinel))[data]
    prev_symbols = np.roll(symbols, 1)
    prev_symbols[offsets[:-1]] = sentinel

    # Start with only the empty suffix of each string.
    positions = offsets[1:].astype(np.int32)
    bwt = symbols[positions - 1]
    lcp = np.zeros(num_strings, np.min_scalar_type(max_length))
    is_new = np.ones(num_strings, bool)
    for _ in range(max_length):
        # LF mapping: a stable sort by preceding symbol gives the order of the suffixes with that symbol prepended.
        order = np.argsort(bwt, kind="stable")[: np.count_nonzero(bwt != sentinel)]
        is_inserted = is_new.take(order)
        ranks = np.flatnonzero(is_inserted)
        new_positions = positions[order[ranks]] - 1

        # Only new suffixes and their successors need an LCP update. If adjacent suffixes start with the same symbol,
        # their LCP is 1 plus the range minimum of the LCP array between their tails.
        update_idx = np.flatnonzero(is_inserted[1:] | is_inserted[:-1]) + 1
        prev_idx = order[update_idx - 1]
        curr_idx = order[update_idx]
        match_idx = np.flatnonzero(bwt[prev_idx] == bwt[curr_idx])
        new_lcp = np.zeros(len(update_idx), lcp.dtype)
        new_lcp[match_idx] = (
            _range_minima(lcp, prev_idx[match_idx] + 1, curr_idx[match_idx] + 1) + 1
        )

        is_new = np.concatenate([np.zeros(num_strings, bool), is_inserted])
        is_old, insert_idx = ~is_new, num_strings + ranks
        bwt = _merged(bwt, is_old, insert_idx, prev_symbols[new_positions])
        positions = _merged(positions, is_old, insert_idx, new_positions)
        lcp = _merged(lcp, is_old, insert_idx, 0)
        lcp[num_strings + update_idx] = new_lcp
    return SortedSuffixes(positions[num_strings:], lcp[num_strings:])
