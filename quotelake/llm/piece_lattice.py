"""Build the lattice of all SentencePiece segmentations of a text, and sample one path through it.

The method is from Kudo, "Subword Regularization" (2018). Forward filtering computes, for each position, the total
weight of all segmentations that end there. Backward sampling then picks the last piece in proportion to its share of
that total and repeats back to the start, so each segmentation is sampled exactly in proportion to its weight.

The pieces that end at a position are the longest match and its suffixes, so the lattice needs one number per byte.
It splits into independent segments at byte boundaries that no piece spans, and identical segments share one forward
pass.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from quotelake.llm.batches import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    mix64,
    chunk_by_size,
    concat_ranges,
)

NO_PIECE = -1

# This byte never occurs in UTF-8, and so never in a piece, which makes it a safe segment delimiter.
SEPARATOR = 0xFF
CHUNK_BYTES = 2**21

# The forward pass is sequential within a segment. Force a piece boundary about this often, so that a long run such as
# a megabyte of dashes cannot stall its task.
SEGMENT_BYTES = 4096


@dataclass(frozen=True)
class PieceTrie:
    """A trie of reversed pieces. The child of ``node`` for ``byte``, if it exists, is ``slots[bases[node] + byte]``."""

    slots: np.ndarray
    bases: np.ndarray
    parents: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, pieces: dict[bytes, int]) -> Self:
        """Build the trie from a mapping of piece bytes to ids. Every single byte must be a piece."""
        paths = sorted(
            {token[::-1][:depth] for token in pieces for depth in range(len(token) + 1)}
        )
        node_by_path = {path: node for node, path in enumerate(paths)}
        parents = np.array([-1] + [node_by_path[path[:-1]] for path in paths[1:]])
        longest = [NO_PIECE]
        for path, parent in zip(paths[1:], parents[1:]):
            longest.append(pieces.get(path[::-1], longest[parent]))

        labels = np.array([path[-1] for path in paths[1:]])
        low = np.full(len(paths), 255)
        high = np.zeros(len(paths), int)
        np.minimum.at(low, parents[1:], labels)
        np.maximum.at(high, parents[1:], labels)
        ends = 256 + np.cumsum(np.maximum(high - low + 1, 0))
        bases = ends - high - 1
        slots = np.zeros(ends[-1] + 256, np.int32)
        slots[bases[parents[1:]] + labels] = np.arange(1, len(paths))
        return cls(slots, bases, parents, np.array(longest))

    def longest_ending(self, data: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte of ``data``, which must start with the separator."""
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.intp)
        deepest = np.zeros(len(data), np.intp)
        depth = 0
        while len(positions):
            children = self.slots[self.bases[nodes] + data[positions - depth]].astype(
                np.intp
            )
            found = np.flatnonzero(self.parents[children] == nodes)
            positions = positions[found]
            nodes = children[found]
            depth = depth + 1
            deepest[positions] = nodes
        return self.longest[deepest]


@dataclass(frozen=True)
class PieceLattice:
    """Lattice tables indexed by piece id: byte length, log weight, and longest proper suffix piece (``shorter``)."""

    trie: PieceTrie
    lengths: np.ndarray
    log_weights: np.ndarray
    shorter: np.ndarray
    splits: np.ndarray

    @classmethod
    def of(
        cls,
        pieces: dict[bytes, int],
        byte_pieces: dict[bytes, int],
        log_weights: np.ndarray,
    ) -> Self:
        """Build the lattice for ``pieces``, falling back to ``byte_pieces`` only for out-of-vocabulary characters."""
        lengths = np.ones(len(log_weights), np.intp)
        suffix_links = np.full(len(log_weights), NO_PIECE)
        splits = np.ones((256, 256), bool)
        for token, piece_id in pieces.items():
            suffixes = [
                pieces[token[start:]]
                for start in range(1, len(token))
                if token[start:] in pieces
            ]
            byte_fallback = (
                byte_pieces[token[-1:]] if len(token.decode()) > 1 else NO_PIECE
            )
            lengths[piece_id], suffix_links[piece_id] = len(token), (
                suffixes[0] if suffixes else byte_fallback
            )
            splits[list(token[:-1]), list(token[1:])] = False
        return cls(
            PieceTrie.of(byte_pieces | pieces),
            lengths,
            log_weights,
            suffix_links,
            splits.ravel(),
        )

    def _filter_forward(
        self, longest: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute the log of the total weight of all segmentations up to each byte, vectorized across segments."""
        log_totals = np.zeros(len(longest))
        while len(starts):
            positions = starts = starts + 1
            pieces = longest[positions]
            log_totals[positions] = (
                log_totals[positions - self.lengths[pieces]] + self.log_weights[pieces]
            )
            while len(
                active := np.flatnonzero((pieces := self.shorter[pieces]) != NO_PIECE)
            ):
                positions = positions[active]
                pieces = pieces[active]
                acc = log_totals[positions]
                term = (
                    log_totals[positions - self.lengths[pieces]]
                    + self.log_weights[pieces]
                )
                log_totals[positions] = np.maximum(acc, term) + np.log(
                    1 + np.exp(-np.abs(acc - term))
                )
            unfinished = np.flatnonzero(sizes > 1)
            starts = starts[unfinished]
            sizes = sizes[unfinished] - 1
        return log_totals

    def _last_pieces(
        self,
        longest: np.ndarray,
        log_totals: np.ndarray,
        positions: np.ndarray,
        uniforms: np.ndarray,
    ) -> np.ndarray:
        """Pick the piece ending at each position by inverse transform sampling, starting from the longest."""
        sampled = longest[positions]
        rows = np.arange(len(positions))
        pieces = sampled
        while len(rows):
            uniforms = uniforms - np.exp(
                log_totals[positions - self.lengths[pieces]]
                + self.log_weights[pieces]
                - log_totals[positions]
            )
            pieces = self.shorter[pieces]
            active = np.flatnonzero((uniforms >= 0) & (pieces != NO_PIECE))
            rows = rows[active]
            positions = positions[active]
            uniforms = uniforms[active]
            pieces = pieces[active]
            sampled[rows] = pieces
        return sampled

    def _sample_stretches(
        self,
        data: np.ndarray,
        sizes: np.ndarray,
        seeds: np.ndarray,
        piece_by_end: np.ndarray,
    ) -> None:
        """Sample each segment, writing every piece id to ``piece_by_end`` at the index of its last byte."""
        encoded = to_binary_array(data, sizes).dictionary_encode()
        segment_bytes, offsets = flatten_bytes(encoded.dictionary)
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        longest = self.trie.longest_ending(
            np.insert(segment_bytes, offsets[:-1], SEPARATOR)
        )
        log_totals = self._filter_forward(longest, starts, np.diff(offsets))

        starts = starts[encoded.indices.to_numpy()]
        output_offsets = np.cumsum(sizes) - sizes - 1
        remaining = sizes
        while len(remaining):
            uniforms = (
                mix64(seeds + remaining.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(11)
            ).view(np.int64) / 2**53
            piece_by_end[output_offsets + remaining] = pieces = self._last_pieces(
                longest, log_totals, starts + remaining, uniforms
            )
            remaining = remaining - self.lengths[pieces]
            active = np.flatnonzero(remaining > 0)
            starts = starts[active]
            output_offsets = output_offsets[active]
            remaining = remaining[active]
            seeds = seeds[active]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of every segment, followed by the end offset of the last."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.splits.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_forced = np.maximum(np.diff(boundaries) // SEGMENT_BYTES - 1, 0)
        forced = np.repeat(boundaries[:-1], num_forced) + SEGMENT_BYTES * concat_ranges(
            1, num_forced
        )
        # Skip up to three UTF-8 continuation bytes so that a forced boundary never splits a character.
        for _ in range(3):
            forced += data[forced] >> 6 == 0b10
        is_boundary[forced] = True
        return np.flatnonzero(is_boundary) if len(forced) else boundaries

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text, and return the concatenated piece ids and the piece count of each text.

        Each random draw depends only on the text's seed and the position within it, never on the other texts.
        """
        boundaries = self._cuts(data, offsets)
        sizes = np.diff(boundaries)
        segments_per_text = np.diff(np.searchsorted(boundaries, offsets))
        seeds = (
            np.repeat(seeds, segments_per_text)
            + (boundaries[:-1] - np.repeat(offsets[:-1], segments_per_text)).view(
                np.uint64
            )
            * GOLDEN_GAMMA
        )

        piece_by_end = np.full(len(data), NO_PIECE, np.int32)
        for chunk in chunk_by_size(sizes, CHUNK_BYTES):
            byte_range = slice(boundaries[chunk.start], boundaries[chunk.stop])
            self._sample_stretches(
                data[byte_range], sizes[chunk], seeds[chunk], piece_by_end[byte_range]
            )
        ends = np.flatnonzero(piece_by_end != NO_PIECE)
        return piece_by_end[ends], np.diff(np.searchsorted(ends, offsets))
