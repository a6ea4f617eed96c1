"""Vectorized tokenization of text batches, without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotelake.llm.batches import to_binary_array, flatten_bytes, hash_slices

# Two equivalent definitions of a word: a regex for Spark, and the delimiter bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = string.whitespace.encode()


class Words(NamedTuple):
    """The words of a batch of texts in their original order, with ASCII letters lowercased."""

    letters: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(self.letters, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(
            self.letters, np.cumsum(self.lengths) - self.lengths, self.lengths
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> Words:
    """Split texts on the ASCII ``separators``. ``starts`` holds byte offsets from the start of the first text."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(
        raw.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    return Words(
        word_bytes, ends - starts + 1, starts, np.diff(np.searchsorted(starts, offsets))
    )
