"""NumPy views of Arrow batches, and array utilities shared by executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
ROW_BYTES = 512

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(start, start + length)


def split_batches(
    batches: Batches, max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, so that task memory does not depend on Spark's batch size."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in chunk_by_size(sizes + ROW_BYTES, max_bytes))


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending = []
    for batch in batches:
        if len(batch):
            combined = pa.concat_batches([*pending, batch])
            last_group_start = find_runs(combined[key].to_numpy())[0][-1]
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    yield from pending


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary or string array, and the offsets of its values."""
    values = (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array whose i-th value holds the bytes of the next ``lengths[i]`` items."""
    offsets = (lengths_to_offsets(lengths) * items.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def to_list_array(
    items: np.ndarray | pa.Array, lengths: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Build a list array whose i-th list holds the next ``lengths[i]`` items."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), items, mask=null_mask
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padding shorter lists to ``width``."""
    items = flatten_lists(lists)
    if len(items) == len(lists) * width:
        return items.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), items.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = items
    return matrix


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer. On a counter, this produces deterministic pseudorandom bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``. Slices must be non-empty."""
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    excess_bits = (
        np.maximum(block_offsets + 8 - np.repeat(lengths, block_counts), 0) << 3
    )
    blocks = sliding_uint64(data)[
        np.repeat(starts, block_counts) + block_offsets
    ] << excess_bits.view(np.uint64)
    return np.add.reduceat(
        mix64(
            blocks
            + (block_offsets * 8 + excess_bits + 1).view(np.uint64) * GOLDEN_GAMMA
        ),
        lengths_to_offsets(block_counts)[:-1],
    )
