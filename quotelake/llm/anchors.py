"""Split texts into short fragments keyed by anchor, so that identical windows can be grouped together.

A window is a fixed-width substring starting at any byte offset. Its anchor (minimizer) is the minimum hash of its
n-grams (Schleimer et al., "Winnowing", 2003), so identical windows have the same anchor regardless of position.
Adjacent windows usually share an anchor, and such a run of windows forms a fragment. A fragment whose anchor appears in
no other document contains no duplicate window. This rules out most fragments and only requires shuffling the anchors.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.llm.batches import (
    GOLDEN_GAMMA,
    Batches,
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    mix64,
    concat_ranges,
    find_runs,
)
from quotelake.llm.spans import let
from quotelake.session import shuffle_partitions

MIN_WIDTH = 16
MAX_WINDOWS = 32

# Bytes of text hashed per step (sized to fit the CPU cache), and bytes of text whose anchors are in memory at once.
STEP_BYTES = 2**16
SHARD_BYTES = 2**24

FIELDS = {
    "anchor": "long",
    "doc_id": "long",
    "start": "int",
    "windows": "tinyint",
    "shared": "boolean",
}


def initial_gram_size(width: int) -> int:
    """Return the n-gram size for the first anchoring pass: about half the window width."""
    return width // 16 * 8


def compute_window_anchors(data: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Return the minimum hash over the ``gram``-byte n-grams of each window. ``gram`` must be at least 8."""
    block_hashes = mix64(sliding_uint64(data).copy())
    min_hashes = np.zeros(len(data) - gram + 1, np.uint64)
    for offset in [*range(0, gram - 8, 8), gram - 8]:
        min_hashes += block_hashes[offset : offset + len(min_hashes)]
        min_hashes *= GOLDEN_GAMMA
    covered, grams_per_window = 1, width - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, step_start: int, width: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, offset in the text and window count of each run in one step of ``data``."""
    anchors = compute_window_anchors(
        data[step_start : step_start + STEP_BYTES + width - 1], width, gram
    )
    is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    boundaries = np.concatenate([offsets, offsets - width + 1]) - step_start
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    starts = np.flatnonzero(is_run_start)
    # Split long runs, since periodic text can keep the same anchor indefinitely.
    split_counts = -(-np.diff(starts, append=len(anchors)) // MAX_WINDOWS)
    starts = np.repeat(starts, split_counts) + MAX_WINDOWS * concat_ranges(
        0, split_counts
    )
    window_counts = np.diff(starts, append=len(anchors)).astype(np.int8)
    text_idx = np.searchsorted(offsets, step_start + starts, "right") - 1
    in_bounds = step_start + starts + width <= offsets[text_idx + 1]
    columns = (
        mix64(anchors[starts]),
        text_idx,
        (step_start + starts - offsets[text_idx]).astype(np.int32),
        window_counts,
    )
    return tuple(column[in_bounds] for column in columns)


def _find_shared_anchors(
    anchors: np.ndarray, doc_ids: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of anchors in multiple documents or ``known_shared``, and one representative index per anchor."""
    order = np.argsort(anchors)
    starts, sizes = find_runs(anchors[order])
    representatives = np.empty(len(anchors), np.intp)
    representatives[order] = np.repeat(order[starts], sizes)
    is_shared = np.zeros(len(anchors), bool)
    is_shared[representatives[known_shared | (doc_ids != doc_ids[representatives])]] = (
        True
    )
    return is_shared[representatives], order[starts]


def _shard_anchors(
    width: int, shards: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Partition runs by anchor, yielding batches with one row of parallel arrays per shard.

    For an anchor already known to be shared, one representative goes to its shard; the rest are sharded by ``doc_id``.
    """
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        num_windows = len(data) - width + 1
        for chunk_start in range(0, num_windows, SHARD_BYTES):
            step_starts = range(
                chunk_start, min(chunk_start + SHARD_BYTES, num_windows), STEP_BYTES
            )
            runs = (
                find_anchor_runs(data, offsets, start, width, initial_gram_size(width))
                for start in step_starts
            )
            anchors, text_idx, starts, window_counts = map(np.concatenate, zip(*runs))
            doc_ids = batch["doc_id"].to_numpy()[text_idx]
            is_shared, representatives = _find_shared_anchors(
                anchors, doc_ids, np.zeros(len(anchors), bool)
            )
            shard_keys = np.where(is_shared, mix64(doc_ids.view(np.uint64)), anchors)
            shard_keys[representatives] = anchors[representatives]
            shard_ids = (shard_keys % np.uint64(shards)).astype(
                np.min_scalar_type(shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            shard_starts, shard_sizes = find_runs(shard_ids[order])
            columns = anchors.view(np.int64), doc_ids, starts, window_counts, is_shared
            list_columns = [
                to_list_array(column[order], shard_sizes) for column in columns
            ]
            yield pa.record_batch(
                [shard_ids[order[shard_starts]].astype(np.int32), *list_columns],
                ["shard", *FIELDS],
            )


def _filter_repeated_runs(shard: pa.Table) -> pa.Table:
    """Return the runs in a shard whose anchor occurs in multiple documents."""
    anchors, doc_ids, starts, windows, known_shared = (
        flatten_lists(shard[name]) for name in FIELDS
    )
    rows = np.flatnonzero(_find_shared_anchors(anchors, doc_ids, known_shared)[0])
    return pa.table(
        {
            "doc_id": doc_ids[rows],
            "start": starts[rows],
            "windows": windows[rows],
            "anchor": anchors[rows],
        }
    )


def find_repeated_runs(texts_df: DataFrame, width: int, total_bytes: int) -> DataFrame:
    """Return runs (``doc_id``, ``start``, ``windows``, ``anchor``) covering every window shared between texts."""
    if width < MIN_WIDTH:
        raise ValueError(f"windows must be at least {MIN_WIDTH} bytes wide")
    num_partitions = shuffle_partitions(texts_df.sparkSession)
    num_shards = num_partitions * max(
        math.ceil(total_bytes / SHARD_BYTES / num_partitions), 1
    )
    array_fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in FIELDS.items()
    )
    sharded_df = texts_df.mapInArrow(
        partial(_shard_anchors, width, num_shards), f"shard int, {array_fields}"
    )
    schema = "doc_id long, start int, windows tinyint, anchor long"
    # Shards are few and evenly sized, so assign them round-robin; hash partitioning would skew the tasks.
    return (
        sharded_df.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(_filter_repeated_runs, schema)
    )


def extract_fragments(texts_df: DataFrame, runs_df: DataFrame, width: int) -> DataFrame:
    """Return one row per run: ``anchor``, ``doc_id``, the ``fragment`` bytes and their offsets in ``starts``."""
    # A document's runs are spread across all shards, so map-side aggregation would not help.
    by_document = runs_df.repartition("doc_id").groupBy("doc_id")
    doc_runs_df = by_document.agg(
        expr("sort_array(collect_list(struct(start, windows, anchor))) AS runs")
    )
    fragment_expr = f"substring(bytes, run.start + 1, run.windows + {width - 1})"
    struct_fields = (
        f"'anchor', run.anchor, 'fragment', {fragment_expr}, 'starts', array(run.start)"
    )
    fragment_array_expr = let(
        f"transform(runs, run -> named_struct({struct_fields}))", bytes="text"
    )
    return texts_df.join(doc_runs_df, "doc_id").selectExpr(
        "doc_id", f"inline({fragment_array_expr})"
    )


def _split_fragment_batches(
    width: int, gram: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["fragment"])
        for step_start in range(0, len(data) - width + 1, STEP_BYTES):
            anchors, rows, run_starts, window_counts = find_anchor_runs(
                data, offsets, step_start, width, gram
            )
            lengths = window_counts.astype(np.int64) + width - 1
            fragments = to_binary_array(
                data[concat_ranges(offsets[rows] + run_starts, lengths)], lengths
            )
            parent_cols = {
                name: batch[name].take(rows) for name in ("doc_id", "starts")
            }
            yield pa.record_batch(
                parent_cols
                | {
                    "anchor": anchors.view(np.int64),
                    "fragment": fragments,
                    "inset": run_starts,
                }
            )


def split_fragments(fragments_df: DataFrame, width: int, gram: int) -> DataFrame:
    """Re-split fragments using ``gram``-byte anchors, then deduplicate per document, keeping all start offsets."""
    schema = "doc_id long, starts array<int>, anchor long, fragment binary, inset int"
    split_df = fragments_df.mapInArrow(
        partial(_split_fragment_batches, width, gram), schema
    )
    starts = expr(
        "flatten(collect_list(transform(starts, start -> start + inset))) AS starts"
    )
    return split_df.groupBy("doc_id", "anchor", "fragment").agg(starts)
