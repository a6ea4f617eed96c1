"""Cluster words with the exchange algorithm to maximize the likelihood of a class bigram model.

The objective is from Brown et al., "Class-Based n-gram Models of Natural Language" (1992), and the exchange moves are
from Kneser and Ney (1993). As in Uszkoreit and Brants (2008), each task reassigns its words using the previous sweep's
class counts, and a subset of words is held fixed in each sweep so that concurrent moves do not cancel out.

The clustered items are called units and have zero-based ids. The last unit is the document boundary, the only member
of the last class. The corpus is scanned once to build a neighbour count table whose size is bounded by the unit count.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.llm.batches import Batches, to_binary_array, flatten_bytes, find_runs
from quotelake.session import shuffle_partitions

# ``neighbours`` holds packed int64s: count in the high bits, 2 * neighbour id (+1 if on the right) in the low bits.
NEIGHBOURS_SCHEMA = "unit int, neighbours binary"

# The most frequent unit accounts for about 1 / HOT_UNIT_SHARE of the neighbour entries to aggregate.
HOT_UNIT_SHARE = 64

# Each sweep holds 1 / RESTING_SHARE of the units fixed.
RESTING_SHARE = 3


class Clustering(NamedTuple):
    """The class assignment of each unit and the class bigram count matrix."""

    class_of: np.ndarray
    pairs: np.ndarray

    def log_likelihood(self) -> float:
        """Return the class-dependent part of the training log likelihood."""
        return _x_log_x(self.pairs).sum() - 2 * _x_log_x(self.pairs.sum(1)).sum()


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _neighbour_bits(units: int) -> int:
    return (2 * units - 1).bit_length()


def _unpack_neighbours(
    units: int, batches: Batches
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    bits = _neighbour_bits(units)
    for batch in batches:
        data, offsets = flatten_bytes(batch["neighbours"])
        for unit, packed in zip(
            batch["unit"].to_pylist(), np.split(data.view(np.int64), offsets[1:-1] // 8)
        ):
            yield unit, packed & (2**bits - 1), packed >> bits


def count_neighbours(sequence: np.ndarray, units: int) -> pa.RecordBatch:
    """Count each unit's neighbours. ``sequence`` must end with the boundary unit and implicitly starts after one."""
    prev_units = np.roll(sequence, 1)
    pair_keys = np.concatenate(
        [2 * (sequence * units + prev_units), 2 * (prev_units * units + sequence) + 1]
    )
    keys, counts = np.unique(pair_keys, return_counts=True)
    unit_ids, neighbours = np.divmod(keys, 2 * units)
    starts, sizes = find_runs(unit_ids)
    packed = to_binary_array(counts << _neighbour_bits(units) | neighbours, sizes)
    return pa.record_batch(
        {"unit": unit_ids[starts].astype(np.int32), "neighbours": packed}
    )


def _sum_neighbour_batches(units: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    def pack_totals(unit: int, totals: np.ndarray) -> pa.RecordBatch:
        nonzero_idx = np.flatnonzero(totals > 0)
        packed = totals[nonzero_idx] << _neighbour_bits(units) | nonzero_idx
        return pa.record_batch(
            {"unit": pa.array([unit], pa.int32()), "neighbours": [packed.tobytes()]}
        )

    current_unit, totals = None, None
    for unit, neighbours, counts in _unpack_neighbours(units, batches):
        if unit != current_unit:
            if current_unit is not None:
                yield pack_totals(current_unit, totals)
            current_unit, totals = unit, np.zeros(2 * units, np.int64)
        totals[neighbours] += counts
    if current_unit is not None:
        yield pack_totals(current_unit, totals)


def aggregate_neighbour_counts(partial_counts: DataFrame, units: int) -> DataFrame:
    """Aggregate the partial counts from ``count_neighbours`` into one row per unit.

    When there are enough partitions for a frequent unit to cause skew, rows are first pre-aggregated on a salted key.
    """
    num_partitions = shuffle_partitions(partial_counts.sparkSession)
    aggregated = partial_counts
    for num_salts in sorted(
        {math.ceil(num_partitions / HOT_UNIT_SHARE), 1}, reverse=True
    ):
        salted = aggregated.repartition(
            num_partitions, "unit", expr(f"pmod(xxhash64(neighbours), {num_salts})")
        )
        aggregated = salted.sortWithinPartitions("unit").mapInArrow(
            partial(_sum_neighbour_batches, units), NEIGHBOURS_SCHEMA
        )
    return aggregated


def _iter_class_contexts(
    class_of: np.ndarray, batches: Batches
) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Yield each unit with its left and right neighbour counts by class and its self-loop count."""
    slots = (2 * class_of[:, None] + [0, 1]).ravel()
    for unit, neighbours, counts in _unpack_neighbours(len(class_of), batches):
        slot_counts = np.bincount(slots[neighbours], counts, slots[-1] + 1)
        yield unit, slot_counts[0::2], slot_counts[1::2], counts[
            neighbours == 2 * unit
        ].sum()


def _count_pairs(class_of: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    bigram_counts = np.zeros((class_of[-1] + 1,) * 2)
    for unit, _, right_counts, _ in _iter_class_contexts(class_of, batches):
        bigram_counts[class_of[unit]] += right_counts
    cells = np.flatnonzero(bigram_counts)
    yield pa.record_batch({"cell": cells, "count": bigram_counts.flat[cells]})


def _build_clustering(neighbours: DataFrame, class_of: np.ndarray) -> Clustering:
    cells = neighbours.mapInArrow(
        partial(_count_pairs, class_of), "cell long, count double"
    )
    cells, counts = cells.groupBy("cell").sum("count").toArrow().columns
    bigram_counts = np.zeros((class_of[-1] + 1,) * 2)
    bigram_counts.flat[cells.to_numpy()] = counts.to_numpy()
    return Clustering(class_of, bigram_counts)


def compute_move_gains(
    bigram_counts: np.ndarray,
    current_class: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_loops: int,
) -> np.ndarray:
    """Return the log likelihood gain from moving a unit with these contexts from ``current_class`` to each class."""
    self_counts = self_loops * (np.arange(len(bigram_counts)) == current_class)
    left_counts, right_counts, unit_freq = (
        left_counts - self_counts,
        right_counts - self_counts,
        right_counts.sum(),
    )
    base_counts = bigram_counts.copy()
    base_counts[current_class] -= right_counts + self_counts
    base_counts[:, current_class] -= left_counts

    base_terms = _x_log_x(base_counts)
    deltas = (
        _x_log_x(base_counts + right_counts)
        - base_terms
        + (_x_log_x(base_counts + left_counts[:, None]) - base_terms).T
    )
    np.fill_diagonal(
        deltas,
        _x_log_x(base_counts.diagonal() + left_counts + right_counts + self_loops)
        - base_terms.diagonal(),
    )
    class_freqs = bigram_counts.sum(1)
    class_freqs[current_class] -= unit_freq
    gains = deltas.sum(1) - 2 * (
        _x_log_x(class_freqs + unit_freq) - _x_log_x(class_freqs)
    )
    return gains - gains[current_class]


def _find_best_moves(
    clustering: Clustering, batches: Batches
) -> Iterator[pa.RecordBatch]:
    moves = []
    for unit, *context in _iter_class_contexts(clustering.class_of, batches):
        gains = compute_move_gains(
            clustering.pairs, clustering.class_of[unit], *context
        )[:-1]
        if gains.max() > 1e-6:
            moves.append((unit, gains.argmax()))
    yield pa.record_batch(
        list(np.array(moves, np.int64).reshape(-1, 2).T), ["unit", "target"]
    )


def exchange_clustering(
    neighbours: DataFrame, units: int, classes: int, sweeps: int
) -> Clustering:
    """Return the highest-likelihood clustering found within ``sweeps`` sweeps, independent of partitioning.

    The first units are initialized to singleton classes and the rest share one, so order units by descending frequency.
    """
    best = current = _build_clustering(
        neighbours, np.append(np.minimum(np.arange(units - 1), classes - 1), classes)
    )
    for sweep in range(sweeps):
        active_units = neighbours.filter(
            f"unit < {units - 1} AND (unit + {sweep}) % {RESTING_SHARE} > 0"
        )
        moves = active_units.mapInArrow(
            partial(_find_best_moves, current), "unit long, target long"
        ).toArrow()
        if len(moves):
            class_of = current.class_of.copy()
            class_of[moves["unit"].to_numpy()] = moves["target"].to_numpy()
            current = _build_clustering(neighbours, class_of)
            best = max(best, current, key=Clustering.log_likelihood)
    return best
