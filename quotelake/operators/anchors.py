"""Tracking of each coin's anchor: the latest price to break out from the previous anchor by a relative threshold.

The computation is sequential, but processing each coin in one task would cause skew. Prices are instead
range-partitioned evenly (the ``stretch`` column is the partition ID), so a coin can span several partitions:

1. Each partition computes the final anchor of its last coin for every possible initial anchor. The first
   breakout from any anchor must be a new high or a new low, and it determines all later anchors, so a small
   exit table that maps those prices to final anchors covers every case.
2. Each coin's exit tables are applied in order to get the actual anchor at every partition boundary.
3. All partitions are scanned in parallel, starting from their boundary anchors.

No step loops over prices in Python. Vectorised operations find the next breakout after every price, and the
resulting chains are traversed by pointer jumping.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, nvl, pandas_udf, spark_partition_id, struct

from quotelake.session import checkpoint

EXIT_TABLE_SCHEMA = "stretch int, coin_id string, anchor double, extremes array<double>, exits array<double>"

# Number of prices per vectorised search when building an exit table.
BLOCK_SIZE = 2**14


def find_first_breakouts(
    prices: np.ndarray, anchors: np.ndarray, starts: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of each anchor's first breakout at or after its start, or ``len(prices)`` if there is none."""
    end = len(prices)
    # Sparse table: level k holds the min and max of the 2**k prices from each index. The inf sentinel always breaks out.
    levels = [np.tile(np.append(prices, np.inf), (2, 1))]
    while 2 ** len(levels) <= end:
        (lows, highs), shifted_indices = levels[-1], np.minimum(
            np.arange(end + 1) + 2 ** (len(levels) - 1), end
        )
        levels.append(
            np.array(
                [
                    np.minimum(lows, lows[shifted_indices]),
                    np.maximum(highs, highs[shifted_indices]),
                ]
            )
        )
    for level, extremes in reversed(list(enumerate(levels))):
        starts = starts + 2**level * (
            np.abs(extremes[:, starts] - anchors) < threshold * anchors
        ).all(axis=0)
    return starts


def _find_next_breakouts(prices: np.ndarray, threshold: float) -> np.ndarray:
    return find_first_breakouts(
        prices, prices, np.arange(1, len(prices) + 1), threshold
    )


def build_exit_table(
    prices: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the new highs and lows in ``prices`` and, for each, the final anchor if it is the first breakout."""
    is_new_high = prices[1:] > np.maximum.accumulate(prices)[:-1]
    is_new_low = prices[1:] < np.minimum.accumulate(prices)[:-1]
    is_extreme = np.concatenate([[True], is_new_high | is_new_low])
    exit_anchors = prices[:0]
    for start in range(0, len(prices), BLOCK_SIZE):
        block = prices[start : start + BLOCK_SIZE]
        next_breakouts = _find_next_breakouts(block, threshold)
        final_indices = np.where(
            next_breakouts < len(block), next_breakouts, np.arange(len(block))
        )
        for _ in range(len(block).bit_length()):
            final_indices = final_indices[final_indices]
        first_breakouts = find_first_breakouts(
            block, exit_anchors, np.zeros(len(exit_anchors), int), threshold
        )
        exit_anchors = np.where(
            first_breakouts < len(block),
            block[final_indices[first_breakouts % len(block)]],
            exit_anchors,
        )
        exit_anchors = np.append(
            exit_anchors, block[final_indices[is_extreme[start : start + BLOCK_SIZE]]]
        )
    return prices[is_extreme], exit_anchors


def compute_anchors(
    prices: np.ndarray,
    starts: np.ndarray,
    initial_anchors: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the anchor in effect after each price, for series that begin at ``starts`` with ``initial_anchors``."""
    end, indices = len(prices), np.arange(len(prices))
    lengths = np.diff(starts, append=end)
    next_breakouts = _find_next_breakouts(prices, threshold)
    first_breakouts = find_first_breakouts(prices, initial_anchors, starts, threshold)
    pointers = np.append(
        np.where(
            next_breakouts < np.repeat(starts + lengths, lengths), next_breakouts, end
        ),
        end,
    )
    is_breakout = np.zeros(end + 1, bool)
    is_breakout[first_breakouts[first_breakouts < starts + lengths]] = True
    for _ in range(end.bit_length()):
        is_breakout[pointers[is_breakout]] = True
        pointers = pointers[pointers]
    latest_breakouts = np.maximum.accumulate(np.where(is_breakout[:end], indices, -1))
    return np.where(
        latest_breakouts >= np.repeat(starts, lengths),
        prices[latest_breakouts],
        np.repeat(initial_anchors, lengths),
    )


def _compute_boundary_anchors(partitioned_df: DataFrame, threshold: float) -> DataFrame:
    """For each partition, return the previous partition's last coin and its final anchor (column ``handed``)."""

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_row, price_chunks = None, []
        for batch in batches:
            last_coin_rows = batch[batch["coin_id"] == batch["coin_id"].iat[-1]]
            if (
                first_row is None
                or first_row["coin_id"].iat[0] != last_coin_rows["coin_id"].iat[0]
            ):
                first_row = last_coin_rows.head(1)
                price_chunks = []
            price_chunks.append(last_coin_rows["price"].to_numpy())
        if first_row is not None:
            extremes, exit_anchors = build_exit_table(
                np.concatenate(price_chunks), threshold
            )
            yield first_row.drop(columns="price").assign(
                extremes=[extremes], exits=[exit_anchors]
            )

    def propagate_anchors(exit_tables: pd.DataFrame) -> pd.DataFrame:
        exit_tables = exit_tables.sort_values("stretch")
        anchor = exit_tables["anchor"].iat[0]
        boundary_anchors = []
        for extremes, exit_anchors in zip(
            exit_tables["extremes"], exit_tables["exits"]
        ):
            breakouts = np.flatnonzero(np.abs(extremes - anchor) >= threshold * anchor)
            anchor = exit_anchors[breakouts[0]] if len(breakouts) else anchor
            boundary_anchors.append(anchor)
        return pd.DataFrame(
            {
                "stretch": exit_tables["stretch"] + 1,
                "coin_id": exit_tables["coin_id"],
                "handed": boundary_anchors,
            }
        )

    exit_tables_df = partitioned_df.select(
        "stretch", "coin_id", "anchor", "price"
    ).mapInPandas(summarize_partition, EXIT_TABLE_SCHEMA)
    return exit_tables_df.groupBy("coin_id").applyInPandas(
        propagate_anchors, "stretch int, coin_id string, handed double"
    )


def add_anchors(
    ticks: DataFrame, order_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Set ``anchor`` to the anchor in effect before each tick and add a ``moved`` breakout flag.

    A tick that differs from its anchor by at least ``threshold * anchor`` is a breakout and becomes the next
    anchor. ``ticks`` must have a ``coin_id``, a positive ``price``, ``order_cols`` that order it uniquely, and an
    ``anchor`` column holding the coin's initial anchor, or null to start from its first price.
    """

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        last_coin_id = last_anchor = None
        for batch in batches:
            coin_ids = batch["coin_id"].to_numpy()
            starts = np.flatnonzero(np.append(True, coin_ids[1:] != coin_ids[:-1]))
            initial_anchors = batch["anchor"].to_numpy()[starts]
            if coin_ids[0] == last_coin_id:
                initial_anchors[0] = last_anchor
            anchors_after = compute_anchors(
                batch["price"].to_numpy(), starts, initial_anchors, threshold
            )
            anchors_before = np.roll(anchors_after, 1)
            anchors_before[starts] = initial_anchors
            last_coin_id = coin_ids[-1]
            last_anchor = anchors_after[-1]
            yield pd.Series(anchors_before)

    sorted_df = ticks.repartitionByRange("coin_id", *order_cols).sortWithinPartitions(
        "coin_id", *order_cols
    )
    with_partition_id_df = sorted_df.withColumns(
        {"stretch": spark_partition_id(), "anchor": nvl("anchor", "price")}
    )
    # Range boundaries come from a sample, so checkpoint to make both passes see the same partitions.
    partitioned_df = checkpoint(with_partition_id_df)
    # The broadcast has one row per partition, so its size is bounded by the number of tasks.
    joined_df = partitioned_df.join(
        broadcast(_compute_boundary_anchors(partitioned_df, threshold)),
        ["stretch", "coin_id"],
        "left",
    )
    tick_struct = struct("coin_id", "price", nvl("handed", "anchor").alias("anchor"))
    anchored_df = joined_df.withColumn(
        "anchor", pandas_udf(scan_partition, "double").asNondeterministic()(tick_struct)
    )
    return anchored_df.selectExpr(
        *ticks.columns, f"abs(price - anchor) >= {threshold} * anchor AS moved"
    )
