"""Generation of coin pairs within groups, and exact pairwise correlation of their returns."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.operators.skew import add_group_aggregates, join_lookup, join_salted
from quotelake.session import materialize

# Groups with more members than this are salted to spread the self-join across tasks.
MEMBERS_PER_SLICE = 256

# Approximate number of returns fetched per batch of tiles, assuming no two pairs share a coin.
RETURNS_PER_BATCH = 2**23

# Approximate number of (pair, day) observations expanded in memory at a time.
DAYS_PER_CHUNK = 2**15


def pair_coins_in_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Self-join on ``group_col`` to return one row per pair of coins in each group, with ``coin_a < coin_b``.

    The other columns of ``members`` appear twice, suffixed ``_a`` and ``_b``. The ``tile`` column identifies pairs
    drawn from a small set of coins: either one small group or two slices of a large one.
    """
    passthrough_cols = [
        name for name in members.columns if name not in (group_col, "coin_id")
    ]
    with_slice_count_df = add_group_aggregates(
        members, [group_col], _parts=f"ceil(count(1) / {MEMBERS_PER_SLICE})"
    )
    left_df, right_df = (
        with_slice_count_df.selectExpr(
            group_col,
            f"coin_id AS coin_{side}",
            f"pmod(xxhash64(coin_id), _parts) AS _part_{side}",
            *(f"{name} AS {name}_{side}" for name in passthrough_cols),
        )
        for side in "ab"
    )
    pairs = join_salted(
        left_df, right_df, [group_col], "coin_a", MEMBERS_PER_SLICE
    ).where("coin_a < coin_b")
    tile_expr = f"xxhash64({group_col}, least(_part_a, _part_b), greatest(_part_a, _part_b)) AS tile"
    return pairs.selectExpr("*", tile_expr).drop("_part_a", "_part_b")


def correlate(
    pairs: DataFrame, vectors: DataFrame, tile_col: str | None = None
) -> DataFrame:
    """Add each pair's number of common return dates (``n_days``) and the Pearson ``correlation`` over those dates.

    ``pairs`` must be distinct, and ``vectors`` holds each coin's packed returns. To avoid shuffling vectors with
    every pair, pairs are processed in batches and each batch fetches a coin's vector once. Pairs with the same
    ``tile_col`` value share a batch, so a tile from :func:`pair_coins_in_groups` needs one vector per member.
    The result excludes ``tile_col`` and any pairs without a common date.
    """
    pairs = materialize(pairs, "pairs")
    columns = [name for name in pairs.columns if name != tile_col]
    max_vector_length = vectors.selectExpr("nvl(max(size(returns)), 0)").first()[0]
    n_batches = max(
        1, math.ceil(2 * max_vector_length * pairs.count() / RETURNS_PER_BATCH)
    )
    batch_expr = (
        f"pmod(xxhash64({tile_col or 'coin_a, coin_b'}), {n_batches}) AS _batch"
    )

    batch_coins_df = pairs.selectExpr(
        batch_expr, "explode(array(coin_a, coin_b)) AS coin_id"
    ).distinct()
    # Hint a sort-merge join: both sides compress so well that file size underestimates the broadcast size.
    batch_vectors_df = join_lookup(
        batch_coins_df,
        vectors.select("coin_id", "first_day", "returns").hint("merge"),
        ["coin_id"],
    )
    output_template_df = pairs.select(
        *columns, expr("bigint(NULL) AS n_days"), expr("double(NULL) AS correlation")
    )
    cogrouped = (
        pairs.selectExpr(batch_expr, *columns)
        .groupBy("_batch")
        .cogroup(batch_vectors_df.groupBy("_batch"))
    )
    return cogrouped.applyInArrow(_correlate_batch, output_template_df.schema)


def _correlate_batch(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Add ``n_days`` and ``correlation`` to ``pairs``, dropping pairs with no common date in ``vectors``."""
    returns = pc.list_flatten(vectors["returns"]).to_numpy()
    lengths = pc.list_value_length(vectors["returns"]).to_numpy().astype(np.int64)
    # Append an empty sentinel vector for coins that are missing from ``vectors``.
    first_days = np.append(vectors["first_day"].to_numpy(), 0)
    lengths = np.append(lengths, 0)
    coin_ids = vectors["coin_id"].combine_chunks()
    idx_a, idx_b = (
        pc.index_in(pairs[f"coin_{side}"], coin_ids).fill_null(len(coin_ids)).to_numpy()
        for side in "ab"
    )
    base_offsets = np.cumsum(lengths) - lengths - first_days
    end_days = first_days + lengths
    overlap_starts = np.maximum(first_days[idx_a], first_days[idx_b])
    overlap_lengths = np.minimum(end_days[idx_a], end_days[idx_b]) - overlap_starts

    n_days = np.zeros(len(pairs), np.int64)
    correlations = np.full(len(pairs), np.nan)
    overlapping = np.flatnonzero(overlap_lengths > 0)
    chunk_bounds = (
        np.flatnonzero(
            np.diff(np.cumsum(overlap_lengths[overlapping]) // DAYS_PER_CHUNK)
        )
        + 1
    )
    for chunk in np.split(overlapping, chunk_bounds):
        segment_lengths = overlap_lengths[chunk]
        offsets = np.cumsum(segment_lengths) - segment_lengths
        indices = np.arange(segment_lengths.sum())
        x, y = (
            returns[
                indices
                + np.repeat(
                    base_offsets[coin_idx[chunk]] + overlap_starts[chunk] - offsets,
                    segment_lengths,
                )
            ]
            for coin_idx in (idx_a, idx_b)
        )
        both_present = ~np.isnan(x + y)
        n_days[chunk] = counts = np.add.reduceat(both_present, offsets, dtype=np.int64)
        correlations[chunk[counts > 0]] = _pearson(
            x[both_present], y[both_present], counts[counts > 0]
        )

    result = pairs.drop_columns("_batch").append_column("n_days", pa.array(n_days))
    return result.append_column(
        "correlation", pa.array(correlations, from_pandas=True)
    ).filter(n_days > 0)


def _pearson(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the Pearson correlation per segment of ``counts`` values, or NaN where either side is exactly constant."""
    offsets = np.cumsum(counts) - counts
    # Subtract each segment's first value so constant segments become exactly zero and near-constant ones keep precision.
    x, y = (values - np.repeat(values[offsets], counts) for values in (x, y))
    x, y = (
        values - np.repeat(np.add.reduceat(values, offsets) / counts, counts)
        for values in (x, y)
    )
    denominator = np.sqrt(
        np.add.reduceat(x * x, offsets) * np.add.reduceat(y * y, offsets)
    )
    return np.clip(
        np.add.reduceat(x * y, offsets)
        / np.where(denominator > 0, denominator, np.nan),
        -1,
        1,
    )
