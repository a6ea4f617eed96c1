"""Exact top-k search by integer inner product, pruning candidates with a table of pivot distances.

The method is from Micó, Oncina and Vidal, "A new version of the nearest-neighbour approximating and eliminating
search algorithm" (1994). By the triangle inequality, the distance between two vectors is at least the difference of
their distances to any pivot. Since 2<q, x> = |q|² + |x|² - |q - x|², the largest such difference gives
an upper bound on their score. Candidates are scored by descending bound until it drops below the k-th best score.

Query blocks are cogrouped with index shards in tiles of bounded size, so neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.llm.batches import Batches, lists_to_matrix, matrix_to_lists
from quotelake.llm.corpus import bounded_sample, deduplicate_by_id
from quotelake.operators.columns import add_column_without_inlining
from quotelake.session import materialize, shuffle_partitions, workspace

# Distances are stored as float32. Relax the bounds by more than the worst-case rounding error.
DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """The ``pivots`` and an index ``table`` of ``size`` rows with ``vec_id``, ``vector`` and pivot ``distances``."""

    pivots: np.ndarray
    table: DataFrame
    size: int


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x), returning ``vec_id`` and the integer ``vector``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough for a score to
    overflow 64 bits. The remaining rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    df = add_column_without_inlining(
        df, "scaled", f"transform(embedding, x -> {scale} * double(x))"
    )
    valid_df = df.filter(
        "aggregate(scaled, 0D, (total, x) -> total + pow(abs(x) + 1, 2)) < 9.2e18"
    )
    return deduplicate_by_id(
        valid_df.selectExpr("vec_id", "transform(scaled, x -> floor(x)) AS vector"),
        "vec_id",
        "vector",
    )


def _select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots by farthest-first traversal of the sample, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.max(initial=0) > 0:
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _add_distances(pivots: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = lists_to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        distances = np.column_stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
        )
        yield batch.append_column(
            "distances", matrix_to_lists(distances.astype(np.float32))
        )


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    schema = "vec_id long, vector array<long>, distances array<float>"
    return vectors.select("vec_id", "vector").mapInArrow(
        partial(_add_distances, pivots), schema
    )


def build_pivot_index(
    vectors: DataFrame, pivots: int = 32, sample_size: int = 4096
) -> PivotIndex:
    """Index the output of ``quantize``. Pivots are selected from a sample and affect performance, never results."""
    with workspace(vectors.sparkSession, "vectors") as store:
        vectors = store(vectors)
        row_count, dim = vectors.selectExpr(
            "count(*)", "nvl(max(size(vector)), 0)"
        ).first()
        sample = bounded_sample(vectors, row_count, sample_size, "vec_id").toArrow()
        pivot_vectors = _select_farthest_pivots(
            lists_to_matrix(sample["vector"], dim).astype(float), pivots
        )
        return PivotIndex(
            pivot_vectors,
            materialize(_with_distances(vectors, pivot_vectors), "pivot-table"),
            row_count,
        )


def _find_top_k_by_bound(
    query: np.ndarray,
    order: np.ndarray,
    bounds: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top-k ids and scores, and the number of candidates scored. The batch size doubles each iteration."""
    best_ids = ids[:0]
    best_scores = np.zeros(0, np.int64)
    n_scored = 0
    # A bound equal to the k-th score does not end the search, since a tie may have a smaller id.
    while n_scored < len(order) and (
        len(best_ids) < k or bounds[order[n_scored]] >= best_scores[-1]
    ):
        batch = order[n_scored : 2 * n_scored + 4 * k]
        scores = (vectors.take(batch, axis=0) @ query).astype(np.int64)
        eligible = (
            np.flatnonzero(scores >= best_scores[-1]) if n_scored else slice(None)
        )
        best_ids = np.append(best_ids, ids[batch[eligible]])
        best_scores = np.append(best_scores, scores[eligible])
        top_k = np.lexsort((best_ids, -best_scores))[:k]
        best_ids = best_ids[top_k]
        best_scores = best_scores[top_k]
        n_scored = n_scored + len(batch)
    return best_ids, best_scores, n_scored


def _search_tile(
    pivots: np.ndarray, k: int, block: pa.Table, shard: pa.Table
) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    queries, vectors = (
        lists_to_matrix(side["vector"], pivots.shape[1]) for side in (block, shard)
    )
    query_sq_norms, sq_norms = (
        np.square(side, dtype=float).sum(1) for side in (queries, vectors)
    )
    # Floating point is faster, and is exact as long as every sum fits in the mantissa.
    max_sq_norm = max(query_sq_norms.max(initial=0), sq_norms.max(initial=0))
    exact_dtype = (
        np.float32
        if max_sq_norm < 2**24
        else np.float64 if max_sq_norm < 2**52 else np.int64
    )
    queries, vectors = queries.astype(exact_dtype), vectors.astype(exact_dtype)
    block_distances = lists_to_matrix(block["distances"], len(pivots))
    shard_distances = lists_to_matrix(shard["distances"], len(pivots)).T.copy()
    tolerance = DISTANCE_TOLERANCE * max(
        shard_distances.max(initial=0), block_distances.max(initial=0)
    )

    results = [np.zeros((4, 0), np.int64)]
    differences = np.empty_like(shard_distances)
    for query_id, query, query_sq_norm, query_distances in zip(
        block["vec_id"].to_numpy(), queries, query_sq_norms, block_distances
    ):
        np.abs(
            np.subtract(shard_distances, query_distances[:, None], out=differences),
            out=differences,
        )
        min_distances = np.maximum(differences.max(0).astype(float) - tolerance, 0)
        bounds = ((query_sq_norm + sq_norms) * (1 + 1e-12) - min_distances**2) / 2
        order = np.argsort(-bounds)
        top_k = _find_top_k_by_bound(
            query, order[ids[order] != query_id], bounds, vectors, ids, k
        )
        results.append(np.array(np.broadcast_arrays(query_id, *top_k)))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score", "scored"]
    )


def search_tiles(
    index: PivotIndex, queries: DataFrame, k: int, block_rows: int, shard_rows: int
) -> DataFrame:
    """Return each query's top-k matches per index shard, with the number of candidates ``scored`` in that shard."""
    n_blocks = math.ceil(max(queries.count(), 1) / block_rows)
    n_shards = math.ceil(max(index.size, 1) / shard_rows)
    # Tile ids are block-major. Replicate each query to all tiles of its block, and each vector to all of its shard.
    query_tile_expr = f"explode(transform(sequence(0, {n_shards - 1}), n -> pmod(hash(vec_id), {n_blocks}) * {n_shards} + n))"
    vector_tile_expr = f"explode(sequence(pmod(hash(vec_id), {n_shards}), {n_blocks * n_shards - 1}, {n_shards}))"
    tiled_queries = _with_distances(queries, index.pivots).selectExpr(
        "*", f"{query_tile_expr} AS tile"
    )
    tiled_vectors = index.table.selectExpr("*", f"{vector_tile_expr} AS tile")
    # Tiles are cheap to shuffle but slow to search, so assign them round-robin to partitions Spark must not coalesce.
    n_partitions = min(n_blocks * n_shards, shuffle_partitions(queries.sparkSession))
    left, right = (
        side.repartitionById(n_partitions, "tile").groupBy("tile")
        for side in (tiled_queries, tiled_vectors)
    )
    schema = "query_id long, vec_id long, score long, scored long"
    return left.cogroup(right).applyInArrow(
        partial(_search_tile, index.pivots, k), schema
    )


def find_top_inner_products(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    block_rows: int = 1024,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` must come from ``quantize`` and have no more dimensions than the longest indexed vector; shorter vectors
    are zero-padded. A query never matches the row with its own id, and ties go to the smaller id. If either input is
    empty, so is the result.
    """
    candidates = search_tiles(index, queries, k, block_rows, shard_rows)
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )
