"""Near-duplicate detection for embeddings, using product quantization (PQ) and an exact cosine similarity check.

Each vector is indexed in one inverted list (as a member) and probes several (as a query, or visitor). Lists and their
queries are split into tiles of bounded size. Within a tile, PQ codes prune candidates while accounting for each
vector's quantization error, so only probe selection can miss an edge. A tile returns edge counts and a spanning forest
instead of all matching pairs, and identical vectors are searched only once.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr

from quotelake.llm.batches import (
    Batches,
    lists_to_matrix,
    to_binary_array,
    flatten_bytes,
    matrix_to_lists,
)
from quotelake.llm.corpus import bounded_sample, deduplicate_by_id
from quotelake.llm.quantizer import POINTS_PER_CENTROID, Quantizer, fit_quantizer
from quotelake.operators.components import connected_components
from quotelake.session import Store, materialize, shuffle_partitions, workspace

# Upper bound on the float32 rounding error in a distance between unit vectors.
DISTANCE_TOLERANCE = 2e-3
QUERY_BATCH_SIZE = 256
MAX_BATCH_ELEMENTS = 2**18

VALID_EMBEDDING_CONDITION = "forall(embedding, x -> nvl(abs(x) < double('inf'), false)) AND exists(embedding, x -> x <> 0)"


def _to_scaled_doubles(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two to avoid overflow and underflow when squaring."""
    vectors = lists_to_matrix(embeddings, dim).astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _encode_batches(quantizer: Quantizer, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        list_ids, codes, errors = quantizer.encode(
            _normalize_vectors(_to_scaled_doubles(batch["vector"], quantizer.width))
        )
        new_columns = (
            matrix_to_lists(list_ids),
            to_binary_array(codes.ravel(), np.full(len(codes), codes.shape[1])),
            errors,
        )
        yield pa.record_batch(
            [*batch.columns, *new_columns],
            [*batch.schema.names, "lists", "codes", "error"],
        )


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components connected by the ``src``-``dst`` edges in place, keeping the smallest root."""
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]


def _find_tile_edges(
    quantizer: Quantizer, threshold: float, visitors: pa.Table, members: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching (member, query) row indices. Each edge is emitted by only one tile."""
    query_vecs = _to_scaled_doubles(visitors["query"], quantizer.width)
    member_vecs = _to_scaled_doubles(members["vector"], quantizer.width)
    query_norms = np.linalg.norm(query_vecs, axis=1)
    member_norms = np.linalg.norm(member_vecs, axis=1)
    query_ids, primary_lists, member_ids = (
        c.to_numpy() for c in (visitors["id"], visitors["home"], members["vec_id"])
    )
    codes = flatten_bytes(members["codes"])[0].reshape(len(members), -1)
    max_sq_dist = np.square(
        math.sqrt(2 - 2 * threshold) + DISTANCE_TOLERANCE + members["error"].to_numpy()
    )[:, None]
    is_probed = np.zeros((len(members), len(quantizer.centroids)), bool)
    np.put_along_axis(
        is_probed, lists_to_matrix(members["lists"], quantizer.probes), True, axis=1
    )

    for batch_start in range(0, len(visitors), QUERY_BATCH_SIZE):
        queries = _normalize_vectors(
            query_vecs[batch_start : batch_start + QUERY_BATCH_SIZE]
        )
        is_candidate = (
            quantizer.squared_distances(members["list"][0].as_py(), codes, queries)
            <= max_sq_dist
        )
        candidates = np.flatnonzero(is_candidate)
        for chunk in np.array_split(
            candidates, len(candidates) * quantizer.width // MAX_BATCH_ELEMENTS + 1
        ):
            member_idx = chunk // len(queries)
            query_idx = batch_start + chunk % len(queries)
            # Vectors that probe each other's lists are paired twice; keep the pair whose query has the smaller id.
            is_canonical = (query_ids[query_idx] < member_ids[member_idx]) | ~is_probed[
                member_idx, primary_lists[query_idx]
            ]
            member_idx = member_idx[is_canonical]
            query_idx = query_idx[is_canonical]
            dot_products = np.einsum(
                "ij,ij->i", member_vecs[member_idx], query_vecs[query_idx]
            )
            is_match = (
                dot_products / (member_norms[member_idx] * query_norms[query_idx])
                >= threshold
            )
            yield member_idx[is_match], query_idx[is_match]


def _search_tile(
    quantizer: Quantizer, threshold: float, visitors: pa.Table, members: pa.Table
) -> pa.Table:
    """Return each matched vector with its tile-local component's minimum id and its degree, counting duplicates."""
    ids, nodes = np.unique(
        np.concatenate([members["vec_id"], visitors["id"]]).astype(np.int64),
        return_inverse=True,
    )
    weights = np.zeros(len(ids), np.int64)
    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    weights[nodes] = np.concatenate([members["copies"], visitors["weight"]])
    for member_idx, query_idx in (
        _find_tile_edges(quantizer, threshold, visitors, members)
        if len(members)
        else ()
    ):
        src = nodes[member_idx]
        dst = nodes[len(members) + query_idx]
        np.add.at(degrees, src, weights[dst])
        np.add.at(degrees, dst, weights[src])
        _union_components(roots, src, dst)
    return pa.table(
        {
            "a": ids[degrees > 0],
            "b": ids[roots[degrees > 0]],
            "links": degrees[degrees > 0],
        }
    )


def _search_index(
    index_df: DataFrame, quantizer: Quantizer, threshold: float, tile_rows: int
) -> DataFrame:
    probes_by_list = index_df.selectExpr("posexplode(lists) AS (probe, list)").groupBy(
        "list"
    )
    # Safe to broadcast: there is one row per inverted list, and the sample size bounds the number of lists.
    layout_df = broadcast(
        probes_by_list.agg(
            expr(f"int(ceil(count_if(probe = 0) / {tile_rows})) AS shards"),
            expr(f"int(ceil(count(*) / {2 * tile_rows})) AS blocks"),
        ).filter("shards > 0")
    )
    queries_df = index_df.selectExpr(
        "vec_id AS id",
        "vector AS query",
        "copies AS weight",
        "lists[0] AS home",
        "lists",
    )
    queries_df = queries_df.withColumn("list", explode("lists")).join(layout_df, "list")
    queries_df = queries_df.selectExpr(
        "list",
        "explode(sequence(0, shards - 1)) AS shard",
        "pmod(hash(id), blocks) AS block",
        *("id", "query", "weight", "home"),
    )
    members_df = index_df.selectExpr("*", "lists[0] AS list").join(layout_df, "list")
    members_df = members_df.selectExpr(
        "list",
        "pmod(hash(vec_id), shards) AS shard",
        "explode(sequence(0, blocks - 1)) AS block",
        *index_df.columns,
    )
    tile_keys = ["list", "shard", "block"]
    num_partitions = shuffle_partitions(index_df.sparkSession)
    left, right = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (queries_df, members_df)
    )
    return left.cogroup(right).applyInArrow(
        partial(_search_tile, quantizer, threshold), "a long, b long, links long"
    )


def _find_similarity_edges(
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    tile_rows: int,
    store: Store,
) -> DataFrame:
    """Index and search the distinct vectors, returning every tile's spanning forest edges and edge counts."""
    num_vectors, dim = distinct_df.selectExpr("count(*)", "max(size(vector))").first()
    if not num_vectors:
        return distinct_df.selectExpr("vec_id AS a", "vec_id AS b", "copies AS links")
    sample = _normalize_vectors(
        _to_scaled_doubles(
            bounded_sample(distinct_df, num_vectors, sample_size, "vec_id").toArrow()[
                "vector"
            ],
            dim,
        )
    )
    num_lists = max(1, min(math.isqrt(num_vectors), len(sample) // POINTS_PER_CENTROID))
    quantizer = fit_quantizer(sample, num_lists, threshold, recall)
    schema = (
        f"{distinct_df.schema.toDDL()}, lists array<int>, codes binary, error float"
    )
    index_df = store(
        distinct_df.mapInArrow(partial(_encode_batches, quantizer), schema)
    )
    return store(_search_index(index_df, quantizer, threshold, tile_rows))


def find_embedding_components(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 2**15,
    tile_rows: int = 4096,
) -> DataFrame:
    """Find connected components of vectors whose float64 cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (edges to other vectors), ``component_id`` (the minimum id in
    its component) and ``kept`` (whether it is the component's representative). The index is trained on up to
    ``sample_size`` vectors and contains all vectors. It probes enough lists to reach the target ``recall`` for pairs
    at the threshold, with higher recall for more similar pairs.

    Vectors that are null, empty or all zero, or that contain a null or non-finite element, have no edges. Shorter
    vectors are zero-padded. Rows with a null id are dropped, and duplicate ids resolve to the greatest valid vector.
    Other columns are ignored, and empty input returns no rows. ``tile_rows`` bounds task memory and does not affect
    the result.
    """
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"IF({VALID_EMBEDDING_CONDITION}, embedding, NULL) AS vector",
    )
    with workspace(embeddings_df.sparkSession, "embeddings") as store:
        vectors_df = store(deduplicate_by_id(vectors_df, "vec_id", "vector"))
        valid_df = vectors_df.filter("vector IS NOT NULL")
        distinct_df = store(
            valid_df.groupBy("vector").agg(
                expr("min(vec_id) AS vec_id"), expr("count(*) AS copies")
            )
        )
        edges_df = _find_similarity_edges(
            distinct_df, threshold, recall, sample_size, tile_rows, store
        )

        duplicates_df = distinct_df.filter("copies > 1").withColumnRenamed(
            "vec_id", "first"
        )
        nodes_df = vectors_df.select("vec_id").join(
            valid_df.join(duplicates_df, "vector").drop("vector"), "vec_id", "left"
        )
        nodes_df = nodes_df.selectExpr(
            "vec_id", "nvl(first, vec_id) AS node", "nvl(copies, 1) AS copies"
        )
        node_stats_df = edges_df.groupBy(col("a").alias("node")).agg(
            expr("sum(links) AS links")
        )
        node_stats_df = store(
            node_stats_df.join(connected_components(edges_df), "node", "left")
        )
        result_df = nodes_df.join(node_stats_df, "node", "left").selectExpr(
            "vec_id",
            "nvl(links, 0) + copies - 1 AS n_links",
            "nvl(root, node) AS component_id",
        )
        return materialize(result_df, "components").selectExpr(
            "*", "vec_id = component_id AS kept"
        )
