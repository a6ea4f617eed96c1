"""Test pivot search against a brute-force reference implementation."""

import math

import duckdb
import numpy as np
import pytest

from quotelake.llm import queries, sql
from quotelake.llm.pivot_search import (
    build_pivot_index,
    quantize,
    search_tiles,
    find_top_inner_products,
)
from tests.llm.support import make_embeddings_df
from tests.support import assert_same_rows, values


def brute_force_top_k(rows, is_query, k):
    valid_rows = (
        (n, v)
        for n, v in rows
        if None not in (n, v) and None not in v and all(map(math.isfinite, v))
    )
    vectors = {
        n: [math.floor(64 * float(np.float32(x))) for x in vector]
        for n, vector in valid_rows
    }
    results = []
    for query_id in filter(is_query, vectors):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search(spark, rows, condition, k, **tile_options):
    index = build_pivot_index(quantize(make_embeddings_df(spark, rows), 64), pivots=6)
    return values(
        find_top_inner_products(index, index.table.filter(condition), k, **tile_options)
    )


def test_tiled_search_is_exact_with_ties_and_edge_case_rows(spark):
    rng = np.random.default_rng(3)
    rows = list(enumerate((rng.integers(-2, 3, (300, 4)) / 3).tolist(), -20))
    rows += [(n, [1.0, 1.0, 1.0, 1.0]) for n in range(300, 420)]
    rows += [
        (500, None),
        (510, [1.0, None]),
        (520, [math.nan] * 4),
        (530, [math.inf, 0.0]),
        (None, [9.0] * 4),
        rows[0],
    ]
    rows += [
        (540, [0.0] * 4),
        (550, []),
        (560, [2.0]),
        (570, [3e3, -1e3, 1.5, 0.1]),
        (580, [4e7, 1 / 64, -1e7, 7.0]),
    ]
    actual = search(spark, rows, "vec_id % 10 = 0", 7, block_rows=16, shard_rows=150)
    assert actual == brute_force_top_k(rows, lambda n: n % 10 == 0, 7)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    rows = [(n, [0.5 * n, -1.0]) for n in range(count)]
    assert search(spark, rows, "true", 20) == brute_force_top_k(
        rows, lambda n: True, 20
    )


def test_bounds_prune_most_candidates_on_clustered_data(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(30, 32))[rng.integers(0, 30, 3000)] + rng.normal(
        0, 0.1, (3000, 32)
    )
    rows = list(enumerate(points.tolist()))
    index = build_pivot_index(quantize(make_embeddings_df(spark, rows), 64))
    query_df = index.table.filter("vec_id % 300 = 0")
    assert max(values(search_tiles(index, query_df, 5, 100, 3000), "scored")) < (600,)
    assert values(find_top_inner_products(index, query_df, 5)) == brute_force_top_k(
        rows, lambda n: n % 300 == 0, 5
    )


def test_top_neighbours_matches_reference_sql(spark, large_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{large_dir}/embeddings.parquet").create_view("embeddings")
        assert_same_rows(
            queries.top_neighbours(spark, large_dir),
            conn.sql(sql.TOP_NEIGHBOURS).to_arrow_table(),
        )
