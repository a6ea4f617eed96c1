"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from quotelake.llm import queries
from quotelake.llm.corpus import read_embeddings
from quotelake.llm.embedding_duplicates import find_embedding_components
from quotelake.llm.quantizer import fit_quantizer
from tests.llm.support import make_embeddings_df, find_component_roots
from tests.support import values


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = units(
        orthogonal - vectors * (orthogonal * vectors).sum(1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    normalized = units(vectors.astype(np.float32).astype(float))
    adjacency = normalized @ normalized.T >= 0.9
    np.fill_diagonal(adjacency, False)
    roots = find_component_roots(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_estimated_distances_are_within_quantization_error():
    vectors = units(np.random.default_rng(12).normal(size=(2000, 20))).astype(
        np.float32
    )
    quantizer = fit_quantizer(vectors, 4, 0.9, 0.99)
    list_ids, codes, errors = quantizer.encode(vectors)
    in_first_list = list_ids[:, 0] == 0
    estimated_distances = np.sqrt(
        np.abs(quantizer.squared_distances(0, codes[in_first_list], vectors[:50]))
    )
    exact_distances = np.linalg.norm(
        vectors[in_first_list, None] - vectors[:50], axis=2
    )
    assert (
        np.abs(estimated_distances - exact_distances)
        <= errors[in_first_list, None] + 2e-3
    ).all() and errors.mean() < 0.6


def test_clusters_chains_and_duplicates_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(13)
    base_vectors = units(rng.normal(size=(400, 64)))
    chain = [base_vectors[1:2]]
    for _ in range(15):
        chain.append(rotate_vectors(rng, chain[-1], 0.94))
    cluster = rotate_vectors(rng, base_vectors[[0] * 300], 0.995)
    duplicates = base_vectors[[2] * 50]
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            *chain,
            duplicates,
            3 * duplicates[:5],
            rotate_vectors(rng, base_vectors[100:200], 0.899),
        ]
    )
    vectors = rng.permutation(vectors)
    components_df = find_embedding_components(
        make_embeddings_df(spark, enumerate(vectors.tolist())), tile_rows=64
    )
    assert values(components_df) == brute_force_duplicates(vectors)


def test_recall_is_high_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(14)
    base_vectors = units(rng.normal(size=(2000, 64)))
    vectors = np.vstack([base_vectors, rotate_vectors(rng, base_vectors, 0.901)])
    actual = values(
        find_embedding_components(
            make_embeddings_df(spark, enumerate(vectors.tolist()))
        )
    )
    expected = brute_force_duplicates(vectors)
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected)


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    edge_case_rows = [
        (20, [3e38, 0.0]),
        (21, [1e-40]),
        (21, [1e-40]),
        (21, None),
        (22, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    actual = values(
        find_embedding_components(
            make_embeddings_df(spark, [*enumerate(invalid_vectors), *edge_case_rows])
        )
    )
    assert actual == [(vec_id, 0, vec_id, True) for vec_id in range(12)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert values(find_embedding_components(make_embeddings_df(spark, rows))) == [
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    ]


def test_query_matches_brute_force(spark, large_dir):
    vectors = [vector for _, vector in values(read_embeddings(spark, large_dir))]
    assert values(
        queries.near_duplicate_embeddings(spark, large_dir)
    ) == brute_force_duplicates(np.array(vectors))
