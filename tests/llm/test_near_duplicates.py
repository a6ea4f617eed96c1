"""Test ProbMinHash signatures and near-duplicate classes against exact probability Jaccard similarity."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import queries
from quotelake.llm.near_duplicates import (
    drop_near_duplicates,
    assign_near_duplicate_classes,
)
from quotelake.llm.probminhash import (
    SimilarityBounds,
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from tests.llm.support import (
    documents,
    find_component_roots,
    read_document_texts,
    words,
)
from tests.support import values


def count_shingles(text, shingle_size=5):
    tokens = (text or "").encode().lower().split()
    return Counter(
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, 1))
    )


def compute_similarity(a, b):
    weight_pair_counts = Counter((a[shingle], b[shingle]) for shingle in a | b)
    return sum(
        count
        / sum(
            n * max(x / weight_a, y / weight_b)
            for (x, y), n in weight_pair_counts.items()
        )
        for (weight_a, weight_b), count in weight_pair_counts.items()
        if weight_a and weight_b
    )


def brute_force_duplicates(texts):
    shingles_by_doc = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    roots = find_component_roots(
        texts,
        (
            (a, b)
            for a, b in candidate_pairs
            if compute_similarity(shingles_by_doc[a], shingles_by_doc[b]) >= 0.8 - 1e-12
        ),
    )
    return sorted((doc_id, root, doc_id == root) for doc_id, root in roots.items())


def apply_random_edits(rng, tokens, n_edits):
    edited_tokens = list(tokens)
    for index in rng.sample(range(len(edited_tokens)), n_edits):
        edited_tokens[index] = words(rng, 1)[0]
    return edited_tokens


@settings(deadline=None)
@given(st.lists(st.text("abAé \n", max_size=40), min_size=2, max_size=2))
def test_probability_jaccard_matches_reference_and_respects_upper_bound(texts):
    shingles = build_weighted_shingles(pa.array(texts), 2)
    similarity = probability_jaccard(shingles.of(0), shingles.of(1))
    assert similarity == pytest.approx(
        compute_similarity(*(count_shingles(text, 2) for text in texts))
    )
    assert similarity <= SimilarityBounds(shingles).bounds(0, np.array([1]))[0] + 1e-13


@pytest.mark.parametrize(
    "texts",
    [
        ["a a a a a a b c", "a b b b c d"],
        ["a b c d", "c d e"],
        ["a a b", "a a a a b b"],
    ],
)
def test_signature_collision_rate_approximates_similarity(texts):
    signature_a, signature_b = compute_signatures(
        build_weighted_shingles(pa.array(texts), 1), 4000
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        compute_similarity(*(count_shingles(text, 1) for text in texts)), abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "one", " ".join(words(random.Random(5), 5000)), "a b c d e f g"]
    batch_signatures = compute_signatures(
        build_weighted_shingles(pa.array(texts), 5), 125
    )
    assert batch_signatures.tolist() == [
        compute_signatures(build_weighted_shingles(pa.array([text]), 5), 125)[
            0
        ].tolist()
        for text in texts
    ]


def test_classes_match_brute_force_with_large_heterogeneous_buckets(spark):
    rng = random.Random(6)
    template = words(rng, 100)
    shared_prefix = words(rng, 60)
    long_text = words(rng, 30_000)
    chain = [words(rng, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    token_lists = [
        apply_random_edits(rng, template, rng.randint(1, 3)) for _ in range(120)
    ] + chain
    token_lists += [shared_prefix + words(rng, rng.randint(5, 50)) for _ in range(80)]
    token_lists += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[:15_000] + words(rng, 15_000),
        *[chain[3]] * 100,
    ]
    edge_case_texts = [
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo",
        "one",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    texts = [*map(" ".join, token_lists), *edge_case_texts]
    texts = dict(zip(rng.sample(range(-100, 900), len(texts)), texts))
    docs_df = documents(
        spark, [*texts.items(), next(iter(texts.items())), (None, "one")]
    )
    assert values(
        assign_near_duplicate_classes(docs_df, block_bytes=2**15)
    ) == brute_force_duplicates(texts)


def test_deduplication_keeps_one_complete_row_per_class(spark):
    docs_df = documents(
        spark, [(2, "a b", "x"), (1, "a b", "y"), (1, "a b", "y"), (3, "c", None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text", "source") == [
        (1, "a b", "y"),
        (3, "c", None),
    ]


def test_handles_empty_input(spark):
    assert values(assign_near_duplicate_classes(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    assert values(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == brute_force_duplicates(read_document_texts(sample_dir))
