"""Group near-duplicate documents into classes using ProbMinHash LSH banding and exact verification.

Texts that match in all registers of a band share a bucket. Two texts in a bucket get an edge if their exact similarity
meets the threshold, and a class is a connected component. Buckets are neither capped nor expanded into all pairs:

1. Exact duplicates are collapsed to one representative.
2. Every text is verified against the first text of each of its buckets, which resolves nearly all buckets.
3. If a bucket still holds several classes, only cross-class pairs can change the result. These are searched in tiles
   of bounded size, after pruning texts that have too many unique register values to match any other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from quotelake.llm.batches import (
    ROW_BYTES,
    Batches,
    lists_to_matrix,
    chunk_by_size,
    matrix_to_lists,
    split_batches,
)
from quotelake.llm.corpus import TEXT_AS_BINARY_EXPR, deduplicate_by_id
from quotelake.llm.probminhash import (
    Bag,
    SimilarityBounds,
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from quotelake.operators.components import connected_components
from quotelake.operators.skew import join_lookup, join_salted
from quotelake.session import Store, materialize, workspace

EDGE_SCHEMA = "a long, b long"
SLICE_BYTES = 2**19

# Buckets are split into blocks of about BLOCK_BYTES of text, two per tile. A text counts as at least MIN_TEXT_BYTES.
BLOCK_BYTES = 2**22
MIN_TEXT_BYTES = 2**12

# A bucket's first text is replicated for every member. Above this count, the join is salted to spread them over tasks.
MEMBERS_PER_SLICE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 1 in 20,000 chance of sharing no band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5

    @property
    def registers(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> int:
        """The minimum matching registers for a near duplicate: five standard deviations below the expected count."""
        expected = self.registers * self.threshold
        return math.floor(expected - 5 * math.sqrt(expected * (1 - self.threshold)))

    def reached_by(self, similarity: np.ndarray | float) -> np.ndarray | bool:
        """Return whether a similarity meets the threshold, allowing for floating-point error at the boundary."""
        return similarity >= self.threshold - 1e-12

    def holds(self, left: Bag, right: Bag) -> bool:
        """Return whether two texts are near duplicates."""
        return self.reached_by(probability_jaccard(left, right))


def _add_signatures(
    likeness: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SLICE_BYTES):
        signatures = compute_signatures(
            build_weighted_shingles(batch["text"], likeness.shingle_words),
            likeness.registers,
        )
        yield batch.drop_columns("text").append_column(
            "signature", matrix_to_lists(signatures)
        )


def _build_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    with_digests = texts.selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest", "length(text) AS size"
    )
    return with_digests.mapInArrow(
        partial(_add_signatures, likeness),
        "doc_id long, digest binary, size int, signature array<int>",
    )


def _add_first_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a non-unique ``key``, adding the group's minimum ``doc_id`` as ``first``."""
    groups = df.groupBy(key).agg(
        expr("min(doc_id) AS first"), expr("count(*) AS count")
    )
    return join_lookup(df, groups.filter("count > 1").drop("count"), [key])


def _assign_lsh_buckets(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    width = likeness.band_registers
    keys = (
        f"xxhash64({band}, slice(signature, {band * width + 1}, {width}))"
        for band in range(likeness.bands)
    )
    return sketches.selectExpr(
        "doc_id", f"posexplode(array({', '.join(keys)})) AS (band, bucket)"
    )


def _verify_pairs(
    likeness: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[side]).to_numpy() for side in ("text_a", "text_b")
        )
        for pairs in (
            batch[rows] for rows in chunk_by_size(sizes + ROW_BYTES, SLICE_BYTES)
        ):
            left, right = (
                build_weighted_shingles(pairs[side], likeness.shingle_words)
                for side in ("text_a", "text_b")
            )
            is_match = [
                likeness.holds(left.of(row), right.of(row)) for row in range(len(pairs))
            ]
            yield pairs.select(["a", "b"]).filter(is_match)


def _find_edges_to_first_docs(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    member_texts, first_texts = (
        candidates.selectExpr(f"doc_id AS {side}", f"text AS text_{side}")
        for side in "ab"
    )
    pairs = join_salted(pairs, first_texts, ["b"], "a", MEMBERS_PER_SLICE).join(
        member_texts, "a"
    )
    return pairs.mapInArrow(partial(_verify_pairs, likeness), EDGE_SCHEMA)


def _filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(root) < max(root) AS mixed"))
        .filter("mixed")
    )
    return join_lookup(members, mixed_buckets.select("bucket"), ["bucket"], "left_semi")


def _find_unmatchable_documents(
    sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find documents with too many unique register values to match any other, e.g. those sharing only a passage."""
    registers = sketches.selectExpr(
        "doc_id", "posexplode(signature) AS (register, winner)"
    )
    value_counts = registers.groupBy("register", "winner").agg(
        expr("min(doc_id) AS doc_id"), expr("count(*) AS n")
    )
    unique_counts = value_counts.filter("n = 1").groupBy("doc_id").count()
    return unique_counts.filter(
        f"count > {likeness.registers - likeness.least_agreement}"
    ).select("doc_id")


def _assign_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member a ``block`` of its bucket, and emit one row per tile (pair of blocks) that includes it.

    The bucket's largest class gets its own blocks, which are paired with the remaining blocks but not with each other.
    """
    class_sizes = members.groupBy("bucket", "root").agg(
        expr(f"sum(greatest(size, {MIN_TEXT_BYTES})) AS bytes")
    )
    layouts = class_sizes.groupBy("bucket").agg(
        expr("max(struct(bytes, root)).root AS largest"),
        expr(f"ceil(max(bytes) / {block_bytes}) AS inner_blocks"),
        expr(f"ceil((sum(bytes) - max(bytes)) / {block_bytes}) AS outer_blocks"),
    )
    assignments = join_lookup(
        members, layouts.filter("outer_blocks > 0"), ["bucket"]
    ).selectExpr(
        "*",
        """IF(root = largest, outer_blocks + pmod(xxhash64(doc_id), inner_blocks),
              pmod(xxhash64(doc_id), outer_blocks)) AS block""",
        "explode(sequence(0L, outer_blocks + IF(root = largest, 0, inner_blocks) - 1)) AS partner",
    )
    tile_exprs = "least(block, partner) AS low", "greatest(block, partner) AS high"
    return assignments.selectExpr(
        "bucket", *tile_exprs, "block", "band", "doc_id", "root"
    )


def _search_tile(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return edges between a tile's classes that give the same connectivity as an all-pairs comparison."""
    low, high, band = (tile[name][0].as_py() for name in ("low", "high", "band"))
    blocks = tile["block"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    signatures = lists_to_matrix(tile["signature"], likeness.registers).reshape(
        len(tile), likeness.bands, -1
    )
    get_bounds = cache(
        lambda: SimilarityBounds(
            build_weighted_shingles(tile["text"], likeness.shingle_words)
        )
    )
    edges, pending = [], blocks == high
    for row in np.flatnonzero(blocks == low):
        pending[row] = False
        others = np.flatnonzero(pending & (roots != roots[row]))
        register_matches = signatures[others] == signatures[row]
        has_enough_matches = register_matches.sum((1, 2)) >= likeness.least_agreement
        # A pair collides in every band it shares, so verify it only in the first.
        candidates = others[has_enough_matches][
            register_matches[has_enough_matches].all(2).argmax(1) == band
        ]
        for other in (
            candidates[likeness.reached_by(get_bounds().bounds(row, candidates))]
            if len(candidates)
            else ()
        ):
            if roots[other] != roots[row] and likeness.holds(
                *map(get_bounds().shingles.of, (row, other))
            ):
                edges.append((roots[row], roots[other]))
                roots[roots == roots[other]] = roots[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_cross_class_edges(
    members: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
    block_bytes: int,
    store: Store,
) -> DataFrame:
    unresolved = store(_filter_multi_class_buckets(members))
    sketches = candidates.join(
        unresolved.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    matchable = store(
        unresolved.join(
            _find_unmatchable_documents(sketches, likeness), "doc_id", "left_anti"
        )
    )
    tiles = _assign_tiles(matchable, block_bytes).join(
        candidates.drop("size"), "doc_id"
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _search_tile(likeness, tile), EDGE_SCHEMA
    )


def _update_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Remap each row's ``root`` through ``roots``, leaving it unchanged if there is no match."""
    joined = df.join(
        roots.selectExpr("node AS root", "root AS further"), "root", "left"
    )
    return joined.withColumn("root", coalesce("further", "root")).drop("further")


def _find_duplicates(
    documents: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the first of each class."""
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", TEXT_AS_BINARY_EXPR)
    with workspace(documents.sparkSession, "near-duplicates") as store:
        sketches = store(_build_sketches(texts, likeness))
        exact_duplicates = _add_first_doc_id(
            sketches.select("doc_id", "digest"), "digest"
        ).filter("doc_id <> first")
        exact_duplicates = store(exact_duplicates.selectExpr("doc_id", "first AS root"))
        members = store(
            _add_first_doc_id(
                _assign_lsh_buckets(
                    sketches.join(exact_duplicates, "doc_id", "left_anti"), likeness
                ),
                "bucket",
            )
        )
        candidate_sketches = sketches.drop("digest").join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        candidates = store(texts.join(store(candidate_sketches), "doc_id"))

        pairs = store(
            members.filter("doc_id <> first")
            .selectExpr("doc_id AS a", "first AS b")
            .distinct()
        )
        roots = connected_components(
            store(_find_edges_to_first_docs(pairs, candidates, likeness))
        )
        classes = store(
            _update_roots(
                candidates.selectExpr("doc_id", "size", "doc_id AS root"), roots
            )
        )
        members = members.drop("first").join(classes, "doc_id")
        merged_roots = connected_components(
            store(
                _find_cross_class_edges(
                    members, candidates, likeness, block_bytes, store
                )
            )
        )

        assignments = _update_roots(
            classes.drop("size").unionByName(_update_roots(exact_duplicates, roots)),
            merged_roots,
        )
        return materialize(
            assignments.filter("doc_id <> root").selectExpr(
                "doc_id", "root AS class_id"
            ),
            "duplicates",
        )


def assign_near_duplicate_classes(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` (the minimum id in its class) and whether it is ``kept``.

    Shingles are n-grams of whitespace-delimited, ASCII-lowercased words, weighted by their frequency in the whole
    text. A text shorter than one shingle matches texts with the same words, so null, empty and blank texts form one
    class. Rows with a null id are dropped, and duplicate ids keep the greatest text. Empty input gives no rows.
    ``block_bytes`` bounds per-task memory and does not affect the result.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    classes = documents.select("doc_id").join(
        _find_duplicates(documents, likeness, block_bytes), "doc_id", "left"
    )
    return classes.selectExpr(
        "doc_id", "nvl(class_id, doc_id) AS class_id", "class_id IS NULL AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``assign_near_duplicate_classes`` keeps, one per class, with all their columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    return documents.join(
        _find_duplicates(documents, likeness, BLOCK_BYTES).select("doc_id"),
        "doc_id",
        "left_anti",
    )
