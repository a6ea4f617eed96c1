"""Exact substring deduplication: remove passages that occur in an earlier document, using suffix arrays.

The suffix arrays are built column by column. This takes one pass per symbol of the longest string, so it suits many
short strings rather than whole documents. Texts are therefore split into overlapping fragments, which Spark's external
sort groups into collections so that identical windows are colocated (see ``anchors``). Each task reads its sorted
shuffle files sequentially, builds the suffix array of one bounded collection at a time, and finds each window's first
document from the intervals of suffixes with a long enough common prefix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quotelake.llm.anchors import (
    split_fragments,
    extract_fragments,
    initial_gram_size,
    find_repeated_runs,
)
from quotelake.llm.batches import (
    Batches,
    flatten_bytes,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)
from quotelake.llm.collection_bwt import sort_suffixes
from quotelake.llm.corpus import TEXT_AS_BINARY_EXPR, deduplicate_by_id
from quotelake.llm.spans import let
from quotelake.operators.columns import add_column_without_inlining
from quotelake.operators.skew import add_group_aggregates
from quotelake.session import Store, materialize, shuffle_partitions, workspace

WIDTH = 50

# Target number of fragments per collection, and the maximum per anchor before the anchor is salted.
COLLECTION_FRAGMENTS = 4096


def _find_first_documents(
    fragments: pa.Array, doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window count per fragment and, per window, the smallest doc id in the collection that contains it."""
    encoded = fragments.dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    data, offsets = flatten_bytes(encoded.dictionary)
    lengths = np.diff(offsets)
    fragment_min_ids = np.full(len(lengths), doc_ids.max())
    np.minimum.at(fragment_min_ids, dict_indices, doc_ids)

    suffixes = sort_suffixes(data, offsets)
    interval_starts = np.flatnonzero(suffixes.common < width)
    interval_min_ids = np.minimum.reduceat(
        np.repeat(fragment_min_ids, lengths)[suffixes.positions], interval_starts
    )
    first_doc_ids = np.empty(len(data), np.int64)
    first_doc_ids[suffixes.positions] = np.repeat(
        interval_min_ids, np.diff(interval_starts, append=len(data))
    )
    window_counts = lengths[dict_indices] - width + 1
    return (
        window_counts,
        first_doc_ids[concat_ranges(offsets[dict_indices], window_counts)],
    )


def _find_repeats_in_collection(
    collection: pa.RecordBatch, width: int
) -> pa.RecordBatch:
    """Return the runs of windows that occur in an earlier document, plus unresolved runs with their fragment.

    A window's first occurrence in the collection is unresolved if its anchor is split across collections.
    """
    doc_ids = collection["doc_id"].to_numpy()
    window_counts, first_doc_ids = _find_first_documents(
        collection["fragment"], doc_ids, width
    )
    row_indices = np.repeat(np.arange(len(collection)), window_counts)
    is_repeated = first_doc_ids < doc_ids[row_indices]
    starts, lengths = find_runs(2 * row_indices + is_repeated)
    should_emit = (
        is_repeated[starts]
        | collection["split"].to_numpy(zero_copy_only=False)[row_indices[starts]]
    )
    starts = starts[should_emit]
    lengths = lengths[should_emit]
    source_rows = collection.take(row_indices[starts])
    columns = {
        "doc_id": source_rows["doc_id"],
        "starts": source_rows["starts"],
        "inset": (
            starts - lengths_to_offsets(window_counts)[row_indices[starts]]
        ).astype(np.int32),
        "windows": lengths.astype(np.int32),
        "fragment": pc.if_else(is_repeated[starts], None, source_rows["fragment"]),
    }
    return pa.record_batch(columns)


def _find_repeats_in_batches(
    width: int, size: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        starts, sizes = find_runs(batch["bucket"].to_numpy())
        for buckets in chunk_by_size(sizes, size):
            yield _find_repeats_in_collection(
                batch.slice(starts[buckets.start], sizes[buckets].sum()), width
            )


def _find_fragment_repeats(
    fragments: DataFrame, skewed_anchors: DataFrame, width: int, size: int
) -> DataFrame:
    """Partition fragments into collections by anchor, salting ``skewed_anchors``, and find the repeats in each."""
    bucket_expr = "xxhash64(anchor, pmod(xxhash64(doc_id, starts), parts)) AS bucket"
    bucketed_df = fragments.join(skewed_anchors, "anchor", "left")
    bucketed_df = bucketed_df.selectExpr(
        bucket_expr, "parts IS NOT NULL AS split", "doc_id", "starts", "fragment"
    )
    sorted_df = bucketed_df.repartition(
        shuffle_partitions(fragments.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    schema = "doc_id long, starts array<int>, inset int, windows int, fragment binary"
    return sorted_df.mapInArrow(partial(_find_repeats_in_batches, width, size), schema)


def _find_repeated_spans(
    fragments: DataFrame, width: int, gram_size: int, size: int, store: Store
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each run of windows that occur in an earlier document.

    An anchor with more than ``size`` fragments is salted into several buckets, whose first occurrences are compared
    recursively using anchors of longer substrings. Each level cuts a window's remaining occurrences by a factor of
    ``size`` and separates distinct windows, so even a passage present in every document needs only a few levels.
    """
    anchor_counts = fragments.groupBy("anchor").count().filter(f"count > {size}")
    skewed_anchors = store(
        anchor_counts.selectExpr("anchor", f"ceil(count / {size}) AS parts")
    )
    runs = store(_find_fragment_repeats(fragments, skewed_anchors, width, size))
    occurrences = runs.filter("fragment IS NULL").selectExpr(
        "doc_id", "inset", "windows", "explode(starts) AS place"
    )
    spans = occurrences.selectExpr(
        "doc_id",
        "place + inset AS start",
        f"place + inset + windows + {width - 1} AS end",
    )
    if skewed_anchors.isEmpty():
        return spans
    unresolved_df = runs.filter("fragment IS NOT NULL").selectExpr(
        "doc_id",
        "transform(starts, start -> start + inset) AS starts",
        f"substring(fragment, inset + 1, windows + {width - 1}) AS fragment",
    )
    next_gram_size = width - (width - gram_size) // 3
    return spans.union(
        _find_repeated_spans(
            store(split_fragments(unresolved_df, width, next_gram_size)),
            width,
            next_gram_size,
            size,
            store,
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into maximal ``removed`` runs. Spans never nest, so starts and ends sort alike."""
    grouped_df = spans.groupBy("doc_id").agg(
        expr("sort_array(collect_list(start)) AS starts"),
        expr("sort_array(collect_list(end)) AS ends"),
    )
    starts_expr = "filter(_starts, (start, i) -> nvl(get(_ends, i - 1) < start, true))"
    ends_expr = "filter(_ends, (end, i) -> nvl(end < get(_starts, i + 1), true))"
    merged_expr = f"zip_with({starts_expr}, {ends_expr}, (start, end) -> named_struct('start', start, 'end', end))"
    return grouped_df.selectExpr(
        "doc_id", f"{let(merged_expr, _starts='starts', _ends='ends')} AS removed"
    )


def remove_repeats(
    documents: DataFrame,
    width: int = WIDTH,
    collection_fragments: int = COLLECTION_FRAGMENTS,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` runs as ``start`` and exclusive ``end`` in UTF-8 bytes,
    and the ``kept`` bytes, which may contain truncated characters. Substrings are matched against the original input
    and never cross document boundaries. Repeats within a single document are retained. ``collection_fragments`` bounds
    task memory and does not affect the result.

    Null text is treated as empty, and text shorter than ``width`` is kept whole even if it is a duplicate. Rows with a
    null id are dropped, and the rest are deduplicated by id, keeping the greatest text. Other columns are ignored, and
    empty input gives empty output.
    """
    texts = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", TEXT_AS_BINARY_EXPR),
        "doc_id",
        "text",
    )
    with workspace(documents.sparkSession, "repeats") as store:
        # An exact duplicate of an earlier text is removed entirely and has no first occurrences, so skip indexing it.
        digests = texts.selectExpr(
            "doc_id", "length(text) AS size", "unhex(sha2(text, 256)) AS digest"
        )
        digests = store(digests.filter(f"size >= {width}"))
        duplicates = add_group_aggregates(
            digests, ["digest"], first="min(doc_id)"
        ).filter("doc_id > first")
        duplicates = store(duplicates.selectExpr("doc_id", "0 AS start", "size AS end"))
        originals = texts.join(duplicates, "doc_id", "left_anti")

        runs = store(
            find_repeated_runs(
                originals, width, digests.agg(F.sum("size")).first()[0] or 0
            )
        )
        fragments = store(extract_fragments(texts, runs, width))
        spans = _find_repeated_spans(
            fragments, width, initial_gram_size(width), collection_fragments, store
        )
        removed_spans = materialize(_merge_spans(spans.union(duplicates)), "repeats")

    annotated_df = texts.join(removed_spans, "doc_id", "left").selectExpr(
        "doc_id", "text", "nvl(removed, array()) AS removed"
    )
    kept_segments_expr = """zip_with(
        array_prepend(removed.end, 0), array_append(removed.start, length(bytes)),
        (start, end) -> string(substring(bytes, start + 1, end - start)))"""
    cleaned_df = add_column_without_inlining(
        annotated_df,
        "kept",
        let(f"binary(array_join({kept_segments_expr}, ''))", bytes="text"),
    )
    return cleaned_df.selectExpr(
        "doc_id", "bigint(length(text)) AS n_bytes", "removed", "kept"
    )
