"""Test the column-wise suffix array against a naive sort, and repeat removal against a brute-force window lookup."""

import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quotelake.llm import queries
from quotelake.llm.batches import flatten_bytes
from quotelake.llm.collection_bwt import sort_suffixes
from quotelake.llm.repeats import remove_repeats
from tests.llm.support import documents, read_document_texts, words
from tests.support import values


def brute_force_remove_repeats(texts, width=50):
    """Return the byte length, removed spans and remaining bytes of each document."""
    first_doc_by_window, results = {}, {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + width], doc_id)
                < doc_id
            ):
                repeat_mask[start : start + width] = b"\1" * width
        remaining = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"\1+", repeat_mask)],
            remaining,
        )
    return results


def removed(spark, rows, **options):
    output_rows = remove_repeats(documents(spark, rows), **options).collect()
    results = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in output_rows
    }
    assert len(results) == len(output_rows)
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0é", min_size=1, max_size=12).map(str.encode),
        min_size=1,
        max_size=12,
    )
)
@example([bytes(range(256)) * 2, b"\xff" * 300, b"\xff" * 299])
def test_suffix_and_lcp_arrays_match_naive_sort(strings):
    data, offsets = flatten_bytes(pa.array(strings))
    suffixes = sorted(
        (text[i:], start + i)
        for text, start in zip(strings, offsets)
        for i in range(len(text))
    )
    suffix_array = sort_suffixes(data, offsets)
    assert suffix_array.positions.tolist() == [position for _, position in suffixes]
    assert suffix_array.common.tolist() == [0] + [
        len(commonprefix([a, b])) for (a, _), (b, _) in pairwise(suffixes)
    ]


def test_remove_repeats_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(15)
    a, b, c, long_text = ("".join(words(rng, count)) for count in (40, 40, 40, 30_000))
    texts = {
        -5: a + b[:25],
        1: b[25:] + c + c,
        2: f"<{a[:49]}>{b[:50]}<",
        3: f"<{a[:50]}>{a[3:60]}{c[:50]}",
        4: None,
        5: "",
        **dict.fromkeys([6, 7], "a short copy"),
        **dict.fromkeys([8, 9], "é" * 25 + "ê"),
        10: "é" * 25 + "ë",
        11: long_text,
        12: long_text[60_000:140_000] + "." + long_text[-50:],
        13: "ab" * 5000,
        14: "b" + "ab" * 30 + "!",
    }
    assert removed(
        spark, [*texts.items(), (3, texts[3]), (2, ""), (None, a)]
    ) == brute_force_remove_repeats(texts)


@pytest.mark.parametrize("width", [16, 50])
def test_splitting_skewed_anchors_preserves_result(spark, width):
    rng = random.Random(16)
    passage = " ".join(words(rng, 25))
    parts = [passage, passage[:70], passage[40:75], "-" * 300, "0", "1"]
    texts = {
        doc_id: "".join(rng.choices(parts + words(rng, 3), k=6))
        for doc_id in rng.sample(range(999), 150)
    }
    assert removed(
        spark, texts.items(), width=width, collection_fragments=24
    ) == brute_force_remove_repeats(texts, width)


@pytest.mark.parametrize("texts", [{}, {1: "x" * 30, 2: "y" * 30}])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    assert removed(spark, texts.items()) == brute_force_remove_repeats(texts)


def test_repeated_passages_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in brute_force_remove_repeats(
            read_document_texts(sample_dir)
        ).items()
    ]
    assert values(queries.repeated_passages(spark, sample_dir)) == expected
