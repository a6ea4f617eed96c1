"""Test subword segmentation sampling: distribution, reproducibility and round-trip decoding."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import queries
from quotelake.llm.batches import flatten_bytes, mix64
from quotelake.llm.pieces import PieceModel, decode, encode
from tests.llm.support import documents, read_document_texts
from tests.support import get_executed_plan, make_df, values

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "\n\t\r\x00",
    "▁ marks ▁▁",
    "<s> <0x41> <unk>",
    "ｆｉ① 梦𓀀 😀",
    "é" * 3000,
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def lattice(model):
    return model.lattice(0.2)


def sample_segmentations(lattice, texts):
    piece_ids, counts = lattice.sample(
        *flatten_bytes(pa.array(texts)), mix64(np.arange(len(texts), dtype=np.uint64))
    )
    return [
        tuple(segmentation.tolist())
        for segmentation in np.split(piece_ids, np.cumsum(counts)[:-1])
    ]


def enumerate_segmentations(text, vocab, byte_vocab):
    """Return all segmentations of ``text``, using byte fallback only for out-of-vocabulary characters."""
    if not text:
        return [()]
    prefixes = [
        ((vocab[text[:end]],), end)
        for end in range(1, len(text) + 1)
        if text[:end] in vocab
    ]
    if text[0] not in vocab:
        prefixes.append((tuple(byte_vocab[byte] for byte in text[0].encode()), 1))
    return [
        prefix + suffix
        for prefix, end in prefixes
        for suffix in enumerate_segmentations(text[end:], vocab, byte_vocab)
    ]


def compute_segmentation_weights(model, text, inverse_temperature):
    vocab = {
        model.spellings[piece_id].decode(): piece_id for piece_id in model.text_ids
    }
    segmentations = enumerate_segmentations(
        text,
        vocab,
        {model.spellings[piece_id][0]: piece_id for piece_id in model.byte_ids},
    )
    return {
        segmentation: math.exp(
            inverse_temperature * model.log_probabilities[list(segmentation)].sum()
        )
        for segmentation in segmentations
    }


@pytest.mark.parametrize("text", [" there", " été 𓀀in", "   дом"])
def test_sampled_segmentations_match_exact_distribution(model, lattice, text):
    weights = compute_segmentation_weights(model, text, 0.2)
    counts = Counter(sample_segmentations(lattice, [text] * 40_000))
    assert counts.keys() <= weights.keys() and len(counts) > 5
    for segmentation, weight in weights.items():
        expected = counts.total() * weight / sum(weights.values())
        assert abs(counts[segmentation] - expected) < 5 * math.sqrt(expected) + 2


def test_low_temperature_sampling_returns_most_likely_segmentation(model):
    weights = compute_segmentation_weights(model, " unbelievably", 1)
    assert set(sample_segmentations(model.lattice(500), [" unbelievably"] * 20)) == {
        max(weights, key=weights.get)
    }


@settings(deadline=None)
@given(texts=st.lists(st.text().map(str.encode) | st.binary(), min_size=1))
def test_arbitrary_bytes_round_trip(model, lattice, texts):
    assert [
        b"".join(model.spellings[piece_id] for piece_id in segmentation)
        for segmentation in sample_segmentations(lattice, texts)
    ] == texts


def test_long_runs_use_long_pieces_without_byte_fallback(model, lattice):
    texts = ["-" * 2_000_000, "о" * 30_000, " " + "о" * 30_000]
    segmentations = sample_segmentations(lattice, texts)
    assert [
        b"".join(model.spellings[piece_id] for piece_id in segmentation).decode()
        for segmentation in segmentations
    ] == texts
    assert len(segmentations[0]) < 500_000 and not set().union(*segmentations) & set(
        model.byte_ids
    )


def test_edge_case_rows_round_trip_without_shuffle(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "twice")] * 2,
        (51, "a long text, " * 200_000),
    ]
    encoded_df = encode(documents(spark, rows), model)
    assert "Exchange" not in get_executed_plan(encoded_df.select("n_pieces"))
    decoded_df = decode(encoded_df, model).selectExpr(
        "doc_id", "text", "lossless", "n_pieces = nvl(size(piece_ids), 0)"
    )
    assert Counter(values(decoded_df)) == Counter((*row, True, True) for row in rows)


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model):
    docs_df = documents(
        spark,
        [
            (doc_id, "internationalization of the tokenizers " * 20)
            for doc_id in range(30)
        ],
    )
    baseline = values(encode(docs_df, model))
    assert len({tuple(piece_ids) for _, piece_ids, *_ in baseline}) == 30
    assert (
        values(encode(docs_df.repartition(3), model))
        == baseline
        != values(encode(docs_df, model, seed=1))
    )


def test_decode_skips_control_pieces_and_returns_null_for_unknown_ids(spark, model):
    piece_id = model.spellings.index(b" the")
    encoded_df = make_df(
        spark,
        "n int, piece_ids array<int>",
        enumerate([[1, piece_id, piece_id, 2], [piece_id, 10**6], [-1], [None], []]),
    )
    assert values(decode(encoded_df, model), "n", "text") == list(
        enumerate(["the the", None, None, None, ""])
    )


def test_handles_empty_input(spark, model):
    assert values(decode(encode(documents(spark, []), model), model)) == []


def test_query_output_decodes_to_original_documents(spark, sample_dir, model):
    decoded_df = decode(queries.sampled_pieces(spark, sample_dir), model).filter(
        "lossless"
    )
    assert dict(values(decoded_df, "doc_id", "text")) == read_document_texts(sample_dir)
