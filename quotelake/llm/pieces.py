"""Lossless SentencePiece encoding with sampled segmentations, and the matching decoding. Neither needs a shuffle.

The model file supplies the vocabulary and scores; ``piece_lattice`` samples the segmentation. Text is not normalized,
and anything outside the vocabulary (including a literal U+2581) uses byte fallback, so every text round-trips.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from quotelake.llm.batches import Batches, flatten_bytes, to_list_array, split_batches
from quotelake.llm.piece_lattice import CHUNK_BYTES, PieceLattice

SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


def _to_log_probabilities(scores: np.ndarray, is_text: np.ndarray) -> np.ndarray:
    """Convert piece scores to log probabilities. Unigram scores are used as is; BPE ranks are mapped by Zipf's law."""
    text_scores = scores[is_text]
    if np.array_equal(text_scores, np.round(text_scores)):
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-text_scores, kind="stable")))
        text_scores = np.log(zipf_weights / zipf_weights.sum())
    log_probs = np.full(len(scores), text_scores.min())
    log_probs[is_text] = text_scores
    return log_probs


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: piece bytes and log probabilities, text and byte piece ids, and the dummy prefix."""

    spellings: list[bytes]
    log_probabilities: np.ndarray
    text_ids: list[int]
    byte_ids: list[int]
    prefix: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model with byte fallback from ``path``, or the default model in ``TOKENIZER_DIR``.

        The vocabulary is serialized with the tasks, so executors do not need the model file.
        """
        processor = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = list(range(processor.get_piece_size()))
        is_byte = np.array(processor.is_byte(ids))
        is_text = ~(
            is_byte
            | processor.is_control(ids)
            | processor.is_unknown(ids)
            | processor.is_unused(ids)
        )
        if is_byte.sum() != 256:
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )
        spellings = [
            (
                bytes([int(piece[1:-1], 16)])
                if is_byte_piece
                else piece.replace(SPACE_MARK, " ").encode() if is_text_piece else b""
            )
            for piece, is_byte_piece, is_text_piece in zip(
                processor.id_to_piece(ids), is_byte, is_text
            )
        ]
        log_probs = _to_log_probabilities(np.array(processor.get_score(ids)), is_text)
        prefix = (
            b" "
            if processor.encode("a", out_type=str)[0].startswith(SPACE_MARK)
            else b""
        )
        return cls(
            spellings,
            log_probs,
            np.flatnonzero(is_text).tolist(),
            np.flatnonzero(is_byte).tolist(),
            prefix,
        )

    def lattice(self, sharpness: float) -> PieceLattice:
        """Build a lattice that weights each segmentation by its probability raised to ``sharpness``."""
        text_pieces, byte_pieces = (
            {self.spellings[n]: n for n in ids}
            for ids in (self.text_ids, self.byte_ids)
        )
        return PieceLattice.of(
            text_pieces, byte_pieces, sharpness * self.log_probabilities
        )


def _decode_pieces(spellings: pa.Array, prefix: bytes, piece_ids: pa.Array) -> pa.Array:
    ids = pc.list_flatten(piece_ids)
    ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(spellings))), ids, None
    )
    counts = pc.list_value_length(piece_ids).fill_null(0).to_numpy()
    decoded = pc.binary_join(
        to_list_array(spellings.take(ids), counts, piece_ids.is_null()), b""
    )
    return pc.if_else(
        pc.starts_with(decoded, prefix),
        pc.binary_replace_slice(decoded, 0, len(prefix), b""),
        decoded,
    )


def _encode_batches(
    lattice: PieceLattice, spellings: pa.Array, prefix: bytes, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, CHUNK_BYTES, "_text"):
        texts = batch["_text"].cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(texts, b""), b"", pc.binary_replace_slice(texts, 0, 0, prefix)
        ).fill_null(b"")
        flat_ids, counts = lattice.sample(
            *flatten_bytes(prefixed), batch["_seed"].to_numpy().view(np.uint64)
        )
        piece_ids = to_list_array(flat_ids, counts, texts.is_null())
        lossless = pc.equal(
            _decode_pieces(spellings, prefix, piece_ids), texts
        ).fill_null(True)
        keys = batch.drop_columns(["_text", "_seed"])
        column_names = [*keys.schema.names, "piece_ids", "n_pieces", "lossless"]
        yield pa.record_batch(
            [*keys.columns, piece_ids, counts, lossless], column_names
        )


def encode(
    documents: DataFrame,
    model: PieceModel,
    keys: Sequence[str] = ("doc_id",),
    sharpness: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each row's full ``text``, returning its ``keys``, ``piece_ids``, ``n_pieces`` and ``lossless``.

    A segmentation is sampled in proportion to its probability raised to ``sharpness``: 0 samples uniformly, and a
    large value picks the most likely one. Sampling depends only on ``seed``, the keys and the text, so it is
    deterministic across reruns, retries and duplicate rows. Null keys are treated like any other key.
    ``lossless`` indicates whether decoding reproduced the text.
    Empty text has no pieces, and null text gives null ``piece_ids``. Each input row produces exactly one output row
    regardless of text length, so empty input gives empty output. Other columns are ignored.
    """
    input_df = documents.select(
        *keys, expr("binary(text) AS _text"), xxhash64(lit(seed), *keys).alias("_seed")
    )
    schema = f"{documents.select(*keys).schema.toDDL()}, piece_ids array<int>, n_pieces long, lossless boolean"
    return input_df.mapInArrow(
        partial(
            _encode_batches,
            model.lattice(sharpness),
            pa.array(model.spellings),
            model.prefix,
        ),
        schema,
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into ``text``. Control pieces are skipped; null or out-of-range ids give null text."""
    spellings = pa.array(model.spellings)
    prefix = model.prefix

    @arrow_udf("binary")
    def decode_udf(piece_ids: pa.Array) -> pa.Array:
        return _decode_pieces(spellings, prefix, piece_ids)

    return encoded.withColumn("text", decode_udf("piece_ids").cast("string"))
