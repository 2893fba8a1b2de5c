"""SentencePiece encoding and decoding for DataFrames.

Both are projections: all rows are preserved, including duplicates, and there is no shuffle. The
model is serialized with the job, so executors do not need access to the model file.
"""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.llm.arrays import to_list_array, lengths_to_offsets, slice_by_size
from sideline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)
from sideline.llm.viterbi import ViterbiSegmenter
from sideline.llm.words import make_text_udf

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# The text that SentencePiece emits when decoding the unknown piece.
UNKNOWN_SURFACE = " ⁇ "
MAX_IDS_PER_CHUNK = 2**20
MAX_CACHE_BYTES = 32 * 2**20


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model from a local path, or the default model from the ``TOKENIZER_DIR`` directory."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    return PieceModel.parse(model_path.read_bytes())


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Encode each full text as token ids in ``output_col``, overwriting the column if it exists.

    Null or empty text gives an empty array, and control strings such as ``<s>`` are treated as
    plain text. Each task keeps a size-limited cache of segmented words.
    """
    encode_udf = make_text_udf(_Encoder(model).encode, "array<int>")
    return documents.withColumn(output_col, encode_udf(column(text_col)))


def decode_pieces(
    documents: DataFrame,
    model: PieceModel,
    ids_col: str = "token_ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode token ids to text in ``output_col``, overwriting the column if it exists.

    Null arrays and control ids produce no text. Null and out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 as U+FFFD. Decoding inverts encoding up to the model's
    normalization, which always turns U+2581 into a space.
    """
    decoder = _Decoder(model)

    def decode(ids: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        chunks = slice_by_size(lengths, MAX_IDS_PER_CHUNK)
        return pa.concat_arrays(
            [decoder.decode(ids[chunk], lengths[chunk]) for chunk in chunks]
        )

    return documents.withColumn(
        output_col, F.arrow_udf(decode, "string")(column(ids_col))
    )


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    @cached_property
    def segmenter(self) -> ViterbiSegmenter:
        return ViterbiSegmenter(self.model)

    @cached_property
    def normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model.serialized)

    def ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > MAX_CACHE_BYTES:
            self.forget()
        cache_indices = (
            pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.words = pa.concat_arrays([self.words, uncached_words])
        self.ids = pa.concat_arrays([self.ids, self.segmenter.segment(uncached_words)])
        return self.ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized = [self.normalizer.normalize(text) for text in raw_texts]
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        content = b"".join(normalized)
        word_offsets = _find_word_offsets(content, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        ).dictionary_encode()
        ids_per_word = self.ids_of(words.dictionary).take(words.indices)
        id_offsets = ids_per_word.offsets.take(word_offsets.searchsorted(text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids_per_word.values)


def _find_word_offsets(content: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return word byte offsets: the start of each normalized text and each run of space markers."""
    marker = SPACE_MARKER.encode()
    data = np.frombuffer(content + bytes(len(marker)), np.uint8)
    is_word_start = (
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    is_word_start[len(marker) :] &= ~is_word_start[: -len(marker)]
    is_word_start[text_offsets] = True
    return np.flatnonzero(is_word_start)


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        surfaces = [
            _piece_to_bytes(*entry)
            for entry in zip(model.pieces, model.kinds, strict=True)
        ]
        # The second half holds each piece's start-of-text form, without the dummy prefix space.
        surfaces += [
            (
                surface.removeprefix(b" ")
                if piece_type == NORMAL and model.adds_space
                else surface
            )
            for surface, piece_type in zip(surfaces, model.kinds, strict=True)
        ]
        self.surfaces = pa.array(surfaces, pa.binary())
        self.silent = model.kinds == CONTROL
        self.unknown = int(np.flatnonzero(model.kinds == UNKNOWN)[0])

    def decode(self, id_lists: pa.Array, lengths: np.ndarray) -> pa.Array:
        vocab_size = len(self.silent)
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= vocab_size)] = self.unknown
        non_control_indices = np.flatnonzero(~self.silent[ids])
        text_starts = np.unique(
            non_control_indices.searchsorted(lengths_to_offsets(lengths))
        )
        ids[
            non_control_indices[text_starts[text_starts < len(non_control_indices)]]
        ] += vocab_size
        raw_texts = pc.binary_join(
            to_list_array(self.surfaces.take(ids), lengths), b""
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: UNKNOWN_SURFACE}
        .get(piece_type, piece.replace(SPACE_MARKER, " "))
        .encode()
    )
