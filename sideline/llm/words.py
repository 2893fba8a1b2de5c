"""Whitespace tokenization of Arrow text batches, processed in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sideline.llm.arrays import combine_hashes, lengths_to_offsets, slice_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 4 * 2**20
# Added to each row's text size so that a chunk of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 256
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts, in order, with the row index of each word."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.not_equal(pc.binary_length(words), 0)
        encoded = words.filter(is_non_empty).dictionary_encode()
        rows = pc.list_parent_indices(word_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy(), len(texts)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, ignoring ASCII case, and each text's word count.

    Words are hashed directly from the byte buffer, eight bytes at a time, without allocating
    a string per word.
    """
    text_bytes = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *text_bytes, b" " * 8])
    byte_values = np.frombuffer(buffer, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    hashes = lengths.astype(np.uint64)
    pending_words = np.arange(len(starts))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending_words] - offset
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        block = windows[starts[pending_words] + offset] << excess_bits
        hashes[pending_words] = combine_hashes(hashes[pending_words], block)
        pending_words = pending_words[remaining > 8]
    for i in pending_words:
        hashes[i] = xxhash.xxh3_64_intdigest(byte_values[starts[i] :][: lengths[i]])
    text_starts = lengths_to_offsets([len(text) + 1 for text in text_bytes])
    return hashes, np.diff(starts.searchsorted(text_starts))


def _get_chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield chunks of whole rows, each paired with its ``text`` column with nulls as ``""``."""
    for batch in batches:
        for chunk_slice in _get_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice], batch["text"][chunk_slice].fill_null("")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of whole texts, with nulls as ``""``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunk_slices = _get_chunk_slices(texts, chunk_bytes)
        return pa.concat_arrays(
            [func(texts[chunk_slice].fill_null("")) for chunk_slice in chunk_slices]
        )

    text_udf = F.arrow_udf(apply_in_chunks, result_type)
    return lambda text: text_udf(text.cast("string"))
