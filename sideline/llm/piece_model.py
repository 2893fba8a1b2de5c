"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Piece type and model type enum values from the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by token id, with the settings needed for encoding."""

    serialized: bytes
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    adds_space: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Read a unigram or BPE model with byte fallback. Any other raises ``ValueError``."""
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(n, b""))) for n in (2, 3)
        )
        pieces = [entry[1].decode() for entry in entries]
        scores = np.array(
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        )
        piece_types = np.array([entry.get(3, NORMAL) for entry in entries])
        model_type = trainer_spec.get(3, UNIGRAM)
        if (
            model_type not in (UNIGRAM, BPE)
            or np.count_nonzero(piece_types == BYTE) != 256
        ):
            raise ValueError(
                "Only unigram and BPE models with byte fallback are supported."
            )
        if np.isin(piece_types, [USER_DEFINED, UNUSED]).any():
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError("Models with pieces that span words are not supported.")
        return cls(
            serialized,
            pieces,
            scores,
            piece_types,
            model_type == BPE,
            bool(normalizer_spec.get(3, 1)),
        )

    def byte_ids(self) -> np.ndarray:
        """Return the ids of the byte fallback pieces, indexed by byte value."""
        ids = np.flatnonzero(self.kinds == BYTE)
        return ids[np.argsort([int(self.pieces[id_][1:-1], 16) for id_ in ids])]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            offset += size
            yield field_number, message[offset - size : offset]
