"""Tests for subword tokenization: parity with SentencePiece and encode/decode round trips."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sideline.llm.piece_model import BPE, BYTE, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from sideline.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from sideline.llm.queries import piece_round_trip
from sideline.llm.viterbi import ViterbiSegmenter
from tests.support import get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  a  b ",
    "\r\n\t\x00",
    "<s></s><unk>",
    "😀①é中文",
    " " * 77,
    "a" * 3000,
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def segmenter(model):
    return ViterbiSegmenter(model)


def make_synthetic_model(model_type, byte_fallback=True):
    """Build a serialized model with random scores for most short strings over a small alphabet."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(model_type)
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("abé", repeat=n)
    ]
    pieces = [
        *"▁abé",
        *rng.sample(ngrams, 70),
        *["▁" + s for s in rng.sample(ngrams, 30)],
    ]
    special_pieces = [
        ("<unk>", UNKNOWN),
        *[(f"<0x{n:02X}>", BYTE) for n in range(256 * byte_fallback)],
    ]
    serialized = b""
    for piece, piece_type in [*special_pieces, *[(piece, NORMAL) for piece in pieces]]:
        score = struct.pack("<f", -rng.uniform(1, 9) if piece_type == NORMAL else 0)
        serialized += encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + score
            + bytes([0x18, piece_type]),
        )
    return serialized + encode_field(
        2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    )


def test_query_matches_sentencepiece_and_round_trips(spark, data_dir, duck, library):
    texts = dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())
    rows = piece_round_trip(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]])
        assert (row["token_ids"], row["n_tokens"], row["round_trip"]) == (
            ids,
            len(ids),
            True,
        )


def test_edge_case_texts_round_trip_without_shuffle(table, model, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:3], "a long text. " * 400_000]
    encoded_df = encode_pieces(
        table("text string, token_ids int", *[(t, 1) for t in texts]), model
    )
    result_df = decode_pieces(encoded_df, model)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [
        {"text": text or "", "token_ids": library.encode(text or "")} for text in texts
    ]
    assert result_df.toArrow().to_pylist() == expected


def test_decoding_edge_case_ids_matches_sentencepiece(table, model, library):
    id_lists = [
        [],
        [1, *library.encode("a b"), 2],
        [0],
        [3 + 0xE2, 300],
        [1],
        library.encode(" "),
    ]
    rows = [*zip(id_lists), (None,), ([None],), ([-1],), ([10**6],)]
    decoded = decode_pieces(table("token_ids array<int>", *rows), model).collect()
    assert [row.text for row in decoded] == [
        *map(library.decode, [*id_lists, [], [0], [0], [0]])
    ]


def test_handles_empty_input(table, model):
    assert (
        decode_pieces(encode_pieces(table("text string"), model), model).collect() == []
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.text(" the.\r\n;){aing" + "ßя1", min_size=1) | st.text(min_size=1))
def test_segmentation_matches_sentencepiece_on_arbitrary_text(library, segmenter, text):
    (ids,) = segmenter.segment(pa.array([library.normalize(text)])).to_pylist()
    assert ids == library.encode(text)


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_synthetic_vocabularies_match_sentencepiece(table, model_type):
    serialized = make_synthetic_model(model_type)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabbéé ?", k=rng.randrange(30))) for _ in range(300)]
    encoded_df = encode_pieces(
        table("text string", *zip(texts)), PieceModel.parse(serialized)
    )
    processor = SentencePieceProcessor(model_proto=serialized)
    for text, ids in encoded_df.collect():
        # Under a unigram model, permutations of the same pieces score equally, so ignore order.
        canonicalize = sorted if model_type == UNIGRAM else list
        assert canonicalize(ids) == canonicalize(processor.encode(text))
        assert processor.decode(ids) == " ".join(text.split())


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.parse(make_synthetic_model(UNIGRAM, byte_fallback=False))


@pytest.mark.parametrize("unit", ["a", "=", "ha", "the"])
def test_long_repetitive_text_hits_window_cache(model, library, unit):
    segmenter = ViterbiSegmenter(model)
    text = unit * 200_001
    assert segmenter.segment(pa.array(["▁" + text])).to_pylist() == [
        library.encode(text)
    ]
    cache_stats = segmenter.window_path.cache_info()
    assert cache_stats.misses < 10 and cache_stats.hits > 300


@pytest.mark.parametrize("window", [3, 16, 64])
def test_windowed_segmentation_matches_sentencepiece_across_window_boundaries(
    monkeypatch, window
):
    monkeypatch.setattr("sideline.llm.viterbi.LONG_RUN", 20)
    monkeypatch.setattr("sideline.llm.viterbi.WINDOW", window)
    serialized = make_synthetic_model(BPE)
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("abé", k=rng.choice([21, 64, 150]))) for _ in range(20)
    ]
    actual = ViterbiSegmenter(PieceModel.parse(serialized)).segment(
        pa.array(["▁" + text for text in texts])
    )
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=serialized).encode(
        texts
    )
