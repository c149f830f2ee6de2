import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.corpus import TOKENIZER_FILE, load_tokenizer
from tallyhouse.llm.tokenizer.trie import DoubleArrayTrie
from tallyhouse.llm.tokenizer.unigram import UnigramTokenizer
from tallyhouse.llm.tokenizer.vocabulary import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    Vocabulary,
    parse_model,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents

SPECIAL_PIECES = [
    Piece("<unk>", 0, UNKNOWN),
    Piece("<s>", 0, CONTROL),
    *[Piece(f"<0x{b:02X}>", 0, BYTE) for b in range(256)],
]


@pytest.fixture(scope="module")
def vocabulary():
    return parse_model(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes())


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return UnigramTokenizer(vocabulary)


def build_unigram_model_file(pieces):
    """Serialize a SentencePiece Unigram model that uses byte fallback and preserves whitespace."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        encode_field(1, p.text.encode())
        + b"\x15"
        + struct.pack("<f", p.score)
        + bytes([0x18, p.kind])
        for p in pieces
    ]
    specs = encode_field(2, b"\x18\x01\x98\x02\x01") + encode_field(
        3, encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    )
    return b"".join(encode_field(1, entry) for entry in entries) + specs


def split(scores, text):
    pieces = [*SPECIAL_PIECES, *[Piece(*entry) for entry in scores.items()]]
    ids = (
        UnigramTokenizer(Vocabulary(pieces, dummy_prefix=False))
        .encode_batch(pa.array([text]))[0]
        .as_py()
    )
    return [pieces[token_id].text for token_id in ids]


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=60))
@settings(deadline=None, max_examples=50)
def test_trie_finds_every_key_at_every_position(keys):
    entries = {key: i for i, key in enumerate(keys)}
    text = b"".join(keys)
    matches = DoubleArrayTrie(entries).prefixes(
        np.frombuffer(text, np.uint8),
        np.arange(len(text)),
        np.arange(len(text) + 1) == len(text),
    )
    spans = [
        (start, end)
        for start in range(len(text))
        for end in range(start + 1, min(start + 3, len(text)) + 1)
    ]
    expected = {
        (start, end, entries[text[start:end]])
        for start, end in spans
        if text[start:end] in entries
    }
    assert {match for level in matches for match in zip(*level)} == expected


def test_prefers_most_likely_segmentation_over_greedy():
    assert split({"a": -3, "b": -3, "c": -9, "ab": -1, "bc": -2}, "abc") == ["a", "bc"]


def test_tie_resolves_to_longer_last_piece():
    assert split({"a": -2, "aa": -1}, "aaa") == ["a", "aa"]


def test_unknown_characters_and_literal_space_markers_fall_back_to_bytes():
    assert split({"a": -1, "▁": -1}, "é a▁") == [
        "<0xC3>",
        "<0xA9>",
        "▁",
        "a",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
    ]


def test_parse_model_converts_ranks_to_log_probs_and_preserves_unigram_scores(
    vocabulary,
):
    assert np.exp(
        [piece.score for piece in vocabulary.pieces if piece.kind == NORMAL]
    ).sum() == pytest.approx(1)
    pieces = [*SPECIAL_PIECES, Piece("▁a", -1.5)]
    assert parse_model(build_unigram_model_file(pieces)).pieces == pieces


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="every byte"):
        UnigramTokenizer(Vocabulary([Piece("a", -1)]))


def test_segmentation_likelihood_matches_sentencepiece(
    vocabulary, tokenizer, sample_dir
):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:150]
    lines = [line for text in texts for line in text.replace(". ", ".\n").splitlines()]
    lines.append("  two  spaces\r\n\U0001f9ff")
    expected = sentencepiece.SentencePieceProcessor(
        model_proto=build_unigram_model_file(vocabulary.pieces)
    ).encode(lines)
    actual = tokenizer.encode_batch(pa.array(lines)).to_pylist()
    scores = np.array([piece.score for piece in vocabulary.pieces])
    assert [scores[ids].sum() for ids in actual] == pytest.approx(
        [scores[ids].sum() for ids in expected], rel=1e-5
    )
    assert np.mean([left == right for left, right in zip(actual, expected)]) > 0.97


@given(st.lists(st.text(), min_size=1, max_size=4))
@settings(deadline=None, max_examples=100)
def test_encoding_round_trips_and_is_independent_of_batch(tokenizer, texts):
    ids = tokenizer.encode_batch(pa.array(texts))
    assert tokenizer.decode_batch(ids).to_pylist() == texts
    assert ids[-1].as_py() == tokenizer.encode_batch(pa.array(texts[-1:]))[0].as_py()


def test_decode_handles_null_special_and_invalid_ids(tokenizer):
    ids = pa.array(
        [None, [], [1, 264, 2], [0], [None], [-1], [10**6], [3 + 0xC3]],
        pa.list_(pa.int32()),
    )
    assert tokenizer.decode_batch(ids).to_pylist() == [
        "",
        "",
        "a",
        "⁇ ",
        "⁇ ",
        "⁇ ",
        "⁇ ",
        "\ufffd",
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_dataframe_round_trips_without_extra_shuffle(spark, rows):
    tokenizer = load_tokenizer(spark)
    docs = documents(spark, rows, "token_ids n_tokens")
    encoded = tokenizer.tokenize(docs)
    assert encoded.dtypes[2:] == [
        ("token_ids", "array<int>"),
        ("n_tokens", "bigint"),
        ("round_trip", "boolean"),
    ]
    assert_same_rows(
        encoded.select("doc_id", tokenizer.decode("token_ids")),
        [(i, text or "") for i, text in rows],
    )
    assert get_physical_plan(encoded).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")
