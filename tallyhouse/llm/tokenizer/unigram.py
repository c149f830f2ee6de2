"""Lossless SentencePiece tokenisation using the most probable segmentation of a text (Kudo, 2018).

The vocabulary is serialised with the tasks and no shuffle is needed. Each batch is first split between adjacent bytes
that no piece can span, which does not affect the result. Segments are then deduplicated so each is encoded once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    make_text_udf,
)
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.tokenizer.trie import DoubleArrayTrie
from tallyhouse.llm.tokenizer.viterbi import find_best_paths
from tallyhouse.llm.tokenizer.vocabulary import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    Vocabulary,
    parse_model,
)
from tallyhouse.sources.filesystem import read_bytes

# SentencePiece's space marker, its text for the unknown piece, and that piece's penalty relative to the lowest score.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_BYTE_FALLBACK = -1


class UnigramTokenizer:
    """Encodes and decodes text columns. The vocabulary must contain all 256 byte pieces."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces
        surfaces = [_decode_piece(piece) for piece in pieces]
        subword_ids = {
            surfaces[i]: i
            for i, piece in enumerate(pieces)
            if piece.kind in (NORMAL, USER_DEFINED)
        }
        byte_ids = {
            surfaces[i][0]: i for i, piece in enumerate(pieces) if piece.kind == BYTE
        }
        if len(byte_ids) != 256:
            raise ValueError("The vocabulary must have a piece for every byte.")

        self._prefix = b" " if vocabulary.dummy_prefix else b""
        self._trie = DoubleArrayTrie(subword_ids)
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        scores = [piece.score for piece in pieces]
        self._scores = np.array(
            [*scores, min(scores) - UNKNOWN_PENALTY], np.float32
        ).astype(np.float64)
        self._surfaces = pa.array([*surfaces, UNKNOWN_TEXT.encode()], pa.binary())
        self._joinable = _build_byte_adjacency(list(subword_ids))

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to ``text``).

        Rows are processed independently: duplicates and null ids are preserved, and empty input gives empty output.
        """
        metrics = {
            "n_tokens": size("token_ids").cast("long"),
            "round_trip": self.decode("token_ids") == sanitize_text(),
        }
        return docs.withColumn("token_ids", self.encode("text")).withColumns(metrics)

    def encode(self, text: str | Column) -> Column:
        """Encode text as token ids without truncation. Null or empty text gives an empty array.

        Out-of-vocabulary characters fall back to their UTF-8 bytes. So does a literal space marker, which would
        otherwise be indistinguishable from a space. Ties go to the segmentation with the longer last piece.
        """
        return make_text_udf(self.encode_batch, "array<int>")(sanitize_text(text))

    def decode(self, token_ids: str | Column) -> Column:
        """Decode token ids to text. A null array gives an empty string.

        Control pieces are skipped, a null or unknown id gives ``⁇``, and invalid UTF-8 gives U+FFFD.
        """

        def decode_ids(ids: pa.Array) -> pa.Array:
            return self.decode_batch(ids)

        return arrow_udf(decode_ids, "string")(token_ids)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of non-null texts. See :meth:`encode`."""
        prefixed = [
            text and self._prefix + text
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_offsets = lengths_to_offsets([len(text) for text in prefixed])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        tokens = self._split(segments.dictionary).take(segments.indices)
        return to_list_array(
            tokens.values,
            tokens.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)],
        )

    def decode_batch(self, token_ids: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists. See :meth:`decode`."""
        return pa.array(
            [self._spell(ids.values) if ids.is_valid else "" for ids in token_ids],
            pa.string(),
        )

    def _split(self, segments: pa.Array) -> pa.ListArray:
        texts = segments.to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets(list(map(len, texts)))
        starts, ends, piece_ids = self._lattice(data, offsets)
        path = find_best_paths(starts, ends, self._scores[piece_ids], offsets)

        token_counts = np.where(
            piece_ids[path] == _BYTE_FALLBACK, ends[path] - starts[path], 1
        )
        ids = np.repeat(piece_ids[path], token_counts)
        positions = concat_ranges(starts[path], token_counts)
        ids = np.where(ids == _BYTE_FALLBACK, self._byte_ids[data[positions]], ids)
        return to_list_array(ids, np.searchsorted(positions, offsets))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of each lattice edge: matching pieces and out-of-vocabulary characters."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        unknown_ends = np.zeros(len(data), np.int64)
        unknown_ends[char_starts] = np.append(char_starts, len(data))[1:]

        edges = list(self._trie.prefixes(data, char_starts, is_boundary))
        for starts, ends, _ in edges:
            unknown_ends[starts[unknown_ends[starts] == ends]] = 0
        unknown = np.flatnonzero(unknown_ends)
        edges.append(
            (
                unknown,
                unknown_ends[unknown],
                np.full(len(unknown), _BYTE_FALLBACK, np.int32),
            )
        )
        return [np.concatenate(column) for column in zip(*edges)]

    def _spell(self, ids: pa.Array) -> str:
        unknown_id = len(self._surfaces) - 1
        ids = ids.cast(pa.int64()).fill_null(unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        text_bytes = surfaces.buffers()[2][: surfaces.total_values_length].to_pybytes()
        return text_bytes.removeprefix(self._prefix).decode(errors="replace")


def read_tokenizer(spark: SparkSession, path: str) -> UnigramTokenizer:
    """Load a tokenizer from a SentencePiece model file on any file system that Spark supports."""
    return UnigramTokenizer(parse_model(read_bytes(spark, path)))


def _decode_piece(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
        .get(piece.kind, piece.text.replace(SPACE_MARKER, " "))
        .encode()
    )


def _build_byte_adjacency(subwords: list[bytes]) -> np.ndarray:
    """Build a boolean matrix of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    for pair in {pair for subword in subwords for pair in zip(subword, subword[1:])}:
        adjacency[pair] = True
    return adjacency
