"""Parse the pieces and log scores from a SentencePiece model file."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from typing import NamedTuple

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _UNIGRAM = 3, 1
_CHARACTER_MAP, _ADD_DUMMY_PREFIX = 2, 3
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int = NORMAL


class Vocabulary(NamedTuple):
    """Pieces ordered by id, and whether a space is prepended to the text before encoding."""

    pieces: list[Piece]
    dummy_prefix: bool = True


def parse_model(content: bytes) -> Vocabulary:
    """Parse a model file. Models that normalise characters before encoding are rejected, as they cannot round-trip.

    Unigram scores are already log probabilities. A BPE model stores only its merge order, which is by descending
    frequency, so its log probabilities are estimated from the ranks using Zipf's law.
    """
    fields = list(_iter_protobuf_fields(content))
    trainer, normalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(value for number, value in fields if number == spec)
            )
        )
        for spec in (_TRAINER, _NORMALIZER)
    )
    if normalizer.get(_CHARACTER_MAP):
        raise ValueError("Only models with identity normalisation are supported.")
    pieces = [
        _piece(dict(_iter_protobuf_fields(value)))
        for number, value in fields
        if number == _PIECES
    ]
    if trainer.get(_MODEL_TYPE, _UNIGRAM) != _UNIGRAM:
        pieces = _score_by_rank(pieces)
    return Vocabulary(pieces, bool(normalizer.get(_ADD_DUMMY_PREFIX, True)))


def _piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_KIND, NORMAL))


def _score_by_rank(pieces: list[Piece]) -> list[Piece]:
    ranks = {
        piece.text: rank
        for rank, piece in enumerate(
            (piece for piece in pieces if piece.kind == NORMAL), 1
        )
    }
    harmonic_sum = sum(1 / rank for rank in ranks.values())
    return [
        (
            piece._replace(score=-math.log(ranks[piece.text] * harmonic_sum))
            if piece.kind == NORMAL
            else piece
        )
        for piece in pieces
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("This is not a SentencePiece model.")
