"""Read a SentencePiece model file, which is a small protocol buffer."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# Enum values for piece types and model types, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary, ordered by token id, and the options that control encoding and decoding."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_text: str
    character_map: bytes
    adds_dummy_prefix: bool
    removes_extra_spaces: bool
    space: str


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raises ValueError if the model is invalid or uses unsupported features."""
    try:
        model = _parse_fields(model_bytes)
        trainer, normalizer, denormalizer = (
            _parse_singular_fields(b"".join(model[number])) for number in (2, 3, 5)
        )
        pieces = [
            Piece(
                fields[1].decode(),
                struct.unpack("<f", fields.get(2, bytes(4)))[0],
                fields.get(3, NORMAL),
            )
            for fields in map(_parse_singular_fields, model[1])
        ]
    except (LookupError, TypeError, AttributeError, struct.error) as error:
        raise ValueError("not a SentencePiece model") from error
    algorithm = trainer.get(3, UNIGRAM)
    piece_types = {piece.kind for piece in pieces}
    if UNKNOWN not in piece_types:
        raise ValueError("not a SentencePiece model")
    has_unused_merges = algorithm == BPE and UNUSED in piece_types
    if (
        algorithm not in (UNIGRAM, BPE)
        or trainer.get(24)
        or denormalizer.get(2)
        or has_unused_merges
    ):
        raise ValueError(
            "word and character models, trailing spaces, denormalizers and unused merges aren't supported"
        )
    return PieceModel(
        pieces,
        algorithm,
        byte_fallback=bool(trainer.get(35)),
        unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(2, b""),
        adds_dummy_prefix=bool(normalizer.get(3, True)),
        removes_extra_spaces=bool(normalizer.get(4, True)),
        space="▁" if normalizer.get(5, True) else " ",
    )


def _parse_singular_fields(message: bytes) -> dict:
    return {number: values[-1] for number, values in _parse_fields(message).items()}


def _parse_fields(message: bytes) -> dict[int, list]:
    """Return a message's values keyed by field number: integers for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        fields[number].append(value)
    if offset > len(message):
        raise IndexError("the message is cut off")
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
