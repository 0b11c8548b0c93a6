"""Parser for the SentencePiece protobuf model format."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers for the model message and its nested piece, trainer spec and normaliser spec messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by id, and the settings that affect encoding."""

    pieces: list[Piece]
    merges_pairs: bool
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE or unigram model with byte fallback. Raise ValueError if it uses an unsupported feature."""
        model = _parse_protobuf_fields(content)
        trainer = _parse_protobuf_fields(b"".join(model[_TRAINER]))
        normaliser = _parse_protobuf_fields(b"".join(model[_NORMALISER]))
        pieces = [
            Piece(
                piece[_TEXT][0].decode(),
                struct.unpack("<f", _value(piece, _SCORE, bytes(4)))[0],
                PieceType(_value(piece, _KIND, PieceType.NORMAL)),
            )
            for piece in map(_parse_protobuf_fields, model[_PIECES])
        ]
        model_type = _value(trainer, _MODEL_TYPE, _UNIGRAM)
        unsupported = {
            "a word or character vocabulary": model_type not in (_UNIGRAM, _BPE),
            "no byte fallback": not _value(trainer, _BYTE_FALLBACK, False),
            "spaces as suffixes": _value(trainer, _SPACE_AS_SUFFIX, False),
            "unescaped spaces": not _value(normaliser, _ESCAPE_SPACES, True),
            "a Unicode normalisation table": _value(normaliser, _CHARACTER_MAP, b""),
            "user-defined or unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
        }
        if found := [feature for feature, is_used in unsupported.items() if is_used]:
            raise ValueError(f"Models with {' or '.join(found)} are not supported.")
        flags = (
            bool(_value(normaliser, field, True))
            for field in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
        )
        return cls(pieces, model_type == _BPE, *flags)


def _value(
    fields: dict[int, list], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Map each field number to its values: integers for varints, and bytes for all other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
