"""Parse the fields of a SentencePiece model file that are needed for encoding and decoding."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple, Self

# The character that represents a space in a piece.
WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_ADD_DUMMY_PREFIX = 3


class PieceType(IntEnum):
    """Piece types, with their protobuf enum values."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry."""

    text: str
    score: float
    kind: PieceType

    @property
    def surface(self) -> bytes:
        """The bytes this piece decodes to."""
        match self.kind:
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return " ⁇ ".encode()
            case PieceType.BYTE:
                return bytes([int(self.text.strip("<>"), 16)])
        return self.text.replace(WORD_BOUNDARY_MARKER, " ").encode()


@dataclass(frozen=True)
class SentencePieceModel:
    """A parsed SentencePiece model, with pieces indexed by id."""

    pieces: list[Piece]
    is_bpe: bool
    adds_leading_space: bool

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Read a unigram or BPE model. One with user-defined or unused pieces is refused."""
        pieces = []
        settings = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _fields(content):
            if field_number == _PIECES:
                piece = dict(_fields(value))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(piece[_TEXT].decode(), score, PieceType(piece.get(_KIND, 1)))
                )
            elif field_number in settings:
                settings[field_number].update(_fields(value))
        model_type = settings[_TRAINER].get(_MODEL_TYPE, _UNIGRAM)
        kinds = {piece.kind for piece in pieces}
        if model_type not in (_UNIGRAM, _BPE) or kinds & {
            PieceType.USER_DEFINED,
            PieceType.UNUSED,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined pieces are read"
            )
        return cls(
            pieces,
            model_type == _BPE,
            settings[_NORMALIZER].get(_ADD_DUMMY_PREFIX, 1) == 1,
        )

    def ids_of(self, kind: PieceType) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id for piece_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)
