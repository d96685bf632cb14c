"""Read the vocabulary and normaliser settings from a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path

# Field numbers of the file's protocol buffer messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_BLANK_IS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_BLANKS = 4
_ESCAPES_BLANKS = 5
_UNIGRAM, _BPE = 1, 2

SPACE_SYMBOL = "▁"


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry, with each `SPACE_SYMBOL` in its text replaced by a plain space."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary indexed by id, the model type, and the whitespace normalisation settings."""

    pieces: list[Piece]
    is_bpe: bool
    adds_prefix: bool
    squeezes_blanks: bool
    unknown_text: str


def read_model(path: str) -> PieceModel:
    """Read a unigram or BPE model with byte fallback, rejecting any that would encode incorrectly."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
    normaliser = dict(_iter_protobuf_fields(dict(fields).get(_NORMALISER, b"")))
    pieces = [
        _parse_piece(dict(_iter_protobuf_fields(value)))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    piece_texts = {piece.text for piece in pieces if piece.kind == PieceType.NORMAL}
    piece_types = {piece.kind for piece in pieces}
    checks = {
        "is neither unigram nor BPE": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts blanks after words": trainer.get(_BLANK_IS_SUFFIX),
        "leaves blanks unescaped": not normaliser.get(_ESCAPES_BLANKS, True),
        "normalises by a character map": normaliser.get(_CHARACTER_MAP),
        "has user-defined or unused pieces": piece_types
        & {PieceType.USER_DEFINED, PieceType.UNUSED},
        "has pieces that span words": any(
            " " in text.lstrip(" ") for text in piece_texts
        ),
        "has characters that occur only inside longer pieces": set("".join(piece_texts))
        - piece_texts,
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(
            f"the model at {path} is not supported: it {', '.join(errors)}"
        )
    return PieceModel(
        pieces,
        is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
        adds_prefix=bool(normaliser.get(_ADDS_PREFIX, True)),
        squeezes_blanks=bool(normaliser.get(_SQUEEZES_BLANKS, True)),
        unknown_text=trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
    )


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    text = fields[_TEXT].decode().replace(SPACE_SYMBOL, " ")
    return Piece(text, score, PieceType(fields.get(_KIND, PieceType.NORMAL)))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field's number and value: an integer for varints, otherwise raw bytes."""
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
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
