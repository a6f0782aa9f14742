"""Parser for SentencePiece protobuf model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece type and model type enum values defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# SentencePiece escapes spaces with this character.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A parsed model with each piece id's type, score and surface bytes (spaces unescaped)."""

    types: list[int]
    scores: list[float]
    surfaces: list[bytes]
    merges_pairs: bool
    character_map: bytes
    adds_leading_space: bool
    squeezes_spaces: bool


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


def load_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model with byte fallback; refuse any that would encode differently."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value)) for number, value in fields if number == 1
    ]
    trainer_spec, normaliser_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b""))) for number in (2, 3)
    )
    model_type = trainer_spec.get(3, UNIGRAM)
    whitespace_as_suffix = trainer_spec.get(24)
    has_byte_fallback = trainer_spec.get(35)
    types = [piece.get(3, NORMAL) for piece in pieces]
    if model_type not in (UNIGRAM, BPE) or not has_byte_fallback:
        raise ValueError(f"{path} is not a unigram or BPE model with byte fallback")
    if (
        whitespace_as_suffix
        or not normaliser_spec.get(5, True)
        or {USER_DEFINED, UNUSED} & set(types)
    ):
        raise ValueError(
            f"{path} has user-defined or unused pieces, or does not mark word starts"
        )

    def to_surface(piece_type: int, raw_piece: bytes) -> bytes:
        if piece_type == BYTE:
            return bytes([int(raw_piece[1:-1], 16)])
        if piece_type == UNKNOWN:
            return trainer_spec.get(44, " ⁇ ".encode())
        return (
            raw_piece.replace(SPACE_MARKER.encode(), b" ")
            if piece_type == NORMAL
            else b""
        )

    return PieceModel(
        types=types,
        scores=[struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
        surfaces=[
            to_surface(piece_type, piece[1]) for piece_type, piece in zip(types, pieces)
        ],
        merges_pairs=model_type == BPE,
        character_map=normaliser_spec.get(2, b""),
        adds_leading_space=bool(normaliser_spec.get(3, True)),
        squeezes_spaces=bool(normaliser_spec.get(4, True)),
    )
