"""Load the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece type enum values, as defined by the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Protobuf field numbers for the model, piece, trainer and normalizer messages.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair encoding (BPE) vocabulary. A piece's id is its index in the three lists."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int = 1
    end_id: int = 2
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a BPE model with byte fallback and no normalization; raise ValueError for others."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model = cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            begin_id=trainer.get(_BEGIN_ID, cls.begin_id),
            end_id=trainer.get(_END_ID, cls.end_id),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, cls.unknown_surface.encode()
            ).decode(),
        )
        checks = {
            "is not of type BPE": trainer.get(_MODEL_TYPE) != _BPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "has no begin or end id": max(model.begin_id, model.end_id) >= len(entries),
            "has user-defined or unused pieces": {USER_DEFINED, UNUSED}
            & set(model.kinds),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "trims spaces": normalizer.get(_TRIM_SPACES, True),
            "leaves spaces unescaped": not normalizer.get(_ESCAPE_SPACES, True),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(f"unsupported model {path}: it {', '.join(errors)}")
        return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
            yield field_number, value
            continue
        if wire_type == 2:
            length, offset = _read_varint(message, offset)
        elif wire_type in (1, 5):
            length = 8 if wire_type == 1 else 4
        else:
            raise ValueError("not a SentencePiece model")
        yield field_number, message[offset : offset + length]
        offset += length


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("not a SentencePiece model")
