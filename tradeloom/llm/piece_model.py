"""Parses a SentencePiece ``.model`` protobuf file without generated classes."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHAR = 4


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by token id, and its text normalisation rules."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_leading_space: bool
    collapses_spaces: bool
    serialized: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load the model from a local ``path``."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized model, raising ``ValueError`` if it uses unsupported features."""
        # Field numbers come from the ModelProto, TrainerSpec and NormalizerSpec protobuf schemas.
        fields = list(_fields(serialized))
        entries = (
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        )
        trainer, normaliser, denormaliser = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3, 5)
        )
        model = cls(
            pieces=tuple(
                Piece(entry[1].decode(), entry.get(2, 0.0), PieceKind(entry.get(3, 1)))
                for entry in entries
            ),
            algorithm=Algorithm(trainer.get(3, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            adds_leading_space=bool(normaliser.get(3, True)),
            collapses_spaces=bool(normaliser.get(4, True)),
            serialized=serialized,
        )
        kinds = {piece.kind for piece in model.pieces}
        unsupported = {
            "no unknown piece": PieceKind.UNKNOWN not in kinds,
            "word or character pieces": model.algorithm
            in (Algorithm.WORD, Algorithm.CHAR),
            "user-defined or unused pieces": kinds
            & {PieceKind.USER_DEFINED, PieceKind.UNUSED},
            "spaces at the end of pieces": trainer.get(24, False),
            "unmarked spaces": not normaliser.get(5, True),
            "a denormaliser": denormaliser.get(2),
        }
        if detected := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"Models with {' or '.join(detected)} are not supported")
        return model

    def text_scores(self) -> dict[str, float]:
        """Return the scores of all ``NORMAL`` pieces, keyed by piece text."""
        return {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceKind.NORMAL
        }

    @property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceKind.UNKNOWN)


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield each protobuf field's number and value: an int, a float, or bytes for strings and nested messages."""
    offset = 0

    def read_bytes(count: int) -> bytes:
        nonlocal offset
        offset += count
        if offset > len(message):
            raise ValueError("The model file is cut off, or is no SentencePiece model")
        return message[offset - count : offset]

    def read_varint() -> int:
        value = shift = 0
        while (byte := read_bytes(1)[0]) >= 0x80:
            value |= (byte & 0x7F) << shift
            shift += 7
        return value | byte << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type == 2:
            yield field_number, read_bytes(read_varint())
        elif wire_type == 5:
            yield field_number, struct.unpack("<f", read_bytes(4))[0]
        else:
            raise ValueError(
                f"Wire type {wire_type} does not occur in a SentencePiece model"
            )
