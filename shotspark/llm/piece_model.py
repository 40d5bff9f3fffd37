"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from enum import IntEnum
from io import BytesIO

import numpy as np

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"

# A model file is a protocol buffer. These are the field numbers we read, grouped by message.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_BPE_MODEL_TYPE = 2
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


class PieceType(IntEnum):
    """Piece types, using the enum values of the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of UTF-8 ``surfaces``, ``scores`` and ``kinds``, each indexed by piece id.

    If ``adds_space`` is set, a space is prepended to the text before encoding. If
    ``squeezes_spaces`` is set, leading and trailing spaces are stripped and repeated spaces are
    collapsed. The precompiled normalization rules in ``character_map``, if any, are applied first.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    kinds: np.ndarray
    adds_space: bool
    squeezes_spaces: bool
    character_map: bytes = b""

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE model with byte fallback. Raise ``ValueError`` for unsupported models."""
        fields = list(_fields(content))
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECE]
        kinds = [piece.get(_KIND, PieceType.NORMAL) for piece in pieces]
        texts = [piece[_TEXT].decode() for piece in pieces]
        normal_texts = {
            text
            for text, kind in zip(texts, kinds, strict=True)
            if kind == PieceType.NORMAL
        }
        error_conditions = {
            "isn't of the BPE kind": trainer.get(_ALGORITHM) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces at the ends of words": trainer.get(_SPACE_AS_SUFFIX),
            "rewrites characters when decoding": denormalizer.get(_CHARACTER_MAP),
            "has no mark for spaces": SPACE_MARK not in normal_texts
            or not normalizer.get(_MARKS_SPACES, True),
            "has unused pieces": not set(kinds) <= set(PieceType),
            "has pieces with unmarked spaces": any(" " in text for text in texts),
            "has characters that are no pieces": not set("".join(normal_texts))
            <= normal_texts,
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise ValueError(f"unsupported SentencePiece model: it {', '.join(errors)}")

        unknown_surface = trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode())
        surfaces = [
            _surface_form(*piece, unknown_surface)
            for piece in zip(texts, kinds, strict=True)
        ]
        scores = [
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ]
        space_flags = (
            bool(normalizer.get(flag, True)) for flag in (_ADDS_SPACE, _SQUEEZES_SPACES)
        )
        character_map = normalizer.get(_CHARACTER_MAP, b"")
        return cls(
            surfaces,
            np.array(scores),
            np.array(kinds, np.int8),
            *space_flags,
            character_map,
        )

    def with_symbols(self, symbols: Iterable[str]) -> "PieceModel":
        """Return a copy with user-defined symbols, such as sentinels, appended to the vocabulary.

        Each occurrence of a symbol is encoded as a single piece. Overlaps are resolved in favor of
        the leftmost match, then the longest.
        """
        new_surfaces = [symbol.replace(SPACE_MARK, " ").encode() for symbol in symbols]
        reserved = {
            b"",
            *self.ids_of(PieceType.NORMAL),
            *self.ids_of(PieceType.USER_DEFINED),
        }
        if len(set(new_surfaces) - reserved) < len(new_surfaces):
            raise ValueError(
                "a symbol must be new to the model, given once and not empty"
            )
        scores = np.pad(self.scores, (0, len(new_surfaces)))
        kinds = np.pad(
            self.kinds, (0, len(new_surfaces)), constant_values=PieceType.USER_DEFINED
        )
        return replace(
            self, surfaces=self.surfaces + new_surfaces, scores=scores, kinds=kinds
        )

    def ids_of(self, kind: PieceType) -> dict[bytes, int]:
        """Return a mapping from surface form to id for all pieces of the given type."""
        return {
            self.surfaces[id_]: id_
            for id_ in np.flatnonzero(self.kinds == kind).tolist()
        }


def _surface_form(text: str, kind: int, unknown_surface: bytes) -> bytes:
    if kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
        return text.replace(SPACE_MARK, " ").encode()
    if kind == PieceType.BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return unknown_surface if kind == PieceType.UNKNOWN else b""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        else:
            yield number, stream.read(
                _WIRE_TYPE_WIDTHS.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value = value | (byte[0] & 0x7F) << shift
        shift = shift + 7
        if byte[0] < 0x80:
            return value
    raise ValueError("the SentencePiece model is cut short")
