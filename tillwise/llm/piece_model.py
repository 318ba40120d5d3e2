"""Read a SentencePiece model file without the SentencePiece library.

The file is a protocol buffer: pieces with scores and kinds, the trainer's
settings and the normaliser's.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Stands for a space inside pieces.
SPACE = "▁"


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at : at + size]
            at += size


@dataclass(frozen=True)
class PieceModel:
    """Pieces in id order with scores and kinds, and the settings that matter for encoding."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    unigram: bool
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    trim_spaces: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        with open(path, "rb") as f:
            parts = list(_fields(f.read()))
        rows = [dict(_fields(body)) for number, body in parts if number == 1]
        trainer = {k: v for number, body in parts if number == 2 for k, v in _fields(body)}
        normaliser = {k: v for number, body in parts if number == 3 for k, v in _fields(body)}
        return cls(
            [r[1].decode() for r in rows],
            [struct.unpack("<f", r[2])[0] if 2 in r else 0.0 for r in rows],
            [r.get(3, NORMAL) for r in rows],
            unigram=trainer.get(3, 1) == 1,
            byte_fallback=bool(trainer.get(35, 0)),
            charsmap=normaliser.get(2, b""),
            dummy_prefix=bool(normaliser.get(3, 1)),
            trim_spaces=bool(normaliser.get(4, 1)),
        )

    @property
    def unknown(self) -> int:
        return self.kinds.index(UNKNOWN)

    def splits_at_spaces(self) -> bool:
        """Whether no piece runs on into a next word, so that words can be encoded one by one."""
        return not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, k in zip(self.pieces, self.kinds) if k in (NORMAL, USER))

    def prepare(self, text: str) -> str:
        """The text as pieces write it, for models that leave characters as they are."""
        if self.charsmap:
            from tokenizers import normalizers

            text = normalizers.Precompiled(self.charsmap).normalize_str(text)
        if self.trim_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        return ((" " if self.dummy_prefix and text else "") + text).replace(" ", SPACE)


_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def words_of(prepared: str) -> list[str]:
    """Cut a prepared text into words, each with the spaces before it."""
    if SPACE * 2 in prepared:
        return _WORD.findall(prepared)
    # Single spaces are the usual case, and splitting there is faster.
    first, *rest = prepared.split(SPACE)
    words = [SPACE + word for word in rest]
    return [first, *words] if first else words
