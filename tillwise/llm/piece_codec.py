"""Encode and decode texts with a SentencePiece model on the ``tokenizers`` library.

The model file is read directly: its scores or merges, its normaliser, the
mark for spaces and the fallback to bytes are rebuilt for the other library.
Pieces never run on into a next word, so every distinct word of a batch is
encoded once, in multithreaded batches, and texts are put together from
them. Results can be checked against the SentencePiece library.

Rules: null texts give null ids, and null ids a null text; empty texts have no
ids. All rows and columns stay, repeated ones too. An empty table gives an
empty table.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwise.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE, UNKNOWN, USER, PieceModel, words_of
from tillwise.runtime import ship_package

#: Encoded words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """All ways to put a piece together from two others, best pieces first."""
    usable = {p: i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k in (NORMAL, USER)}
    order = sorted(usable, key=lambda p: (-model.scores[usable[p]], usable[p]))
    return [(p[:i], p[i:]) for p in order for i in range(1, len(p)) if p[:i] in usable and p[i:] in usable]


class PieceCodec:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models

        self.model = PieceModel.read(path)
        if not self.model.splits_at_spaces():
            raise ValueError("pieces of this model run across spaces")
        unknown = self.model.unknown
        if self.model.unigram:
            inner = models.Unigram(list(zip(self.model.pieces, self.model.scores)), unknown, self.model.byte_fallback)
        else:
            ids = {p: i for i, p in enumerate(self.model.pieces)}
            inner = models.BPE(ids, _merges(self.model), unk_token=self.model.pieces[unknown], fuse_unk=True, byte_fallback=self.model.byte_fallback)
        self.tokenizer = Tokenizer(inner)
        self.known: dict[str, bytes] = {}
        self.bytes = [self._bytes(p, k) for p, k in zip(self.model.pieces, self.model.kinds)]

    @staticmethod
    def _bytes(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:-1], 16)])
        return b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(SPACE, " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [words_of(self.model.prepare(t)) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = list(set().union(*split).difference(self.known))
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = array("i", found.ids).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each row of ids, without the space that the model puts before it."""
        texts = [b"".join([self.bytes[i] for i in row.tolist()]).decode(errors="replace") for row in ids]
        return [t[1:] if self.model.dummy_prefix and t[:1] == " " else t for t in texts]


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_texts(docs: DataFrame, model: str, text: str = "text", ids: str = "ids", checked: str | None = None) -> DataFrame:
    """Add the column ``ids`` (little-endian 32-bit) to ``docs``.

    With ``checked``, a boolean column of that name tells whether the
    SentencePiece library gives the same ids and whether decoding gives the
    text back.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(ids, *([checked] if checked else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        if checked:
            import sentencepiece

            other = sentencepiece.SentencePieceProcessor(model_file=model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = rows.column(rows.schema.get_field_index(text)).to_pylist()
                found = codec.encode([t or "" for t in texts])
                columns = [*rows.columns, pa.array([None if t is None else f.tobytes() for t, f in zip(texts, found)], pa.binary())]
                if checked:
                    same = [a.tolist() == b for a, b in zip(found, other.encode([t or "" for t in texts], num_threads=1))]
                    back = [a == (b or "") for a, b in zip(codec.decode(found), texts)]
                    columns.append(pa.array([a and b for a, b in zip(same, back)]))
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, ids, *([checked] if checked else [])])

    schema = StructType([*docs.schema.fields]).add(ids, "binary")
    return docs.mapInArrow(run, schema.add(checked, "boolean") if checked else schema)


def decode_texts(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text`` with the decoded ``ids``."""
    ship_package(encoded.sparkSession)
    encoded = encoded.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            rows = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            texts = codec.decode([np.frombuffer(r or b"", dtype=np.int32) for r in rows])
            column = pa.array([None if r is None else t for r, t in zip(rows, texts)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, text])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields]).add(text, "string"))
