"""Pack tokenised texts into training sequences of fixed length.

Texts longer than a sequence are first cut into full ones. What remains is
packed best-fit decreasing: pieces from long to short, each into the open
sequence that it fills most tightly, found by a tree over the remaining
capacities. Every task packs the texts that it reads, a bounded number of
tokens at a time, and takes the sequences that stay emptiest into its next
round; tokens are never shuffled.

Rules: a null text counts as empty; an empty text still has its end token. A
null or repeated id is carried through. An empty table gives no pieces. Other
columns, whatever their names, are not read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.runtime import ship_package

#: Tokens that a task holds before it packs them.
ROUND_TOKENS = 4_000_000
#: Sequences taken into the next round.
CARRIED = 64
#: How byte-level vocabularies split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def byte_encoder(path: str):
    """A fast encoder with the vocabulary of a byte-level BPE tokenizer file.

    The ids are those of the ``tokenizers`` library with its default
    settings, as tests check: an added token's string in a text gives its id.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    added = {token["content"]: token["id"] for token in stored["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in word): i for word, i in stored["model"]["vocab"].items() if word not in added and all(c in letters for c in word)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class OpenSequences:
    """Open sequences by remaining capacity, with a tree that finds the tightest one that still fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, capacity: int) -> None:
        if capacity:
            self.open[capacity].append(sequence)
            self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least capacity of at least ``length``, and that capacity."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.open[capacity].pop(), capacity


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Pack pieces of the given lengths (each at most ``size``): the pieces of every sequence, in order."""
    tree, sequences = OpenSequences(size), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if found := tree.take(lengths[piece]):
            at, room = found
        else:
            at, room = len(sequences), size
            sequences.append([])
        sequences[at].append(piece)
        tree.put(at, room - lengths[piece])
    return sequences


def _pack(path: str, end: int, size: int):
    def batch_of(sequences: list[list[tuple]], first: int) -> pa.RecordBatch:
        rows = []
        for k, pieces in enumerate(sequences):
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), ids.tobytes(), total, first + k, offset))
                offset += len(ids)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in PIECES.split(", ")])

    def packed(waiting: list[tuple]) -> list[list[tuple]]:
        return [[waiting[i] for i in s] for s in best_fit([len(p[2]) for p in waiting], size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(path)
        sequence = TaskContext.get().partitionId() << 33
        full: list[list[tuple]] = []
        waiting: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end).astype("<u4")
                doc, total = doc.as_py(), len(ids)
                whole = total - total % size
                full += [[(doc, i, ids[i : i + size], total)] for i in range(0, whole, size)]
                if whole < total:
                    waiting.append((doc, whole, ids[whole:], total))
                held += total
                if held >= ROUND_TOKENS:
                    done = sorted(packed(waiting), key=lambda s: -sum(len(p[2]) for p in s))
                    waiting = [p for s in done[max(0, len(done) - CARRIED) :] for p in s]
                    full += done[: max(0, len(done) - CARRIED)]
                    if full:
                        yield batch_of(full, sequence)
                    sequence += len(full)
                    full, held = [], sum(len(p[2]) for p in waiting)
        full += packed(waiting)
        if full:
            yield batch_of(full, sequence)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 1, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise and pack ``docs``; one row per piece of a text.

    ``tokenizer`` is the path of a byte-level BPE file that every executor
    can read; ``end`` is the id put after each text. Columns: ``key``,
    ``start`` and ``length`` in the text's tokens, ``ids`` (little-endian
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Sequences are filled up with padding to ``size`` when they are read.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t"))
    return plain.mapInArrow(_pack(tokenizer, end, size), PIECES).withColumnRenamed("id", key)
