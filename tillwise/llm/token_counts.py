"""Count the tokens of texts under a unigram vocabulary without building them.

An Aho-Corasick automaton lists all pieces that occur in a word, by their
end. Going through the ends, only the best score and the number of pieces of
its segmentation are kept for each position. Ties follow the tokenizer: of
equally good segmentations the one whose last piece starts first wins.
Characters that no piece covers count as their bytes, or, without byte
pieces, as one token for each unbroken row of them.

The scores are those in the model file; a file trained by merging has its
pieces' ranks there, which are used in the same way.

Rules: null and empty texts have no tokens. All rows stay; a null id is
carried through. An empty table gives an empty table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwise.llm.piece_model import BYTE, NORMAL, USER, PieceModel, words_of
from tillwise.runtime import ship_package

#: Counted words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: How far the score of an uncovered character lies under the lowest piece.
UNKNOWN_PENALTY = 10.0


class TokenCounter:
    """Counts tokens of texts; words are counted once and remembered."""

    def __init__(self, model: PieceModel):
        self.model = model
        usable = [(p, s) for p, s, k in zip(model.pieces, model.scores, model.kinds) if k in (NORMAL, USER)]
        self.automaton = ahocorasick.Automaton()
        for piece, score in usable:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(model.scores) - UNKNOWN_PENALTY
        self.bytes = model.byte_fallback and BYTE in model.kinds
        self.whole = not model.splits_at_spaces()
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of the best segmentation of a prepared word."""
        size = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        score, count, open_row = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            matches = ends[end - 1]
            best = None
            for length, own in sorted(matches, reverse=True):
                total = score[end - length] + own
                if best is None or total > best:
                    best, tokens, row = total, count[end - length] + 1, False
            if not any(length == 1 for length, _ in matches):
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    width = len(word[end - 1].encode()) if self.bytes else int(not open_row[end - 1])
                    best, tokens, row = total, count[end - 1] + width, True
            score[end], count[end], open_row[end] = best, tokens, row
        return count[size]

    def count(self, text: str) -> int:
        prepared = self.model.prepare(text)
        words = Counter([prepared] if self.whole and prepared else words_of(prepared))
        for word in words:
            if word not in self.known:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known = {}
                self.known[word] = self.count_word(word)
        return sum([self.known[w] * n if w in self.known else self.count_word(w) * n for w, n in words.items()])


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(PieceModel.read(path))


def count_tokens(docs: DataFrame, model: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the column ``name``, the number of tokens of each text, to all rows and columns of ``docs``."""
    ship_package(docs.sparkSession)
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(batch.schema.get_field_index(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(name, "long"))
