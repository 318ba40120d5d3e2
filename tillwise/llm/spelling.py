"""Group the spelling variants of a corpus's vocabulary.

Two words are near if one letter inserted, deleted or replaced turns one into
the other. The frequent one of two near words is the form of the rare one.

Near words share their first or their last half, so each half is a block in
which words meet. A block is a sorted list. It is scanned once for all words
asked about: the rows of their edit matrices, three cells wide, are kept for
every letter of the current entry, and the next entry starts from the last
letter that both share. Words more than one edit away from a prefix are not
carried on, and a prefix that no word is near to rules out its whole range.

Rules: letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z count in lower
case. Null texts have no words. An empty table gives an empty table. A block
holds words of two adjacent lengths that agree in half of their letters, so
it never grows with the number of texts, only with the variety of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.runtime import ship_package
from tillwise.sources.tables import materialize

#: Shorter words are left out: too many of them are one edit apart by chance.
MIN_LETTERS = 6
#: Rarer words are left out.
MIN_COUNT = 5
#: A form occurs at least so many times as often as its variant.
FORM_RATIO = 5
#: Distinct words counted in a task before they are passed on.
COUNTED_AT_ONCE = 500_000

# Latin-1 has one byte per letter: letters stay, A-Z get small, all else is a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of letters of a text in UTF-8, A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).decode("latin-1").encode().split()


def _count_words(min_letters: int):
    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update([w for w in letter_runs(text.as_py()) if len(w) >= min_letters])
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return run


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The vocabulary of a text column: ``word`` and its occurrences ``n``."""
    ship_package(docs.sparkSession)
    counted = docs.select(F.col(text).alias("t")).mapInArrow(_count_words(min_letters), "word string, n long")
    totals = counted.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") >= min_count)


def near_entries(letters: np.ndarray, sizes: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Scan a sorted list for entries one edit away from the asked ones.

    ``letters`` holds the code points of one distinct entry per row, padded
    with zeros, and ``sizes`` their lengths; ``asked`` are places of entries
    that all have the same length, the smallest in the list. Yields the place
    of an entry and the asked places that are near it.
    """
    width = int(sizes[asked[0]])
    text = np.zeros((len(asked), width + 3), letters.dtype)
    text[:, 1 : width + 1] = letters[asked, :width]
    same = np.minimum.accumulate(letters[1:] == letters[:-1], axis=1).sum(axis=1)
    shared = [0, *np.minimum(same, sizes[:-1]).tolist()]
    # Cells of a row: the asked word one letter behind the entry, level with it, one letter ahead.
    far, none, one = (np.full(len(asked), v, np.int8) for v in (9, 0, 1))
    rows, ruled_out = [(np.arange(len(asked)), far, none, one)], len(letters[0]) + 1
    for i, size in enumerate(sizes.tolist()):
        if shared[i] >= ruled_out:
            continue
        del rows[shared[i] + 1 :]
        ruled_out = len(letters[0]) + 1
        for d in range(shared[i], size):
            who, behind, level, ahead = rows[-1]
            differs = (text[who, d : d + 3] != letters[i, d]).view(np.int8)
            behind, old = np.minimum(behind + differs[:, 0], level + 1), level
            level = np.minimum(np.minimum(old + differs[:, 1], ahead + 1), behind + 1)
            ahead = np.minimum(ahead + differs[:, 2], level + 1)
            left = np.flatnonzero(np.minimum(np.minimum(behind, level), ahead) < 2)
            if not len(left):
                ruled_out = d + 1
                break
            rows.append((who[left], behind[left], level[left], ahead[left]))
        else:
            who, behind, level, _ = rows[-1]
            found = who[(level if size == width else behind) == 1]
            if len(found):
                yield i, asked[found]


def _near_words(words: list[str], tails: list[str], counts: list[int], longer: np.ndarray, by_end: bool) -> Iterator[tuple[str, int, str, int]]:
    """Per word of a block with near words: the word, how many there are, the most frequent one and its count."""
    asked = np.flatnonzero(~longer)
    if len(words) < 2 or not len(asked):
        return
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    rank, near, best = np.empty(len(words), np.int64), np.zeros(len(words), np.int64), np.full(len(words), len(words))
    rank[order] = np.arange(len(words))
    half = len(words[asked[0]]) // 2
    # Words that agree in both halves have met by their first one already.
    starts = np.unique([w[:half] for w in words], return_inverse=True)[1] if by_end else None
    letters = np.array(tails).view(np.uint32).reshape(len(words), -1)
    for i, who in near_entries(letters, np.array([len(t) for t in tails]), asked):
        if starts is not None:
            who = who[starts[who] != starts[i]]
            if not len(who):
                continue
        near[i] += len(who)
        best[i] = min(best[i], rank[who].min())
        if longer[i]:
            # Entries of the asked length are asked about themselves, longer ones are not.
            near[who] += 1
            best[who] = np.minimum(best[who], rank[i])
    for i in np.flatnonzero(near).tolist():
        form = order[best[i]]
        yield words[i], int(near[i]), words[form], counts[form]


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each block of rows sorted by ``block`` and ``tail``; a block may go on in the next batch."""
    names = ["word", "n_near", "near_word", "near_n"]

    def scan(parts: list[pa.RecordBatch]) -> Iterator[tuple[str, int, str, int]]:
        if sum(map(len, parts)) > 1:
            rows = pa.Table.from_batches(parts).to_pydict()
            yield from _near_words(rows["word"], rows["tail"], rows["n"], np.array(rows["longer"]), rows["block"][0].startswith("<"))

    held, key = [], None
    for batch in batches:
        found, blocks = [], batch.column(0)
        if not len(blocks):
            continue
        cuts = np.flatnonzero(pc.not_equal(blocks[1:], blocks[:-1]).to_numpy(zero_copy_only=False)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(blocks)]):
            if blocks[start].as_py() != key:
                found += scan(held)
                held, key = [], blocks[start].as_py()
            held.append(batch.slice(start, end - start))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)
    found = list(scan(held))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Per word with near words: their number ``n_near``, the most frequent one ``near_word`` and its count ``near_n``.

    ``words`` has distinct words of ``min_letters`` or more with their counts ``n``.
    """
    ship_package(words.sparkSession)
    # A word meets those of its own length, and as the longer or the shorter one those next to it.
    sized = words.withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True))))
    sized = sized.withColumn("m", F.length("word") - F.col("longer").cast("int")).where(F.col("m") >= min_letters)
    half, cut = F.floor(F.col("m") / 2).cast("int"), lambda start, size: F.substring("word", start, size)
    rest = F.col("m") - half
    name = lambda side, part: F.concat(F.lit(side), "m", F.lit(":"), part).alias("block")
    before = F.length("word") - rest
    blocks = F.array(
        F.struct(name(">", cut(F.lit(1), half)), cut(half + 1, F.length("word")).alias("tail")),
        F.struct(name("<", cut(before + 1, rest)), F.reverse(cut(F.lit(1), before)).alias("tail")),
    )
    dealt = sized.select(F.explode(blocks).alias("b"), "word", "n", "longer").select("b.block", "b.tail", "word", "n", "longer")
    scanned = dealt.repartition("block").sortWithinPartitions("block", "tail").mapInArrow(
        _scan_blocks, "word string, n_near long, near_word string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("low"), "near_word")).alias("best")
    return scanned.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near_word").alias("near_word"), (-F.col("best.low")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to, from rows of ``word`` and ``form``.

    Each step doubles the way covered. Counts grow along it, so it has an end.
    """
    ways = materialize(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        ways = longer.select("word", "root")


def group_spellings(words: DataFrame, min_letters: int = MIN_LETTERS, ratio: int = FORM_RATIO) -> DataFrame:
    """The form and the root of every word of a vocabulary (``word``, ``n``).

    Adds ``n_near``, the number of near words; ``form``, the most frequent
    near word (ties: the first in code-point order) if it occurs at least
    ``ratio`` times as often, and its count ``form_n``; ``root``, the word at
    the end of the chain of forms, or the word itself.
    """
    words = materialize(words.select("word", "n"), "vocabulary")
    frequent: Column = F.col("near_n") >= F.col("n") * ratio
    found = words.join(near_words(words, min_letters), "word", "left").select(
        "word",
        F.when(frequent, F.col("near_word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("near_n")).alias("form_n"),
    )
    found = materialize(found, "near_words")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
