"""Draw documents so that they resemble a target corpus.

Every word and pair of words of a text falls into one of a fixed number of
buckets. A bucket's gain is the logarithm of how much commoner it is in the
target than in the documents; a document's weight is the mean gain of its
features. Gumbel noise on top turns the highest scores into a random draw.

Corpora repeat many lines, so bucket counts are taken line by line: each
distinct line is counted once and multiplied by its occurrences. Pairs of
words on two sides of a line break are added apart.

Rules: words are runs of digits, letters a-z and all characters beyond ASCII;
A-Z count in lower case, everything else separates. Null texts have no words.
Repeated rows count and are drawn like any others. A null id counts as an
empty one and comes last among ties. Empty tables give empty tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.stats import with_position
from tillwise.runtime import ship_package
from tillwise.sources.tables import materialize

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Texts whose features are held at once.
ROWS_AT_ONCE = 500

_KEPT = {*range(48, 58), *range(97, 123), *range(128, 256)}
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c in _KEPT else 32 for c in range(256))
# The same with line breaks left in place.
_LINES = bytes(10 if c == 10 else _WORDS[c] for c in range(256))


def feature_hashes(words: list[bytes]) -> np.ndarray:
    """CRC-32 of every word and of every pair of adjacent words joined by a space."""
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return np.array([*single, *pairs], dtype=np.int64)


def _count_lines(buckets: int):
    """Sum up bucket counts of (line, occurrences) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                found = [feature_hashes(line.encode().translate(_WORDS).split()) for line in rows.column(0).to_pylist()]
                times = np.repeat(rows.column(1).to_numpy(), [len(f) for f in found])
                np.add.at(total, np.concatenate(found) % buckets, times)
        yield _as_rows(total)

    return run


def _count_breaks(buckets: int):
    """Sum up bucket counts of word pairs that a line break separates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                lines = [line for line in map(bytes.strip, text.as_py().encode().translate(_LINES).split(b"\n")) if line]
                pairs = [a.rsplit(None, 1)[-1] + b" " + b.split(None, 1)[0] for a, b in zip(lines, lines[1:])]
                if pairs:
                    np.add.at(total, np.array(list(map(crc32, pairs)), np.int64) % buckets, 1)
        yield _as_rows(total)

    return run


def _as_rows(total: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts of a column."""
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("t"))
    lines = texts.select(F.explode(F.split("t", "\n")).alias("line")).where("line != ''").groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    parts = lines.mapInArrow(_count_lines(buckets), "bucket long, n long").union(
        texts.where(F.contains("t", F.lit("\n"))).mapInArrow(_count_breaks(buckets), "bucket long, n long")
    )
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much commoner each bucket is in the target, rounded down."""
    s, t, all_s, all_t = source.tolist(), target.tolist(), int(source.sum()), int(target.sum())
    size = len(s)
    gain = lambda a, b: floor(1000 * log((b + 1) * (all_s + size) / ((a + 1) * (all_t + size))))
    return np.array(list(map(gain, s, t)), np.int64)


def _noise(doc_id: int | str | None, seed: int) -> int:
    """Gumbel noise that depends on the seed and the id alone."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((drawn + 0.5) / 2**32)))


def _weigh(gains: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                ids, texts = (column.to_pylist() for column in batch.slice(at, ROWS_AT_ONCE).columns)
                rows = []
                for doc_id, text in zip(ids, texts):
                    words = (text or "").encode().translate(_WORDS).split()
                    found = feature_hashes(words) % len(gains)
                    weight = int(gains[found].sum()) // len(found) if len(found) else 0
                    rows.append((len(words), len(found), weight, weight + _noise(doc_id, seed)))
                names = ["n_words", "n_features", "weight", "score"]
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, ROWS_AT_ONCE), *columns], names=["id", *names])

    return run


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, text: str = "text", key: str = "doc_id", min_words: int = MIN_WORDS
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more, likelier the more they resemble ``target``.

    Returns one row per row of ``docs``: ``key``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``, which is null where a document is not
    drawn. ``target`` has a column of the name ``text``, too.
    """
    gains = bucket_gains(bucket_counts(target, text), bucket_counts(docs, text))
    plain = docs.select(F.col(key).alias("id"), F.col(text).alias("t"))
    id_type = plain.schema["id"].dataType.simpleString()
    weighed = plain.mapInArrow(_weigh(gains, seed), f"id {id_type}, n_words long, n_features long, weight long, score long")
    weighed = materialize(weighed, "weighed_documents")
    able = F.col("n_words") >= min_words
    drawn = weighed.where(able).count() * percent // 100
    ranked = with_position(weighed.where(able), [F.desc("score"), F.asc_nulls_last("id")], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank").cast("long")).alias("rank")
    rest = weighed.where(~able).withColumn("rank", F.lit(None).cast("long"))
    columns = ["n_words", "n_features", "weight", "score"]
    return ranked.select("id", *columns, rank).union(rest.select("id", *columns, "rank")).withColumnRenamed("id", key)
