"""Remove passages that repeat across documents, by hashes of sentence runs.

Every run of ``RUN_SENTENCES`` consecutive sentences is hashed, however short
they are. So that passages of fewer, longer sentences are found too, the
shortest run with at least two sentences and ``RUN_WORDS`` words, or one very
long sentence, is hashed from every sentence on and up to every sentence. Runs
that occur more than once anywhere are repeated; the occurrence in the
smallest document id, then the earliest, is the first. All sentences
that a later occurrence covers are removed. As a run depends only on its own
sentences, the same passage gives the same hashes wherever it stands.

Rules: null texts stay null and empty ones empty. White space and the case of
letters do not matter for equality. A full stop ends a sentence only before
white space, so numbers and addresses stay whole. Rows with a null id keep their
text; rows that share an id count as one document. An empty table gives an
empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import bitmaps
from tillwise.runtime import ship_package
from tillwise.sources.tables import materialize

#: Sentences with words in a run that counts whatever its length.
RUN_SENTENCES = 3
#: Words that a run of at least two sentences must have.
RUN_WORDS = 20
#: A single sentence of so many words is a run by itself.
LONG_SENTENCE = 40

_SENTENCE_END = re.compile(r"(?:[.!?](?=\s|$)|\n)\s*")


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of every sentence; together they cover the text. White space belongs to the sentence before it."""
    ends = [m.end() for m in _SENTENCE_END.finditer(text)]
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return list(zip([0, *ends], ends))


def _shortest_runs(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """From every sentence that has words, the shortest run that is long enough: its start and end."""
    end, held = 0, 0
    for start, size in enumerate(sizes):
        if end <= start:
            end, held = start, 0
        if not size:
            continue
        while end < len(sizes) and (held < RUN_WORDS or end < start + 2) and not (end > start and held >= LONG_SENTENCE):
            held += sizes[end]
            end += 1
        if held >= RUN_WORDS and (end >= start + 2 or held >= LONG_SENTENCE):
            yield start, end
        held -= size


def sentence_runs(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Every run as (first sentence, sentence after the last, hash), in the order of the text."""
    plain = [text[a:b].lower().split() for a, b in spans]
    joined, sizes = [" ".join(words) for words in plain], [len(words) for words in plain]
    filled = [i for i, size in enumerate(sizes) if size]
    runs = {(a, b + 1) for a, b in zip(filled, filled[RUN_SENTENCES - 1 :])}
    runs |= {*_shortest_runs(sizes), *((len(sizes) - b, len(sizes) - a) for a, b in _shortest_runs(sizes[::-1]))}
    return [(a, b, xxhash.xxh3_64_intdigest(" ".join(joined[a:b])) - (1 << 63)) for a, b in sorted(runs)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = []
        for text in batch.column(1):
            text = text.as_py() or ""
            hashes.append([r[2] for r in sentence_runs(text, sentences(text))])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.list_(pa.int64()))], names=["id", "hashes"])


def without_runs(text: str, places: set[int]) -> tuple[str, int]:
    """The text without the sentences of the runs at ``places`` in the list of its runs, and how many those are."""
    spans = sentences(text)
    covered = {i for place, (first, last, _) in enumerate(sentence_runs(text, spans)) if place in places for i in range(first, last)}
    return "".join(text[a:b] for i, (a, b) in enumerate(spans) if i not in covered), len(covered)


def repeated_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each document with repeated runs, ``id`` and ``places``: which of its runs occur earlier."""
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    plain = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("t"))
    runs = materialize(plain.mapInArrow(_runs, f"id {kind}, hashes array<long>"), "sentence_runs")
    each = runs.select("id", F.posexplode("hashes").alias("place", "h"))
    firsts = each.groupBy("h").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("times"))
    repeated = materialize(firsts.where(F.col("times") > 1).select("h", "first"), "repeated_runs")
    later = each.join(repeated, "h").where(F.struct("id", "place") != F.col("first"))
    return later.groupBy("id").agg(F.collect_set("place").alias("places"))


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", count: str = "sentences_removed") -> DataFrame:
    """``docs`` without repeated passages; the column ``count`` tells how many sentences each text lost."""
    gone = materialize(repeated_runs(docs, text, key), "later_runs")
    rows = docs.drop(count).select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != count]).alias("doc"))
    rows = rows.withColumn("h", F.xxhash64(F.col("doc").getField(key)))
    bits = bitmaps.filter_bits(gone.count())
    # Texts without repeated passages are not shuffled.
    checked = bitmaps.might_hold(rows, "h", bitmaps.filter_of(gone.select(F.xxhash64("id").alias("h")), "h", bits), bits, "near")
    changed = checked.where("near").join(gone, F.col("doc").getField(key) == F.col("id"), "left").select("doc.*", F.col("places").alias("_places"))
    same = checked.where(~F.col("near")).select("doc.*", F.lit(0).alias(count))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, last = batch.schema.get_field_index(text), batch.num_columns - 1
            cuts = [(t, 0) if not t or not s else without_runs(t, set(s)) for t, s in zip(batch.column(at).to_pylist(), batch.column(last).to_pylist())]
            batch = batch.set_column(at, batch.schema.field(at), pa.array([c[0] for c in cuts], batch.schema.field(at).type))
            yield batch.set_column(last, count, pa.array([c[1] for c in cuts], pa.int32()))

    return same.union(changed.mapInArrow(cut, same.schema))
