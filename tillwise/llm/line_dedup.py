"""Drop lines that nearly repeat anywhere in a corpus.

Each distinct line is the set of its five-character shingles, one from every
position. MinHash signatures of the sets are cut into bands, and lines that
agree on a band share a bucket. Buckets hold no text, only a bit sketch of each
line, which rules out most pairs and never a linked one. Lines whose sketches
are close form families. The text of each goes to its family once, where the
exact Jaccard index decides which lines are linked. Linked lines form
components, and the first line of each stays: that of the smallest document
id, then the earliest.

Every value of a signature comes from a hash function of its own, so with
twelve bands of four values, lines at the wanted likeness of 0.8 share a
bucket with a probability of 0.998, however short they are.

Buckets that hold the same lines are compared once. Lines that are known to be
connected are not compared again, so a group of copies costs one comparison
per copy. Very large buckets and families are cut into pieces, each compared
with itself and with every other piece.

Rules: blank lines always stay. A line of up to five characters is a single
shingle, so it goes only if it is repeated as it is, but for case. Null texts
stay null. Rows with a null id keep their text; rows that share an id count
as one document, so their lines do not repeat each other. An empty table
gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import bitmaps
from tillwise.llm.components import connected_components
from tillwise.llm.words import mix
from tillwise.runtime import ship_package
from tillwise.sources.tables import materialize

#: Characters of a shingle.
WIDTH = 5
#: Linked lines share this share of their shingles, in percent.
PERCENT = 80
BANDS, BAND_VALUES = 12, 4
#: Lines and shingles of a piece of a bucket or family; two pieces are compared at a time.
PIECE_LINES, PIECE_SHINGLES = 20_000, 4_000_000
#: Words of 64 bits in a line's sketch, in buckets and where the texts are at hand; powers of two.
SKETCH_WORDS, WIDE_SKETCH_WORDS = 8, 64
#: Characters treated at once; a longer line is still treated whole.
RUN_CHARS = 1 << 20
# Line numbers within a run take the upper 16 bits of a key, hashes the rest.
_RUN_LINES, _HASH_BITS = (1 << 16) - 1, np.uint64(48)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.Generator(np.random.PCG64(48))
_FLIPS, _FACTORS = (_rng.integers(0, 2**32, (BANDS, BAND_VALUES), dtype=np.uint32) for _ in range(2))
_FACTORS |= np.uint32(1)


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed distinct shingles of all lines, those of each sorted, and where each line's begin."""
    sizes = np.array([len(line) for line in lines]) + WIDTH - 1
    gap = "\0" * (WIDTH - 1)
    codes = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    count = len(codes) - WIDTH + 1
    values = codes[:count].copy()
    for i in range(1, WIDTH):
        values = values * _STEP + codes[i : i + count]
    kept = np.maximum(sizes - 2 * (WIDTH - 1), 1)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = mix(values[(place < np.repeat(kept, sizes))[:count]])
    owner = np.arange(len(lines), dtype=np.uint64) << _HASH_BITS
    keys = np.sort(np.repeat(owner, kept) | (hashes >> np.uint64(16)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys, owner)


def sketches(hashes: np.ndarray, starts: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """For each line, whether an odd number of shingles fell on each bit. Differing bits never outnumber differing shingles."""
    # The upper bits name the word; as hashes are sorted, those of a word follow each other.
    owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(hashes)))
    word = owner * words + (hashes >> (_HASH_BITS - np.uint64(words.bit_length() - 1))).astype(np.int64)
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    bits = np.zeros(len(starts) * words, dtype=np.uint64)
    bits[word[heads]] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), heads)
    return bits.reshape(-1, words)


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One key per line and band of its MinHash signature."""
    short, keys = (hashes >> np.uint64(16)).astype(np.uint32), np.empty((len(starts), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, dtype=np.uint64)
        for flip, factor in zip(_FLIPS[band], _FACTORS[band]):
            key = mix(key * _STEP + np.minimum.reduceat((short ^ flip) * factor, starts))
        keys[:, band] = key
    return keys


def _runs(sizes: np.ndarray) -> Iterator[slice]:
    """Cut rows into runs of limited length and number."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = int(np.searchsorted(ends, ends[first] - sizes[first] + RUN_CHARS, side="right"))
        last = min(max(last, first + 1), first + _RUN_LINES)
        yield slice(first, last)
        first = last


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = batch.column(1).to_pylist()
        for run in _runs(np.array([len(line) for line in lines], dtype=np.int64)):
            hashes, starts = shingles(lines[run])
            keys = band_keys(hashes, starts).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
            sketch = pa.array([row.tobytes() for row in sketches(hashes, starts)], pa.binary())
            columns = [*batch.slice(run.start, len(keys)).columns, pa.array(np.diff(starts, append=len(hashes))), sketch, bands]
            yield pa.RecordBatch.from_arrays(columns, names=["h", "line", "n", "sketch", "bands"])


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several slices of an array, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _exactly(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether the lines of each pair are linked, by their shingles."""

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ones, rank = np.unique(a, return_inverse=True)
        pool = (np.repeat(np.arange(len(ones), dtype=np.uint64), sizes[ones]) << _HASH_BITS) | hashes[_slices(starts[ones], sizes[ones])]
        asked = (np.repeat(rank.astype(np.uint64), sizes[b]) << _HASH_BITS) | hashes[_slices(starts[b], sizes[b])]
        same = pool[np.minimum(np.searchsorted(pool, asked), len(pool) - 1)] == asked
        shared = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[b]) - sizes[b])
        return 100 * shared >= PERCENT * (sizes[a] + sizes[b] - shared)

    return linked


def spanning_links(bucket: np.ndarray, side: np.ndarray, sizes: np.ndarray, sketch: np.ndarray, linked: Callable | None = None) -> np.ndarray:
    """Pairs of linked lines that connect all lines of a bucket which are connected by links.

    ``bucket`` is sorted. Lines of the same ``side`` are compared only where
    it is negative. Without ``linked``, lines with close sketches count as
    linked. In each turn, one line of every bucket is compared with those not
    connected yet: first lines that have just been linked, then any.
    """
    count = len(bucket)
    waiting, found, live = np.ones(count, dtype=bool), [], np.arange(count)
    while len(live):
        heads = np.flatnonzero(np.diff(bucket[live], prepend=bucket[live[0]] - 1))
        members = np.diff(heads, append=len(live))
        one = np.minimum.reduceat(live + count * waiting[live], heads) % count
        waiting[one] = False
        a = turn = np.repeat(one, members)
        free = waiting[live] & ((side[live] != side[a]) | (side[live] < 0))
        free &= 100 * np.minimum(sizes[live], sizes[a]) >= PERCENT * np.maximum(sizes[live], sizes[a])
        a, b = a[free], live[free]
        apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
        near = apart * (100 + PERCENT) <= (sizes[a] + sizes[b]) * (100 - PERCENT)
        a, b = a[near], b[near]
        if len(a) and linked:
            hit = linked(a, b)
            a, b = a[hit], b[hit]
        found.append(np.stack([a, b], axis=1))
        waiting[b] = False
        # A line leaves after its turn, a bucket once none of its lines waits.
        live = live[np.repeat(np.logical_or.reduceat(waiting[live], heads), members) & (live != turn)]
    return np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)


def text_links(lines: list[str], bucket: np.ndarray, side: np.ndarray) -> np.ndarray:
    """``spanning_links`` by the exact Jaccard index of the lines."""
    hashes, starts = shingles(lines)
    sizes = np.diff(starts, append=len(hashes))
    return spanning_links(bucket, side, sizes, sketches(hashes, starts, WIDE_SKETCH_WORDS), _exactly(hashes, starts, sizes))


def _links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Links within the whole buckets that ``rows`` holds, by the column ``line`` or else by ``sketch``."""
    names, sizes = rows.column("bucket").to_numpy(), rows.column("n").to_numpy()
    heads = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    bucket = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(names)))
    ids, side = rows.column("h").to_numpy(), rows.column("side").to_numpy()
    held, ends, first = np.cumsum(np.add.reduceat(sizes, heads)), np.append(heads[1:], len(names)), 0
    while first < len(heads):
        before = held[first - 1] if first else 0
        last = min(np.searchsorted(held, before + RUN_CHARS, side="right"), np.searchsorted(ends, heads[first] + _RUN_LINES, side="right"))
        last = max(int(last), first + 1)
        part = slice(int(heads[first]), int(ends[last - 1]))
        shown = rows.slice(part.start, part.stop - part.start)
        if "line" in rows.column_names:
            pairs = text_links(shown.column("line").to_pylist(), bucket[part], side[part])
        else:
            sketch = np.frombuffer(b"".join(shown.column("sketch").to_pylist()), dtype=np.uint64).reshape(-1, SKETCH_WORDS)
            pairs = spanning_links(bucket[part], side[part], sizes[part], sketch)
        ends_of = ids[part][pairs]
        yield pa.RecordBatch.from_arrays([pa.array(ends_of[:, 0]), pa.array(ends_of[:, 1])], names=["a", "b"])
        first = last


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within buckets; the rows of a bucket follow each other."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < 4 * RUN_CHARS:
            continue
        rows = pa.Table.from_batches(held)
        names = rows.column("bucket").to_numpy()
        # The last bucket may go on in the next batch.
        whole = int(np.flatnonzero(names != names[-1])[-1]) + 1 if names[0] != names[-1] else 0
        if whole:
            yield from _links(rows.slice(0, whole))
        held, size = rows.slice(whole).to_batches(), 0
    if sum(len(b) for b in held):
        yield from _links(pa.Table.from_batches(held))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: document, place, text in lower case and its hash."""
    split = docs.where(F.col("id").isNotNull() & F.col("t").isNotNull()).select("id", F.posexplode(F.split("t", "\n")).alias("place", "line"))
    return split.where(F.col("line").rlike(r"\S")).withColumn("line", F.lower("line")).withColumn("h", F.xxhash64("line"))


def _pieces() -> Column:
    """Into how many pieces a group of ``lines`` lines with ``shingles`` shingles is cut."""
    wanted = F.ceil(F.greatest(F.col("lines") / PIECE_LINES, F.col("shingles") / PIECE_SHINGLES))
    return F.least(wanted, F.col("lines")).cast("int").alias("pieces")


def _linked_within(rows: DataFrame, group: str, shown: str, label: str) -> DataFrame:
    """Links between the lines of each group, which is cut into ``pieces``."""
    dealt = rows.withColumn("piece", F.pmod(F.xxhash64("h"), F.col("pieces")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    pair = F.xxhash64(group, F.least("piece", "other"), F.greatest("piece", "other"))
    bucket = F.when(F.col("pieces") == 1, F.col(group)).otherwise(pair).alias("bucket")
    side = F.when(F.col("piece") == F.col("other"), -1).otherwise(F.col("piece")).alias("side")
    dealt = dealt.select(bucket, "h", side, "n", shown).repartition("bucket").sortWithinPartitions("bucket")
    return materialize(dealt.mapInArrow(_compare, "a long, b long"), label)


def _held(rows: DataFrame, name: str, table: DataFrame) -> DataFrame:
    """``rows`` joined with ``table`` on ``name``; a filter of bounded size keeps most others out of the shuffle."""
    bits = bitmaps.filter_bits(table.count())
    return bitmaps.might_hold(rows, name, bitmaps.filter_of(table, name, bits), bits, "met").where("met").drop("met").join(table, name)


def _line_links(lines: DataFrame) -> DataFrame:
    """Links (``a`` and ``b``, hashes of lines) that connect all lines of each component."""
    distinct = lines.groupBy("h").agg(F.first("line").alias("line"))
    signed = materialize(distinct.mapInArrow(_sign, "h long, line string, n long, sketch binary, bands array<long>"), "line_signatures", "zstd")
    banded = signed.select(F.explode("bands").alias("band"), "h", "n")
    shared = materialize(banded.groupBy("band").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1).select("band"), "shared_bands")
    bits = bitmaps.filter_bits(shared.count())
    met = bitmaps.might_hold(banded, "band", bitmaps.filter_of(shared, "band", bits), bits, "met").where("met")
    buckets = met.groupBy("band").agg(F.count(F.lit(1)).alias("lines"), F.bit_xor("h").alias("all"), F.min("h").alias("low"), F.sum("n").alias("shingles"))
    # Near copies agree on many bands; of the buckets with the same lines one is enough.
    needed = buckets.where(F.col("lines") > 1).groupBy("all", "low", "lines", "shingles").agg(F.min("band").alias("band"))
    needed = materialize(needed.select("band", _pieces()), "line_buckets")
    close = _linked_within(_held(signed.select(F.explode("bands").alias("band"), "h", "n", "sketch"), "band", needed), "band", "sketch", "close_lines")
    families = connected_components(close).select(F.col("node").alias("h"), F.col("component").alias("family"))
    families = materialize(families.union(families.select("family", "family").distinct()), "line_families")
    sizes = _held(signed.select("h", "n"), "h", families).groupBy("family").agg(F.count(F.lit(1)).alias("lines"), F.sum("n").alias("shingles"))
    large = materialize(sizes.select("family", _pieces()).where(F.col("pieces") > 1), "large_families")
    texts = _held(signed.select("h", "n", "line"), "h", families).join(large, "family", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    return _linked_within(texts, "family", "line", "line_links")


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The lines to drop: ``id`` and ``place`` (from 0) of every line that is not the first of its component."""
    ship_package(docs.sparkSession)
    lines = _lines(docs.select(F.col(key).alias("id"), F.col(text).alias("t")))
    parts = connected_components(_line_links(lines)).withColumnRenamed("node", "h")
    owned = materialize(lines.select("id", "place", "h").join(parts, "h", "left").select("id", "place", F.coalesce("component", "h").alias("part")), "line_parts")
    firsts = owned.groupBy("part").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("size"))
    repeated = materialize(firsts.where(F.col("size") > 1).select("part", "first"), "repeated_lines")
    return owned.join(repeated, "part").where(F.struct("id", "place") != F.col("first")).select("id", "place").distinct()


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", count: str = "lines_dropped") -> DataFrame:
    """``docs`` without the repeated lines; the column ``count`` tells how many each text lost."""
    gone = materialize(repeated_lines(docs, text, key).groupBy("id").agg(F.collect_set("place").alias("places")), "dropped_lines")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    rows = rows.withColumn("h", F.xxhash64(F.col("doc").getField(key)))
    bits = bitmaps.filter_bits(gone.count())
    checked = bitmaps.might_hold(rows, "h", bitmaps.filter_of(gone.select(F.xxhash64("id").alias("h")), "h", bits), bits, "near")
    changed = checked.where("near").select("doc").join(gone, F.col("doc").getField(key) == F.col("id"), "left")
    lines = F.split(F.col("doc").getField(text), "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("places", i)), "\n")
    shorter = changed.select("doc", F.when(F.col("places").isNull(), F.col("doc").getField(text)).otherwise(kept).alias("_t"), F.coalesce(F.size("places"), F.lit(0)).alias("_n"))
    same = checked.where(~F.col("near")).select("doc", F.col("doc").getField(text).alias("_t"), F.lit(0).alias("_n"))
    columns = [F.col("_t").alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns if c != count]
    return same.union(shorter).select(*columns, F.greatest(F.col("_n"), F.lit(0)).alias(count))
