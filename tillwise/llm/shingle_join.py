"""Similarity join of texts by the Jaccard index of their word shingles, exact at any size.

Small sets and large sets are treated differently, whichever costs less:

* Two linked sets share most of their shingles, so a **small** set lists the
  hashes of all subsets that a partner can share with it. Linked sets have
  one of them in common.
* A **large** set would have too many subsets. Its shingles are dealt into
  blocks by hash, more blocks than linked sets can differ in, so linked sets
  agree on a whole block. Inverted lists over the blocks are scanned instead.

``light_limit`` finds the size at which lists become cheaper. Sets that
share a key form a family. Each family is compared in one task, or block by
block if it is large; there a bit sketch rules out most pairs and the
shingles themselves decide. A comparison ends as soon as two texts are known
to be connected, so a group of copies costs one link per copy, not one per
pair.

Rules: a null or blank text has no shingles and links with nothing; rows with
equal texts are always linked (unless blank); a null id keeps its row but
takes part in no links. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, comb, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import bitmaps
from tillwise.llm.components import connected_components
from tillwise.llm.words import mix, shingle_hashes, text_runs, word_hashes
from tillwise.runtime import ship_package
from tillwise.sources.tables import materialize

#: Cost of one entry in an inverted list, in subset hashes: a list hit moves and compares a whole set.
LIST_ENTRY_COST = 64
#: Shingles compared in one task; larger families are cut into pieces that are compared pair by pair.
TASK_SHINGLES = 8_000_000
#: Sketches compared in one task; larger families are cut likewise.
TASK_SKETCHES = 20_000
_SKETCH_WORDS = 64
_SUBSET = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Likeness:
    """Texts link when ``100 * shared >= percent * united`` over their shingles of ``width`` words."""

    width: int = 5
    percent: int = 80

    def links(self, shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (a + b - shared)

    def largest_partner(self, n: int) -> int:
        return 100 * n // self.percent

    def difference(self, a, b):
        """The most shingles that linked sets of these sizes can have apart."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def spare(self, n: int) -> int:
        """The most shingles of a set of size ``n`` that a linked set can lack."""
        return n * (100 - self.percent) // 100

    def subsets(self, n: int) -> int:
        return sum(comb(n, d) for d in range(self.spare(n) + 1))

    def blocks(self, largest: int) -> tuple[int, int]:
        """Blocks for pairs whose smaller set has at most ``largest`` shingles, and how many of them are spare.

        Linked sets agree on at least one block more than the spare ones,
        which make up for blocks that happen to be empty.
        """
        apart, smallest = self.difference(largest, self.largest_partner(largest)), largest * self.percent / 100
        spare = 1
        for _ in range(4):
            count = apart + 1 + spare
            empty = count * exp(-smallest / count)
            spare = max(1, ceil(empty + 4 * sqrt(empty)))
        return apart + 1 + spare, spare


@lru_cache(maxsize=16)
def light_limit(like: Likeness, list_entry_cost: int = LIST_ENTRY_COST) -> int:
    """The largest size at which listing subsets costs no more than scanning inverted lists, two per block."""
    n = 1
    while like.spare(n + 1) <= 2 and like.subsets(n + 1) <= 2 * like.blocks(n + 1)[0] * list_entry_cost:
        n += 1
    return n


@lru_cache(maxsize=16)
def size_classes(like: Likeness, list_entry_cost: int = LIST_ENTRY_COST) -> np.ndarray:
    """Lower ends of the size classes of large sets; linked sets lie in the same class or in adjacent ones."""
    # A large set may link with a small one, so the lists begin at the smallest such partner.
    ends = [-(-(light_limit(like, list_entry_cost) + 1) * like.percent // 100)]
    while ends[-1] < 1 << 40:
        ends.append(like.largest_partner(ends[-1]) + 1)
    return np.array(ends)


def set_keys(shingles: np.ndarray, like: Likeness, list_entry_cost: int = LIST_ENTRY_COST) -> np.ndarray:
    """The keys under which a set (sorted distinct hashes) meets every set that it links with."""
    n, keys = len(shingles), []
    values = mix(shingles + _SUBSET)
    if 0 < n <= light_limit(like, list_entry_cost):
        total = values.sum(dtype=np.uint64, keepdims=True)
        for lacking in range(like.spare(n) + 1):
            if lacking == 0:
                rest = total
            elif lacking == 1:
                rest = total - values
            else:
                i, j = np.triu_indices(n, 1)
                rest = total - values[i] - values[j]
            keys.append(mix(rest + np.uint64(n - lacking)))
    ends = size_classes(like, list_entry_cost)
    if n >= ends[0]:
        own = int(np.searchsorted(ends, n, side="right")) - 1
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
        for kind in {own, max(own - 1, 0)}:
            count, spare = like.blocks(int(ends[kind + 1]) - 1)
            edges = (np.arange(1, count, dtype=np.uint64) * np.uint64(2**64 // count)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
            full = cuts[1:] > cuts[:-1]
            # Blocks that are empty on both sides agree too, so they count where the spare ones do not suffice.
            if count - int(full.sum()) > spare:
                full[:] = True
            names = np.arange(count, dtype=np.uint64) + np.uint64(kind << 32) + np.uint64(1 << 62)
            keys.append(mix(mix(names) + sums[cuts[1:]] - sums[cuts[:-1]])[full])
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, raw, starts in text_runs(texts):
        words, at = word_hashes(raw, starts)
        for i in range(len(at) - 1):
            yield np.unique(shingle_hashes(words[at[i] : at[i + 1]], width))


def _set_id(shingles: np.ndarray) -> np.uint64:
    return mix(mix(shingles + np.uint64(7)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0]


def _index(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_id(s)) for s in _sets(batch.column(1), width)]
            ids = np.array([x[1] for x in sets], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in sets], pa.int64()), pa.array(ids)], names=["id", "n", "set_id"])

    return run


def _keys(like: Likeness):
    """The keys of every set; copies that a task reads give their keys once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = {int(_set_id(s)): s for s in _sets(batch.slice(at, 500).column(0), like.width)}
                found = {i: set_keys(s, like) for i, s in sets.items() if i not in seen}
                seen.update(found)
                if found:
                    ids = np.repeat(np.array(list(found), dtype=np.uint64), [len(k) for k in found.values()])
                    keys = np.concatenate(list(found.values()))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids.view(np.int64))], names=["k", "set_id"])

    return run


def _fetch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sets = list(_sets(rows.column(1), width))
                ids = np.array([_set_id(s) for s in sets], dtype=np.uint64).view(np.int64)
                columns = [rows.column(0), pa.array(ids), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                # Rows that share an id but not the text are not the ones asked for.
                yield pa.RecordBatch.from_arrays(columns, names=["family", "set_id", "n", "held"]).filter(pa.array(ids == rows.column(2).to_numpy()))

    return run


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell of a hash table: whether an odd number of shingles fell there. Differing bits never outnumber differing shingles."""
    cells = np.bincount((shingles & np.uint64(64 * _SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * _SKETCH_WORDS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.uint64)


def spanning_links(sizes: np.ndarray, sketches: np.ndarray, side: np.ndarray | None, like: Likeness, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which are connected by links (between the two sides only, if ``side`` is given).

    Without ``sets``, two sets link unless their sizes or sketches rule it out.
    """
    waiting, found = np.arange(len(sizes)), []
    while len(waiting):
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            one = queue.pop()
            near = 100 * np.minimum(sizes[waiting], sizes[one]) >= like.percent * np.maximum(sizes[waiting], sizes[one])
            if side is not None:
                near &= side[waiting] != side[one]
            at = np.flatnonzero(near)
            apart = np.bitwise_count(sketches[waiting[at]] ^ sketches[one]).sum(axis=1)
            at = at[apart <= like.difference(sizes[waiting[at]], sizes[one])]
            if not len(at):
                continue
            others, linked = waiting[at], np.ones(len(at), dtype=bool)
            if sets is not None:
                pool = np.concatenate([sets[i] for i in others])
                place = np.minimum(np.searchsorted(sets[one], pool), sizes[one] - 1)
                shared = np.add.reduceat((sets[one][place] == pool).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
                linked = like.links(shared, sizes[others], sizes[one])
            found += [(one, int(i)) for i in others[linked]]
            queue += others[linked].tolist()
            waiting = np.delete(waiting, at[linked])
    return found


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                made = [(_set_id(s), _sketch(s).tobytes()) for s in _sets(rows.column(1), width)]
                ids = np.array([m[0] for m in made], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids), pa.array([m[1] for m in made], pa.binary())], names=["id", "set_id", "sketch"])

    return run


def _compare(like: Likeness, exact: bool):
    """Links within a family, by the sets' shingles or, if not ``exact``, all that sketches leave possible."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        left, right = key[1].as_py(), key[2].as_py()
        ids, piece = table.column("set_id").to_numpy(), table.column("piece").to_numpy()
        values = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for chunk in table.column("held").chunks for x in chunk]
        sketches = np.stack([_sketch(v) for v in values] if exact else values)
        links = spanning_links(table.column("n").to_numpy(), sketches, None if left == right else piece, like, values if exact else None)
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    return run


def _links(sets: DataFrame, members: DataFrame, weight: Column, limit: int, like: Likeness, exact: bool) -> DataFrame:
    """Links among ``sets`` (family, set_id, n, held); families of more than ``limit`` by ``weight`` are compared in pieces."""
    weights = members.groupBy("family").agg(F.sum(weight).alias("weight"))
    pieces = F.when(F.col("weight") > limit, (F.col("weight") / F.lit(limit // 2)).cast("int") + 1).otherwise(1)
    dealt = sets.join(weights.select("family", pieces.alias("pieces")), "family")
    dealt = dealt.withColumn("piece", F.pmod(F.xxhash64("set_id"), F.col("pieces")).cast("int"))
    # Every piece meets itself and each other piece once.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        "family", F.least("piece", "other").alias("left"), F.greatest("piece", "other").alias("right"), "set_id", "n", "held", "piece"
    )
    return dealt.groupBy("family", "left", "right").applyInArrow(_compare(like, exact), "a long, b long")


def _texts_of(members: DataFrame, plain: DataFrame) -> DataFrame:
    """The rows of ``plain`` with a member's id, and few others: a filter of bounded size keeps the rest out of shuffles."""
    bits = bitmaps.filter_bits(members.count())
    held = bitmaps.filter_of(members.select(F.xxhash64("id").alias("h")), "h", bits)
    return bitmaps.might_hold(plain.where(F.col("id").isNotNull()).withColumn("h", F.xxhash64("id")), "h", held, bits, "near").where("near").select("id", "t")


def _with_heads(parts: DataFrame) -> DataFrame:
    """Components as set_id and family, their smallest vertices included."""
    return parts.union(parts.select("component", "component").distinct()).toDF("set_id", "family")


def similar_components(docs: DataFrame, text: str = "text", key: str = "doc_id", like: Likeness = Likeness()) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    spark = docs.sparkSession
    ship_package(spark)
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t"))
    index = materialize(plain.mapInArrow(_index(like.width), "id long, n long, set_id long"), "shingle_index")
    # Keys take more room than the texts, so they are computed twice and never stored; the first pass counts bare keys.
    keys = plain.where(F.col("id").isNotNull()).select("t").mapInArrow(_keys(like), "k long, set_id long")
    again = materialize(keys.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("k"), "repeated_keys")
    # Most keys occur once; a filter of bounded size keeps them out of the second pass.
    bits = bitmaps.filter_bits(again.count())
    met = bitmaps.might_hold(keys, "k", bitmaps.filter_of(again, "k", bits), bits, "met").where("met").select("k", "set_id")
    met = materialize(met, "shared_keys")
    hubs = met.groupBy("k").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("top"))
    # Written first, so that the join reads plain shuffles, which adaptive execution splits where a key is hot.
    hubs = materialize(hubs.where(F.col("hub") < F.col("top")).select("k", "hub"), "key_hubs")
    meetings = met.join(hubs, "k").where(F.col("set_id") != F.col("hub")).select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    families = _with_heads(connected_components(meetings))
    # One text stands for all that have the same set.
    first = index.where(F.col("id").isNotNull() & (F.col("n") > 0)).groupBy("set_id").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    members = materialize(first.join(families, "set_id").select("id", "set_id", "n", "family"), "families")
    # Shared passages chain unlike texts together. Small sketches part most of them before any set is sent.
    sketches = _texts_of(members, plain).mapInArrow(_sketches(like.width), "id long, set_id long, sketch binary")
    sketched = sketches.join(members, ["id", "set_id"]).select("family", "set_id", "n", F.col("sketch").alias("held"))
    likely = _with_heads(connected_components(_links(sketched, members, F.lit(1), TASK_SKETCHES, like, exact=False)))
    members = materialize(members.drop("family").join(likely, "set_id"), "likely_families")
    texts = _texts_of(members, plain).join(members, "id").select("family", "t", F.col("set_id").alias("wanted"))
    sets = texts.mapInArrow(_fetch(like.width), "family long, set_id long, n long, held binary")
    links = _links(sets, members, F.col("n"), TASK_SHINGLES, like, exact=True)
    parts = connected_components(links)
    rows = index.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").select("id", "n", F.coalesce("component", "set_id").alias("part"))
    linked = rows.where(F.col("n") > 0)
    lowest = materialize(linked.groupBy("part").agg(F.min("id").alias("low")), "lowest_ids")
    joined = linked.join(lowest, "part").select("id", "n", F.when(F.col("id").isNotNull(), F.col("low")).alias("low"))
    return joined.union(rows.where(F.col("n") == 0).select("id", "n", "id")).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("low").alias("component_id")
    )


def drop_similar(docs: DataFrame, text: str = "text", key: str = "doc_id", like: Likeness = Likeness()) -> DataFrame:
    """The rows of ``docs`` that stay: of each component the one with the smallest id, and all texts without links.

    Rows with a null id stay. Of rows that share the smallest id all stay.
    """
    parts = similar_components(docs, text, key, like)
    gone = parts.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_gone")).distinct()
    return docs.join(gone, docs[key] == gone["_gone"], "left_anti")
