"""Approximate nearest neighbours by an adaptive scan over the dimensions of vectors.

Vectors are dealt to lists around cluster centres; a query looks into the
lists whose centres are nearest. There, vectors are rotated at random and
kept in column blocks. After each block the distance so far is an estimate of
the whole one with a known spread, so a hypothesis test drops most candidates
after a few dimensions. What remains is measured exactly, in double precision
on the original vectors.

Centres and the number of lists to look into are fitted on a bounded sample,
the latter so that queries of the sample find at least ``WANTED_RECALL`` of
their neighbours. Every vector is indexed. Long lists are cut into pieces
that are searched apart.

Rules: vectors that are null, zero or of another length than most, or that
hold null or non-finite components, take no part; neither do those with a
null id. A row never finds rows with its own id. Ties go to the smaller id,
and rows repeated with the same id and vector count once. With fewer than
``k`` candidates all are returned; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.runtime import ship_package
from tillwise.sources.tables import materialize

#: Vectors that the index is fitted on, and queries among them that set how many lists are searched.
FIT_VECTORS = 10_000
FIT_QUERIES = 300
MAX_LISTS = 4096
WANTED_RECALL = 0.98
#: Vectors, or queries, of a list that are searched in one task.
PIECE_ROWS = 4096
#: Standard deviations by which a partial distance must exceed the bound before a candidate is dropped.
CONFIDENCE = 2.5
_BLOCK = 8


@dataclass
class VectorIndex:
    """Random rotation, list centres and the number of lists that a query searches."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """All lists for each vector, nearest centre first."""
        return np.argsort(_distances(vectors, self.centres), axis=1, kind="stable")

    def own_list(self, vectors: np.ndarray) -> np.ndarray:
        return np.argmin(_distances(vectors, self.centres), axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def fit_index(sample: np.ndarray, total: int, k: int = 10, recall: float = WANTED_RECALL, seed: int = 0) -> VectorIndex:
    """Fit on ``sample``, a part of ``total`` vectors."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0].astype(np.float32)
    count = int(np.clip(round(total**0.5), 1, min(MAX_LISTS, len(sample))))
    centres = sample[rng.choice(len(sample), count, replace=False)].astype(np.float32)
    for _ in range(8):
        own = np.argmin(_distances(sample, centres), axis=1)
        sums, sizes = np.zeros_like(centres), np.bincount(own, minlength=count)
        np.add.at(sums, own, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    index = VectorIndex(rotation, centres, count)
    own = index.own_list(sample)
    queries = rng.choice(len(sample), min(FIT_QUERIES, len(sample)), replace=False)
    away = _distances(sample[queries], sample)
    away[np.arange(len(queries)), queries] = np.inf
    near = np.argsort(away, axis=1)[:, : min(k, max(1, len(sample) - 1))]
    place = np.argsort(index.nearest_lists(sample[queries]), axis=1)
    needed = np.sort(np.take_along_axis(place, own[near], axis=1).ravel())
    index.probes = int(needed[min(len(needed) - 1, int(len(needed) * recall))]) + 1
    return index


def search_block(queries: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each query, the positions of vectors that may be among its ``k`` nearest."""
    size = vectors.shape[1]
    turned, asked = vectors @ rotation, queries @ rotation
    cuts = [*range(0, size, _BLOCK), size]
    columns = [np.ascontiguousarray(turned[:, a:b]) for a, b in zip(cuts, cuts[1:])]
    start = min(len(vectors), max(4 * k, 64))
    for query in asked:
        # The first vectors give a bound, which the others are tested against.
        head = ((turned[:start] - query) ** 2).sum(axis=1)
        bound = np.partition(head, k - 1)[k - 1] if start >= k else np.inf
        alive, partial = np.arange(start, len(vectors)), np.zeros(len(vectors) - start, dtype=np.float32)
        for block, a, b in zip(columns, cuts, cuts[1:]):
            partial = partial + ((block[alive] - query[a:b]) ** 2).sum(axis=1)
            limit = bound * (b / size) * (1 + CONFIDENCE / b**0.5) ** 2 if b < size else bound
            stays = partial <= limit * (1 + 1e-4) + 1e-9
            alive, partial = alive[stays], partial[stays]
            if not len(alive):
                break
        found, away = np.concatenate([np.arange(start), alive]), np.concatenate([head, partial])
        if len(found) > k:
            found = found[away <= np.partition(away, k - 1)[k - 1] * (1 + 1e-4) + 1e-9]
        yield found


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), dtype=np.float64).reshape(-1, size)


def _search(rotation: np.ndarray, k: int):
    size = len(rotation)

    def run(key: tuple[pa.Scalar, ...], held: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if held.num_rows and asked.num_rows:
            ids, names = held.column("id").to_numpy(), asked.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, vectors, queries = ids[order], _matrix(held.column("v"), size)[order], _matrix(asked.column("v"), size)
            # A query's own rows are found as well, and do not count.
            own = int(np.unique(ids[np.isin(ids, names)], return_counts=True)[1].max(initial=0))
            for name, query, found in zip(names, queries, search_block(queries.astype(np.float32), vectors.astype(np.float32), rotation, k + own)):
                found = found[ids[found] != name]
                away = np.sqrt(((vectors[found] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[found], away))
                out += [(int(name), int(ids[found[i]]), float(away[i])) for i in best[:k]]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Both frames have the columns ``key`` and ``vector`` (an array of numbers).
    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)

    def valid(df: DataFrame) -> DataFrame:
        plain = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return plain.where(F.col("id").isNotNull() & F.col("v").isNotNull() & usable)

    lengths = valid(vectors).groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    size, total = lengths[0]["size"], lengths[0]["count"]
    rows = valid(vectors).where(F.size("v") == size)
    drawn = rows.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS)
    sample = rows.join(F.broadcast(drawn), "id").distinct().orderBy(F.xxhash64("id"), "id", "v").limit(FIT_VECTORS).toPandas()
    index = fit_index(np.stack(sample["v"].to_numpy()).astype(np.float32), total, k)
    shared = spark.sparkContext.broadcast(index)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Adding zero turns negative zeros into plain ones, so that equal vectors have equal bytes.
            data = np.asarray(batch.column(1).flatten()).reshape(-1, size) + 0.0
            lists = shared.value.own_list(data.astype(np.float32)) if len(data) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.int32()), batch.column(0), pa.array([v.tobytes() for v in data], pa.binary())], names=["list", "id", "v"]
            )

    # Repeated rows go here, or they would take the places of farther neighbours.
    held = materialize(rows.mapInArrow(deal, "list int, id long, v binary").distinct(), "vector_lists")
    counts = np.zeros(len(index.centres), dtype=np.int64)
    for r in held.groupBy("list").count().collect():
        counts[r["list"]] = r["count"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.asarray(batch.column(1).flatten()).reshape(-1, size)
            lists, ids, bodies = [], [], []
            for at in range(0, len(data), 256):
                part = data[at : at + 256]
                for i, near in enumerate(shared.value.nearest_lists(part.astype(np.float32))):
                    # Enough lists to find k others, however short they are.
                    least = int(np.searchsorted(np.cumsum(counts[near]), 4 * k)) + 1
                    chosen = near[: max(shared.value.probes, least)]
                    lists += chosen[counts[chosen] > 0].tolist()
                    hits = int((counts[chosen] > 0).sum())
                    ids += [batch.column(0)[at + i].as_py()] * hits
                    bodies += [part[i].tobytes()] * hits
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), pa.array(ids, pa.int64()), pa.array(bodies, pa.binary())], names=["list", "id", "v"])

    asked = valid(queries).where(F.size("v") == size).mapInArrow(ask, "list int, id long, v binary")
    # A list's vectors and queries are cut into pieces; each pair of pieces meets in one task.
    sizes = spark.createDataFrame([(i, int(-(-c // PIECE_ROWS)) or 1, int(-(-c // (100 * PIECE_ROWS))) or 1) for i, c in enumerate(counts)], "list int, parts int, rounds int")
    cut = lambda df, own, other, n, m: (
        df.join(F.broadcast(sizes), "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(m) - 1))).drop("parts", "rounds")
    )
    left = cut(held, "part", "round", "parts", "rounds").groupBy("list", "part", "round")
    right = cut(asked, "round", "part", "rounds", "parts").groupBy("list", "part", "round")
    found = left.cogroup(right).applyInArrow(_search(index.rotation, k), "query_id long, id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), F.col("id").alias(key), "score")
