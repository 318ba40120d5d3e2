"""Connected components of very large graphs with DataFrame operations.

Edges are rewritten into stars: every vertex hands its larger neighbours to
its smallest one, then its smaller ones, until each vertex points straight at
the smallest vertex of its component. The number of passes grows with the
logarithm of the longest path. Minima are combined before each shuffle, so a
vertex with very many neighbours costs one row per task, and the joins that
follow are of the kind that adaptive execution splits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwise.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each vertex of ``edges`` (columns ``a`` and ``b``, both long) to its component's smallest vertex.

    Returns ``node`` and ``component``, one row per vertex other than the
    components' smallest vertices. Null ends, loops and repeated edges are
    ignored; no edges give no rows.
    """
    links = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, seen = _settle(links)
    while True:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("low"))
        handed = large.join(nearest, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        links, now = _settle(nearest.select("u", F.col("low").alias("v")).union(handed).distinct())
        if now == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Write the edges to shared storage, which cuts the plan, and sum them up while writing."""
    seen = Observation(f"links_{uuid.uuid4().hex[:8]}")
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("total")
    stored = materialize(links.observe(seen, F.count(F.lit(1)).alias("rows"), total), "links")
    return stored, (seen.get["rows"], seen.get["total"])
