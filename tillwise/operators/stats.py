"""Order statistics that stay distributed.

``discrete_percentile`` finds the exact discrete percentile per group (the
smallest value v with at least p of the rows at or below v) without sorting
a group in one task: an approximate quantile sketch brackets the answer,
rows below the bracket are counted, and only the few distinct values inside
the bracket are ranked. ``with_position`` numbers rows in a total order
using a range-partitioned sort and per-partition offsets instead of a
single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.tables import materialize

#: Accuracy of the approximate quantile sketches (relative rank error 1/accuracy).
SKETCH_ACCURACY = 10000


def discrete_percentile(
    df: DataFrame,
    value: str,
    p: float,
    by: Sequence[str] = (),
    out: str = "percentile",
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Exact discrete ``p``-percentile of ``value`` per group of ``by`` (nulls ignored).

    Returns one row per group with at least one non-null value. The
    per-group statistics are one row per group and are broadcast, so the
    grouping must have few groups (regions, or none).
    """
    frac = Fraction(p).limit_denominator(1_000_000)
    margin = 4.0 / accuracy
    lo_p, hi_p = max(0.0, float(frac) - margin), min(1.0, float(frac) + margin)
    keys = list(by)
    rows = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    grouped = rows.groupBy(*keys) if keys else rows.groupBy()
    stats = grouped.agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_p, hi_p], accuracy).alias("_bracket"),
    ).select(
        *keys,
        # Rank of the answer: ceil(p * n), in exact integer arithmetic.
        F.call_function("div", F.col("_n") * F.lit(frac.numerator) + F.lit(frac.denominator - 1), F.lit(frac.denominator))
        .cast("long")
        .alias("_k"),
        F.col("_bracket")[0].alias("_lo"),
        F.col("_bracket")[1].alias("_hi"),
    )
    bounded = _join_small(rows, stats, keys)
    # One aggregate: rows below the bracket collapse into one count per group
    # (a null value sorts first); rows inside keep their value; rows above drop.
    tagged = bounded.where(F.col("_v") <= F.col("_hi")).select(
        *keys, "_k", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_val")
    )
    counts = tagged.groupBy(*keys, "_k", "_val").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_val")).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(running))
    reached = cum.where((F.col("_cum") >= F.col("_k")) & F.col("_val").isNotNull())
    result = reached.groupBy(*keys) if keys else reached.groupBy()
    return result.agg(F.min("_val").alias(out)).where(F.col(out).isNotNull())


def _join_small(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Attach one-row-per-group statistics to every row without shuffling ``big``."""
    if keys:
        return big.join(F.broadcast(small), keys, how)
    return big.crossJoin(F.broadcast(small)) if how == "inner" else big.join(F.broadcast(small), how=how)


def approx_percentile(
    df: DataFrame, value: str, p: float, by: Sequence[str] = (), out: str = "percentile", accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Approximate ``p``-percentile per group in one pass (rank error at most 1/accuracy)."""
    rows = df.where(F.col(value).isNotNull())
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    return grouped.agg(F.percentile_approx(value, float(p), accuracy).alias(out)).where(F.col(out).isNotNull())


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which must break all ties).

    The rows are range-partitioned and sorted by Spark; each row's place
    inside its partition comes from ``monotonically_increasing_id`` and each
    partition's offset from a tiny per-partition count, so no task ever
    holds more than one sorted partition.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumns(
        {"_part": F.shiftright(F.col("_mid"), 33), "_local": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    # Written once: two runs of the sort may cut the rows into different partitions.
    ordered = materialize(ordered, "ordered")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    Spark keeps the best ``n`` in every task before merging, so only
    ``n`` rows per task cross the network.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
