"""Exact duplicates among texts, ignoring white space.

A first pass over the texts finds which hashes possibly repeat (a Bloom
filter of the bits hit more than once). Only rows whose hash the filter knows
are shuffled and compared by SHA-256; all others pass straight through.

Rules: a null text counts as empty; empty texts are equal to each other. Of
equal texts the one with the most characters before white space is deleted
stays, then the smallest id; a null id comes last. Rows that are repeated
with the same id are copies like any others. An empty table gives an empty
table. Extra columns of any name are kept by ``drop_exact_duplicates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import bitmaps
from tillwise.sources.tables import materialize

#: Deleted before texts are compared: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def find_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Columns: ``key``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). Where rows share the
    kept row's id, all of them show as kept.
    """
    plain = docs.select(F.col(key).alias("id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("n"), squeezed(F.col(text)).alias("t"))
    prints = materialize(plain.select("id", "n", F.sha2("t", 256).alias("sha"), F.xxhash64("t").alias("h")), "fingerprints")
    bits = bitmaps.filter_bits(prints.count())
    checked = bitmaps.might_hold(prints, "h", bitmaps.filter_of_repeated(prints, "h", bits), bits, "again")
    suspects = checked.where("again")
    groups = suspects.groupBy("sha").agg(F.max(F.struct("n", F.bitwise_not("id").alias("low"))).alias("best"), F.count(F.lit(1)).alias("size"))
    # Groups are written before they are joined: only a join of freshly dealt rows can be split where one text has very many copies.
    copied = materialize(groups.where(F.col("size") > 1), "copied_texts")
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.bitwise_not("best.low"))
    compared = suspects.join(copied, "sha", "left").select("id", keep.alias("keep_id"), F.coalesce("size", F.lit(1).cast("long")).alias("size"), "sha")
    alone = checked.where(~F.col("again")).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("size"), "sha")
    return alone.union(compared).select(
        F.col("id").alias(key),
        "keep_id",
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, one per group of equal texts, with all their columns."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    body, own = F.col("doc").getField(text), F.col("doc").getField(key)
    hashed = rows.withColumn("h", F.xxhash64(squeezed(body)))
    bits = bitmaps.filter_bits(docs.count())
    checked = bitmaps.might_hold(hashed, "h", bitmaps.filter_of_repeated(hashed.select("h"), "h", bits), bits, "again")
    order = F.struct(F.length(F.coalesce(body, F.lit(""))).alias("n"), F.bitwise_not(own).alias("low"))
    best = checked.where("again").groupBy(F.sha2(squeezed(body), 256)).agg(F.max_by("doc", order).alias("doc"))
    return checked.where(~F.col("again")).select("doc").union(best.select("doc")).select("doc.*")
