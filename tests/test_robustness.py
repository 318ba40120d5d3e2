"""Cases that once lost rows or changed values."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tillwise.functions.harmonize import to_digits
from tillwise.functions.numeric import sum_r
from tillwise.operators.stats import with_position


def test_positions_of_many_wide_tied_rows(spark):
    rows = spark.range(400_000).select("id", (F.col("id") % 1000).alias("tie"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("wide"))
    placed = with_position(rows, [F.col("tie"), F.col("id")])
    got = placed.agg(F.count("*"), F.min("position"), F.max("position"), F.count_distinct("position"), F.count("wide")).first()
    assert tuple(got) == (400_000, 1, 400_000, 400_000, 400_000)


def test_long_codes_keep_their_digits(spark):
    values = ["12345678901234567", "1E+20", "6.70959E+10", "3.7", "n/a", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(to_digits(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["12345678901234567", "100000000000000000000", "67095900000", "3", None, None]


def test_absurd_amounts_do_not_stop_a_sum(spark):
    assert spark.createDataFrame([(1e30,), (2.5,)], "v double").agg(sum_r("v")).first()[0] == 2.5
