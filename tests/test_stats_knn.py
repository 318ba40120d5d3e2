"""Distributed order statistics and exact kNN against brute force on generated numbers."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise.functions.numeric import ratio_half_up
from tillwise.operators.stats import discrete_percentile, with_position


def brute_percentile(values, p):
    ordered = sorted(values)
    k = math.ceil(p * len(ordered) - 1e-12)
    return ordered[max(k, 1) - 1]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60), st.sampled_from([0.25, 0.5, 0.75]))
def test_discrete_percentile_matches_brute_force(spark, values, p):
    df = spark.createDataFrame([(v % 3, v) for v in values], "g int, v long")
    got = {r.g: r.percentile for r in discrete_percentile(df, "v", p, by=["g"]).collect()}
    groups = {}
    for v in values:
        groups.setdefault(v % 3, []).append(v)
    assert got == {g: brute_percentile(vs, p) for g, vs in groups.items()}


def test_discrete_percentile_with_small_sketch(spark):
    values = [float(x) for x in np.random.default_rng(7).integers(0, 400, size=3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = discrete_percentile(df, "v", 0.75, accuracy=50).first().percentile
    assert got == brute_percentile(values, 0.75)


def test_position_is_a_total_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("x")).repartition(7)
    ranked = with_position(df, [F.asc("x")]).collect()
    assert sorted((r.position, r.x) for r in ranked) == [(i + 1, i) for i in range(500)]


def test_ratio_half_up_rounds_ties_away_from_zero(spark):
    rows = spark.createDataFrame([(1, 8), (1, 800), (-1, 8), (2, 3), (0, 0), (5, 0)], "n long, d long")
    got = [r[0] for r in rows.select(ratio_half_up(F.col("n"), F.col("d"), 2, scale=100)).collect()]
    assert got == [12.5, 0.13, -12.5, 66.67, None, None]
