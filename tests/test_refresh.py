"""The layered refresh: stored tables hold what their queries return, and new files are cleaned once."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillwise.operators import entities as en
from tillwise.plans import jobs, pipeline
from tillwise.plans.model import MART_NAMES
from tillwise.sources.tables import RAW_TABLES, read_stored, store_table
from tillwise.streaming.silver import read_clean, read_rejected, read_rule_counts, refresh_silver


def _bag(df, without=()):
    return Counter(tuple(r) for r in df.drop(*without).collect())


def test_stored_layers_equal_their_queries(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="layers-")
    pipeline.marts_refresh(spark, odd_dir, work)
    for recipe in en.ENTITIES:
        stored = read_clean(spark, f"{work}/silver", recipe)
        assert _bag(stored) == _bag(getattr(jobs, recipe.clean_table)(spark, odd_dir)), recipe.entity
    for layer, names in (("gold", pipeline.GOLD_TABLES), ("metrics", MART_NAMES)):
        for name in names:
            stored, fresh = read_stored(spark, f"{work}/{layer}", name), getattr(jobs, name)(spark, odd_dir)
            assert stored.columns == fresh.columns and _bag(stored) == _bag(fresh), name


def test_silver_takes_in_new_files_once(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="silver-")
    bronze = {t: f"{work}/bronze/{t}" for t in RAW_TABLES}
    for third in range(3):
        for table, folder in bronze.items():
            raw = spark.read.parquet(f"{odd_dir}/{table}.parquet")
            if table != "raw_vendors":
                raw.where(F.pmod(F.xxhash64("_source_file"), F.lit(3)) == third).write.mode("append").parquet(folder)
            elif third == 2:  # this feed has no file at first
                raw.write.parquet(folder)
        refresh_silver(spark, bronze, f"{work}/silver", f"{work}/state", max_files_per_batch=2)
    refresh_silver(spark, bronze, f"{work}/silver", f"{work}/state")
    for recipe in en.ENTITIES:
        assert _bag(read_clean(spark, f"{work}/silver", recipe)) == _bag(getattr(jobs, recipe.clean_table)(spark, odd_dir)), recipe.entity
    assert _bag(read_rejected(spark, f"{work}/silver"), ["rejected_at"]) == _bag(jobs.rejected_records(spark, odd_dir), ["rejected_at"])
    rules = read_rule_counts(spark, f"{work}/silver").groupBy("entity", "rule").agg(F.sum("passed_rows"), F.sum("failed_rows"))
    assert _bag(rules) == _bag(jobs.expectation_metrics(spark, odd_dir))


def test_feeds_without_files_give_empty_tables(spark):
    work = tempfile.mkdtemp(prefix="empty-")
    assert [read_clean(spark, work, r).count() for r in en.ENTITIES] == [0] * 6
    counts = pipeline.reconcile_silver(spark, work).collect()
    assert len(counts) == 6 and all(r.bronze_count == r.quarantine_rows == 0 for r in counts)


def test_a_failed_write_keeps_the_former_version(spark):
    base = tempfile.mkdtemp(prefix="versions-")
    rows = lambda *x: spark.createDataFrame([(i,) for i in x], "x int")
    assert store_table(rows(1, 2), base, "t") == 2
    with pytest.raises(Exception, match="broken"):
        store_table(rows(3).select(F.raise_error(F.lit("broken")).cast("int").alias("x")), base, "t")
    assert sorted(r.x for r in read_stored(spark, base, "t").collect()) == [1, 2]
    store_table(rows(3), base, "t", append=True)
    assert sorted(r.x for r in read_stored(spark, base, "t").collect()) == [1, 2, 3]
    store_table(rows(4), base, "t")
    assert [r.x for r in read_stored(spark, base, "t").collect()] == [4]
