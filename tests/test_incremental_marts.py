"""Marts updated from new rows equal marts computed from all rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillwise.operators import entities as en
from tillwise.plans import incremental_marts
from tillwise.plans.model import MART_COMMENTS, RetailModel
from tillwise.sources.tables import read_stored, read_table, store_table, table_comment
from tillwise.streaming.silver import clean_batch


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_updates_equal_a_full_run(spark, odd_dir, tmp_path, monkeypatch):
    silver, marts = f"{tmp_path}/silver", f"{tmp_path}/marts"
    raw = {r.entity: read_table(spark, odd_dir, r.raw_table) for r in en.ENTITIES}
    # Rows are dealt by their content, so lines, orders, customers and products that belong together arrive apart.
    for batch in range(2):
        for recipe in en.ENTITIES:
            rows = raw[recipe.entity]
            is_late = F.xxhash64(*rows.columns) % 40 == 0
            clean_batch(rows.where(is_late if batch else ~is_late), recipe, silver, batch)
        if batch:
            # A run that stops before its progress is stored is repeated from the former sums.
            def stop(df, base, name, **options):
                if name == incremental_marts.PROGRESS:
                    raise InterruptedError
                return store_table(df, base, name, **options)

            with monkeypatch.context() as patched, pytest.raises(InterruptedError):
                patched.setattr(incremental_marts, "store_table", stop)
                incremental_marts.update_marts(spark, silver, marts)
        changes = incremental_marts.update_marts(spark, silver, marts)
        if not batch:
            assert all(r.added and not (r.removed or r.changed or r.unchanged) for r in changes.collect())
    model = RetailModel(spark, odd_dir)
    for name, comment in MART_COMMENTS.items():
        assert rows_of(read_stored(spark, marts, name)) == rows_of(getattr(model, name)), name
        assert table_comment(spark, marts, name) == comment
    again = {r.table_name: r for r in incremental_marts.update_marts(spark, silver, marts).collect()}
    for name, row in again.items():
        assert (row.added, row.removed, row.changed) == (0, 0, 0)
        assert row.unchanged == read_stored(spark, marts, name).count()
