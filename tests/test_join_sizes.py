"""Tables that grow with the data are never sent whole to every process, and finished steps leave no shuffle files."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from tillwise.operators import marts, stats
from tillwise.plans import jobs
from tillwise.sources.tables import materialize

#: Keys of tables that stay small: vendors, regions, the calendar, kinds of issues, thresholds and counts per partition.
SMALL = {"vendor_id", "vendor_sk", "region", "order_date_sk", "return_date_sk", "entity", "affected_field", "issue_type", "metric", "_part"}


class _Reached(Exception):
    """Ends a job before it computes anything."""


def broadcast_keys(spark, base: str, name: str, patch) -> list[set[str]]:
    """The keys of all broadcast joins that Spark plans for a job up to its first computed table."""
    shown = []

    def note(df, *args, **kwargs):
        # The rest is planned on a table without rows, as if this one had been stored.
        shown.append(df)
        return spark.createDataFrame([], df.schema)

    def reached(df, *args, **kwargs):
        shown.append(df)
        raise _Reached

    patch.setattr(marts, "materialize", note)
    patch.setattr(stats, "materialize", note)
    patch.setattr(jobs, "_publish", note)
    patch.setattr(jobs, "materialize", reached)
    try:
        shown.append(getattr(jobs, name)(spark, base))
    except _Reached:
        pass
    plans = [df._jdf.queryExecution().sparkPlan().toString() for df in shown]
    return [set(re.sub(r"#\d+L?", "", keys).split(", ")) for plan in plans for keys in re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan)]


JOBS = [
    "sales_star",
    "top_refund_customers",
    "flagged_customers",
    "return_anomaly_scores",
    "fraud_thresholds_approx",
    "fraud_thresholds",
    "fraud_investigation_report",
    "returns_star",
    "return_profiles",
    "mv_customer_return_history",
    "fact_sales",
    "category_return_costs",
    "top_return_cost_products",
    "bridge_return_products",
    "retrieval_context",
    "reports_refresh",
    "product_qa",
    "vendor_return_concentration",
    "vendor_region_documents",
    "vendor_kpis",
    "stock_reallocation",
    "slow_moving_products_approx",
    "slow_movers",
    "revenue_kpis",
    "return_allocation_check",
    "retrieval_corpus",
    "product_rollup",
    "product_return_documents",
    "product_region_documents",
    "product_documents",
    "inventory_kpis",
    "executive_insights",
    "mv_product_return_impact",
]


@pytest.mark.parametrize("name", JOBS)
def test_growing_tables_are_not_broadcast(spark, sf0001, monkeypatch, name):
    assert [keys for keys in broadcast_keys(spark, sf0001, name, monkeypatch) if not keys <= SMALL] == []


def test_stored_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files() -> set[str]:
        return set(re.findall(r"shuffle_[\w.]+", disk.getAllFiles().mkString(" ")))

    before = files()
    stored = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert len(stored.collect()) == 7
    until = time.time() + 10
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert files() <= before
