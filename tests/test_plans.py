"""Physical plans: relational jobs stay in the JVM; Python runs only for encoders, models and kNN blocks."""

from __future__ import annotations

import pytest

from tillwise.plans import jobs
from tillwise.plans.reference_sql import REFERENCE_SQL

PYTHON_NODES = ("EvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas", "PythonUDF")
USES_PYTHON = {"knn_search"}


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - USES_PYTHON))
def test_relational_jobs_have_no_python(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_raw_scans_prune_columns(spark, sf0001):
    plan = jobs.mv_monthly_revenue_by_region(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    transactions_scan = [line for line in plan.splitlines() if "raw_transactions" in line and "ReadSchema" in line]
    assert transactions_scan and all("payment_type" not in line for line in transactions_scan)
