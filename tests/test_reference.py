"""Every job with reference SQL must equal DuckDB's answer on the same tables.

Run on the small ``odd`` tables, which hold nulls, repeated rows and
repeated keys. Open columns (hash keys, run times) are compared by name only.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
from tillwise.plans import jobs
from tillwise.plans.reference_sql import OPEN_COLUMNS, REFERENCE_SQL


@pytest.fixture(scope="module")
def duck(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference(spark, odd_dir, duck, name):
    result = getattr(jobs, name)(spark, odd_dir)
    assert diff(result, duck, REFERENCE_SQL[name], OPEN_COLUMNS) is None
