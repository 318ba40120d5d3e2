"""Star schema, allocation, marts and fraud scoring on rows written for the test (ids are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.operators import dimensional as dm
from tillwise.operators import marts as mv
from tillwise.operators import scoring as fr
from tillwise.plans.model import RetailModel

T0 = dt.datetime(2018, 9, 1)


def test_dim_customers_prefers_recent_then_email(spark):
    clean = spark.createDataFrame(
        [
            ("C1", "Old", "old@example.com", "Consumer", "a", "b", "East", "/f1", T0),
            ("C1", "New", None, "Consumer", "a", "b", "East", "/f2", T0 + dt.timedelta(days=1)),
            ("C2", "NoMail", None, "Corporate", "a", "b", "West", "/f1", T0),
            ("C2", "Mail", "m@example.com", "Corporate", "a", "b", "West", "/f1", T0),
        ],
        "customer_id string, customer_name string, customer_email string, segment string, city string, "
        "state string, region string, _source_file string, _load_timestamp timestamp",
    )
    rows = {r.customer_id: r for r in dm.dim_customers(clean).collect()}
    assert rows["C1"].customer_name == "New"
    assert rows["C2"].customer_name == "Mail"
    assert rows["C1"].customer_sk != rows["C2"].customer_sk


def test_calendar_spans_whole_years(spark):
    a = spark.createDataFrame([(dt.datetime(2016, 6, 1),)], "ts timestamp")
    b = spark.createDataFrame([(dt.datetime(2018, 2, 1),)], "ts timestamp")
    cal = dm.dim_dates(F.col("ts"), F.col("ts"), sources=[a, b])
    assert cal.count() == 1096
    first = cal.orderBy("date_key").first()
    assert first.date_key == dt.date(2016, 1, 1) and first.day_of_week == 6 and first.month_name == "January"
    sunday = cal.where(F.col("date_key") == F.lit(dt.date(2017, 1, 1))).first()
    assert sunday.day_of_week == 1 and sunday.is_weekend


def _facts(spark, lines, returns):
    sales = spark.createDataFrame(lines, "order_id string, product_sk long, product_id string, sales double")
    refunds = spark.createDataFrame(
        [(o, r, 20180101, dt.date(2018, 1, 1), "Defective", "Approved") for o, r in returns],
        "order_id string, refund_amount double, return_date_sk long, return_date_key date, return_reason string, return_status string",
    )
    return refunds, sales


def test_refund_allocation(spark):
    refunds, sales = _facts(
        spark,
        [("o1", 1, "p1", 60.0), ("o1", 2, "p2", 40.0), ("o2", 1, "p1", 5.0), ("o2", 2, "p2", 5.0), ("o2", 3, "p3", 5.0), ("o3", 1, "p1", 0.0)],
        [("o1", 150.0), ("o2", 100.0), ("o3", 10.0), ("o4", 7.0)],
    )
    rows = dm.bridge_return_products(refunds, sales).collect()
    by = {(r.order_id, r.product_id): r for r in rows}
    assert (by[("o1", "p1")].allocation_weight, by[("o1", "p1")].allocated_refund) == (0.6, 90.0)
    assert (by[("o1", "p2")].allocation_weight, by[("o1", "p2")].allocated_refund) == (0.4, 60.0)
    assert [by[("o2", p)].allocated_refund for p in ("p1", "p2", "p3")] == [33.33, 33.33, 33.33]
    assert by[("o3", "p1")].allocated_refund is None and by[("o3", "p1")].allocation_weight is None
    assert not any(r.order_id == "o4" for r in rows)


def test_allocation_check_gap_is_bounded(spark, sf001):
    from tillwise.plans import jobs

    for r in jobs.return_allocation_check(spark, sf001).collect():
        assert abs(r.gap) <= 0.005 * r.line_count + 1e-9


def test_fact_keys_unique_and_stable(spark, odd_dir):
    from tillwise.plans.model import RetailModel

    first = RetailModel(spark, odd_dir).fact_sales.select("sales_sk")
    assert first.count() == first.distinct().count()
    again = RetailModel(spark, odd_dir).fact_sales.repartition(3).select("sales_sk")
    assert sorted(r[0] for r in first.collect()) == sorted(r[0] for r in again.collect())
    returns = RetailModel(spark, odd_dir).fact_returns.select("return_sk")
    assert returns.count() == returns.distinct().count()


def test_fact_keys_depend_on_content(spark):
    rows = [("o1", 1.0)] * 3 + [("o2", None), (None, 2.0)]
    keyed = [dm.with_row_key(spark.createDataFrame(r, "o string, v double").repartition(n), "k").collect() for r, n in ((rows, 1), (rows[::-1], 4))]
    assert sorted(map(str, keyed[0])) == sorted(map(str, keyed[1]))
    assert len({r.k for r in keyed[0]}) == len(rows)


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(200)], "id long, k string")
    right = spark.createDataFrame([("hot", 1), ("k3", 2), ("k3", 3)], "k string, v int")
    salted = dm.salted_join(left, right, ["k"], "left", F.col("id"), buckets=5)
    plain = left.join(right, "k", "left")
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


def test_lookups_read_each_dimension_once_and_split_hot_keys(spark, sf001):
    model = RetailModel(spark, sf001)
    for facts in (model.fact_sales, model.fact_returns):
        assert "explode" not in facts._jdf.queryExecution().optimizedPlan().toString()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        left = spark.range(0, 40_000, 1, 8).selectExpr("id", "IF(id % 10 < 9, 'hot', CAST(id AS string)) AS k")
        joined = dm.salted_join(left, left.select("k").distinct().withColumn("v", F.lit(1)), ["k"], "left", F.col("id"))
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_slow_movers_compute_the_product_sales_once(spark, sf0001):
    model = RetailModel(spark, sf0001)
    for mart in (model.mv_slow_moving_products, mv.slow_moving_products_approx(model.fact_sales, model.dim_products, model.dim_customers)):
        assert not [f for f in mart.inputFiles() if "raw_transactions" in f]


def test_slow_moving_threshold_is_discrete_p25(spark):
    per_product = spark.createDataFrame(
        [(f"p{q}", f"n{q}", None, "West", float(q), q, 1, 0.0) for q in range(1, 9)],
        "product_id string, product_name string, brand string, region string, total_sales double, "
        "total_quantity long, order_count long, total_profit double",
    )
    from tillwise.operators.stats import discrete_percentile

    p25 = discrete_percentile(per_product, "total_quantity", 0.25, by=["region"], out="_p25")
    flagged = mv._flag_slow(per_product, p25).where("is_slow_moving").collect()
    assert sorted(r.total_quantity for r in flagged) == [1, 2]


def _profiles(spark, rows):
    return spark.createDataFrame(
        rows,
        "customer_id string, customer_name string, segment string, region string, total_returns long, "
        "total_refund_value double, avg_refund_per_return double, distinct_reason_count long, return_reasons string, "
        "approved_count long, approval_rate double",
    )


def test_fraud_rules_and_explanations(spark):
    profiles = _profiles(
        spark,
        [
            ("a", "A", "Consumer", "East", 5, 500.0, 40.0, 1, "x", 1, 20.0),
            ("b", "B", "Consumer", "East", 3, 100.0, 50.0, 1, "x", 3, 90.0),
            ("c", "C", "Consumer", "East", 2, 80.0, 60.0, 3, "x, y, z", 2, 100.0),
        ],
    )
    thresholds = spark.createDataFrame([(3.0, 100.0, 50.0)], "count_threshold double, refund_threshold double, avg_refund_threshold double")
    scored = {r.customer_id: r for r in fr.return_anomaly_scores(profiles, thresholds).collect()}
    assert scored["a"].anomaly_score == 45
    assert scored["a"].rules_violated == "high_return_count (20), high_total_refund (25)"
    assert scored["b"].anomaly_score == 0 and scored["b"].rules_violated == ""
    assert scored["c"].anomaly_score == 55
    flagged = fr.flag_customers(fr.return_anomaly_scores(profiles, thresholds)).collect()
    assert [(r.customer_id, r.position) for r in sorted(flagged, key=lambda r: r.position)] == [("c", 1), ("a", 2)]


def test_thresholds_floor_count_and_empty_input(spark):
    profiles = _profiles(spark, [(f"c{i}", "N", "Consumer", "East", 1, float(i), float(i), 1, "x", 1, 100.0) for i in range(1, 9)])
    row = fr.quantile_thresholds(profiles).first()
    assert row.count_threshold == 3.0 and row.refund_threshold == 6.0
    empty = profiles.where(F.lit(False))
    assert fr.quantile_thresholds(empty).count() == 0


@pytest.mark.parametrize("name", ["mv_monthly_revenue_by_region", "mv_segment_profitability", "mv_slow_moving_products"])
def test_marts_run_without_python(spark, sf0001, name):
    from tillwise.plans import jobs

    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_monthly_marts_agree(spark, sf0001):
    from tillwise.plans.model import RetailModel

    m = RetailModel(spark, sf0001)
    natural = m.mv_revenue_by_region.select("year", "month", "region", "order_count", "total_sales").collect()
    surrogate = m.mv_monthly_revenue_by_region.select("year", "month", "region", "order_count", "total_revenue").collect()
    assert sorted(tuple(r) for r in natural) == sorted(tuple(r) for r in surrogate)


def test_orphan_return_kept_without_customer(spark, odd_dir):
    from tillwise.plans.model import RetailModel

    m = RetailModel(spark, odd_dir)
    known = m.clean("orders").select("order_id").distinct()
    orphans = m.fact_returns.join(known, "order_id", "left_anti")
    assert orphans.count() > 0
    assert orphans.where(F.col("customer_sk").isNotNull() | F.col("vendor_id").isNotNull()).count() == 0
    orphan_ids = [r.order_id for r in orphans.select("order_id").distinct().collect()]
    assert m.bridge_return_products.where(F.col("order_id").isin(orphan_ids)).count() == 0


def test_carried_customer_attributes_equal_the_join(spark, sf0001):
    from tillwise.operators.dimensional import public
    from tillwise.plans.model import RetailModel

    m = RetailModel(spark, sf0001)
    carried = mv.with_customer(m.fact_sales, m.dim_customers, ["region", "segment"]).select("sales_sk", "region", "segment")
    joined = mv.with_customer(public(m.fact_sales), m.dim_customers, ["region", "segment"]).select("sales_sk", "region", "segment")
    assert sorted(carried.collect()) == sorted(joined.collect())


def test_keep_best_and_surrogate_keys(spark):
    df = spark.createDataFrame([("k1", 3), ("k1", 1), ("k2", 5), ("k2", 5)], "k string, v int")
    best = dm.keep_best(df, ["k"], [F.asc("v")]).orderBy("k").collect()
    assert [(r.k, r.v) for r in best] == [("k1", 1), ("k2", 5)]
    keyed = dm.with_surrogate_key(df, "sk", ["k"]).select("k", "sk").distinct().collect()
    assert len({r.sk for r in keyed}) == len({r.k for r in keyed}) == 2
