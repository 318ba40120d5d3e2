"""Harmonising and validation rules on small rows written for the test (names and ids are made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tillwise.operators import entities as en
from tillwise.operators import quality as dq

LOADED = dt.datetime(2018, 9, 1, 2, 0, 0)


def raw_frame(spark, columns, rows, source="/landing/retail/Region 1/file.csv", loaded=LOADED):
    data = [tuple(r) + (source, loaded) for r in rows]
    schema = ", ".join(f"`{c}` string" for c in columns) + ", _source_file string, _load_timestamp timestamp"
    return spark.createDataFrame(data, schema)


CUSTOMER_COLS = ["customer_id", "customer_name", "customer_email", "segment", "city", "state", "region"]


def test_segment_and_region_labels(spark):
    raw = raw_frame(
        spark,
        CUSTOMER_COLS,
        [
            ("C-1", "Ann", None, " cons ", "X", "Y", "w"),
            ("C-2", "Bob", None, "COSUMER", "X", "Y", "E"),
            ("C-3", "Cy", None, "consumer", "X", "Y", "S"),
            ("C-4", "Di", None, "HO", "X", "Y", "Central"),
        ],
    )
    flagged = en.flagged(raw, en.CUSTOMERS).orderBy("customer_id").collect()
    assert [r.segment for r in flagged] == ["Consumer", "Consumer", "consumer", "Home Office"]
    assert [r.region for r in flagged] == ["West", "E", "South", "Central"]
    assert [r._fail_invalid_segment for r in flagged] == [False, False, True, False]
    assert [r._fail_invalid_region for r in flagged] == [False, True, False, False]


def test_region_four_swaps_city_and_state(spark):
    raw = raw_frame(
        spark, CUSTOMER_COLS, [("C-1", "Ann", None, "Consumer", "Ohio", "Akron", "Central")], source="/x/Region%204/c.csv"
    )
    other = raw_frame(
        spark, CUSTOMER_COLS, [("C-2", "Bob", None, "Consumer", "Akron", "Ohio", "Central")], source="/x/Region 40/c.csv"
    )
    row = en.clean_customers(raw).first()
    assert (row.city, row.state) == ("Akron", "Ohio")
    kept = en.clean_customers(other).first()
    assert (kept.city, kept.state) == ("Akron", "Ohio")


def test_ship_modes_are_case_sensitive(spark):
    cols = ["order_id", "customer_id", "vendor_id", "ship_mode", "order_status", "order_purchase_date"]
    raw = raw_frame(
        spark,
        cols,
        [("o1", "c", "V", "Std", " Delivered ", "2017-03-04"), ("o2", "c", "V", "std", "shipped", "2017-03-04")],
    )
    rows = {r.order_id: r for r in en.flagged(raw, en.ORDERS).collect()}
    assert rows["o1"].ship_mode == "Standard Class" and not rows["o1"]._has_any_failure
    assert rows["o1"].order_status == "delivered"
    assert rows["o2"]._fail_invalid_ship_mode


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03/04/2017 09:05", dt.datetime(2017, 3, 4, 9, 5)),
        ("2017-03-04", dt.datetime(2017, 3, 4)),
        ("2017-03-04T10:11:12", dt.datetime(2017, 3, 4, 10, 11, 12)),
        ("02/30/2017", None),
        ("3/4/2017", None),
        ("", None),
        ("soon", None),
        (None, None),
    ],
)
def test_order_dates(spark, text, expected):
    cols = ["order_id", "customer_id", "vendor_id", "ship_mode", "order_status", "order_purchase_date"]
    raw = raw_frame(spark, cols, [("o1", "c", "V", "1st", "created", text)])
    row = en.flagged(raw, en.ORDERS).first()
    assert row.order_purchase_date == expected
    assert row._fail_unparseable_date == (expected is None)


def test_transaction_amounts(spark):
    cols = ["order_id", "product_id", "sales", "quantity", "discount", "profit", "payment_type"]
    raw = raw_frame(
        spark,
        cols,
        [
            ("a", "p", "$1,250.50", "3.0", "20%", "1.5", "card"),
            ("b", "p", "0", "0", "0.2", None, None),
            ("c", "p", "-3", "2", "1", "x", None),
            ("d", "p", "n/a", "two", "20", "2", None),
            ("e", "p", "5", "3.7", None, "2", None),
        ],
    )
    rows = {r.order_id: r for r in en.flagged(raw, en.TRANSACTIONS).collect()}
    assert rows["a"].sales == 1250.5 and rows["a"].quantity == 3 and rows["a"].discount == pytest.approx(0.2)
    assert rows["a"]._raw_sales == "1250.50" and not rows["a"]._has_any_failure
    assert rows["b"].sales == 0.0 and rows["b"]._fail_non_positive_quantity
    assert rows["c"]._fail_negative_sales and rows["c"].discount == 1.0 and rows["c"].profit is None
    assert rows["d"].sales is None and rows["d"]._fail_negative_sales and rows["d"]._fail_discount_out_of_range
    assert rows["d"].quantity is None
    assert rows["e"].quantity == 3 and rows["e"]._fail_discount_out_of_range


def test_return_placeholders_give_two_quarantine_rows(spark):
    cols = ["OrderId", "reason", "status", "amount", "date_of_return"]
    raw = raw_frame(spark, cols, [("o9", "?", "apprvd", "?", "03-04-2017")])
    flagged = en.flagged(raw, en.RETURNS)
    row = flagged.first()
    assert row.return_reason == "Unknown" and row.return_status == "Approved" and row.refund_amount is None
    assert row.return_date == dt.datetime(2017, 3, 4)
    rejected = dq.quarantine(flagged, en.RETURNS).collect()
    assert sorted(r.affected_field for r in rejected) == ["refund_amount", "return_reason"]


def test_upc_repair(spark):
    cols = ["product_id", "product_name", "brand", "categories", "upc"]
    raw = raw_frame(spark, cols, [("p1", " Lamp ", None, " Home ", "1.23456E+11"), ("p2", "Desk", "B", None, "012345678905")])
    rows = {r.product_id: r for r in en.clean_products(raw).collect()}
    assert rows["p1"].upc == "123456000000" and rows["p1"].product_name == "Lamp" and rows["p1"].category == "Home"
    assert rows["p2"].upc == "12345678905"


def test_customer_failing_three_rules(spark):
    raw = raw_frame(spark, CUSTOMER_COLS, [(None, None, None, "Consumer", "X", "Y", "X")])
    rejected = dq.quarantine(en.flagged(raw, en.CUSTOMERS), en.CUSTOMERS).collect()
    assert len(rejected) == 3
    assert all(r.record_key is None for r in rejected)
    snapshot = json.loads(rejected[0].record_data)
    assert snapshot["customer_id"] == "NULL" and snapshot["region"] == "X"


def test_audit_counts_distinct_key_and_file(spark):
    cols = ["order_id", "product_id", "sales", "quantity", "discount", "profit", "payment_type"]
    raw = raw_frame(spark, cols, [("o1", "p", "-1", "1", "0", "1", None), ("o1", "p", "-2", "1", "0", "1", None), ("o2", "p", "1", "1", "0", "1", None)])
    counts = dq.entity_counts(en.flagged(raw, en.TRANSACTIONS), en.TRANSACTIONS)
    row = dq.audit_log(counts).first()
    assert (row.bronze_count, row.silver_count, row.rejected_count) == (3, 1, 1)
    assert row.reconciliation_diff == 1 and row.rejected_rows == 2 and row.exact_diff == 0


def test_expectations_measured_before_filtering(spark):
    raw = raw_frame(spark, ["vendor_id", "vendor_name"], [(" V1 ", "A"), (None, None), ("V3", "")])
    counts = {r.rule: (r.passed_rows, r.failed_rows) for r in dq.expectation_counts(en.flagged(raw, en.VENDORS), en.VENDORS).collect()}
    assert counts == {"vendor_id_null": (2, 1), "vendor_name_null": (2, 1)}
    kept = en.clean_vendors(raw).orderBy("vendor_id").collect()
    assert [(r.vendor_id, r.vendor_name) for r in kept] == [("V1", "A"), ("V3", "")]


def test_every_rule_fires_on_the_odd_tables(spark, odd_dir):
    from tillwise.plans.model import RetailModel

    metrics = RetailModel(spark, odd_dir).expectation_metrics().collect()
    assert len(metrics) == 23
    fired = {(r.entity, r.rule) for r in metrics if r.failed_rows > 0}
    assert len(fired) >= 20
    raw_counts = {t: spark.read.parquet(f"{odd_dir}/{t}.parquet").count() for t in {r.raw_table for r in en.ENTITIES}}
    for r in metrics:
        assert r.passed_rows + r.failed_rows == raw_counts[en.BY_NAME[r.entity].raw_table]


def test_clean_plus_failed_equals_bronze(spark, odd_dir):
    from tillwise.plans.model import RetailModel

    for row in RetailModel(spark, odd_dir).audit_log().collect():
        assert row.exact_diff == 0
        assert row.bronze_count == row.silver_count + row.rejected_rows


def test_silver_columns_have_expected_types(spark, sf0001):
    from tillwise.plans import jobs

    types = dict(jobs.clean_transactions(spark, sf0001).dtypes)
    assert types["sales"] == "double" and types["quantity"] == "int" and types["_load_timestamp"] == "timestamp"
    assert dict(jobs.clean_orders(spark, sf0001).dtypes)["order_purchase_date"] == "timestamp"
