"""Landing files with drifting headers, incremental bronze, streaming flows and generation.

All files and rows here are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tillwise.operators import entities as en
from tillwise.streaming.flows import read_quarantine, start_clean_flow, start_quarantine_flows


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _landing():
    root = tempfile.mkdtemp(prefix="landing-")
    _write(f"{root}/Region 1/customers_1.csv", "customer_id,customer_name,city,state,region\nA-1,Ann,Akron,Ohio,East\n")
    _write(f"{root}/Region 4/customers_4.csv", "customer_id,customer_name,state,city,region\nB-2,\"Bo, Jr\",Dayton,Ohio,Central\n")
    _write(f"{root}/Region 5/customers_5.csv", "CustomerID,customer_name,region\nC-3,Cy,North\n")
    _write(f"{root}/returns_2.json", json.dumps([{"OrderId": "o1", "amount": "12.50"}, {"OrderId": "o2", "reason": "?"}], indent=1))
    _write(f"{root}/Region 6/returns_1.json", json.dumps([{"order_id": "o3", "refund_amount": "$4"}]))
    return root


def _raw_lines(spark, rows, source):
    return spark.createDataFrame(
        [r + (source, None) for r in rows],
        "order_id string, product_id string, sales string, quantity string, discount string, profit string, "
        "payment_type string, _source_file string, _load_timestamp timestamp",
    ).withColumn("_load_timestamp", F.current_timestamp())


def test_stream_equals_batch_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source, target, state = f"{work}/bronze", f"{work}/clean", f"{work}/state"
    waves = [
        _raw_lines(spark, [("o1", "p", "1", "1", "0", "1", None), ("o1", "p", "1", "1", "0", "1", None)], "/f1"),
        _raw_lines(spark, [("o2", "p", "-1", "1", "0", "1", None), ("o3", "p", "$2", "2", "5%", None, "card")], "/f2"),
    ]
    schema = waves[0].schema
    for wave in waves:
        wave.write.mode("append").parquet(source)
        start_clean_flow(spark, source, schema, en.TRANSACTIONS, target, state, max_files_per_batch=1).awaitTermination()
    start_clean_flow(spark, source, schema, en.TRANSACTIONS, target, state, max_files_per_batch=1).awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(target).select("order_id", "sales", "discount").collect())
    assert streamed == [("o1", 1.0, 0.0), ("o1", 1.0, 0.0), ("o3", 2.0, 0.05)]
    batch = en.clean_transactions(spark.read.parquet(source))
    assert spark.read.parquet(target).count() == batch.count()
    start_quarantine_flows(spark, {"raw_transactions": (source, schema)}, f"{work}/q", f"{work}/qstate")[0].awaitTermination()
    quarantined = read_quarantine(spark, f"{work}/q").collect()
    assert [(r.record_key, r.affected_field) for r in quarantined] == [("o2", "sales")]


class _Flaky:
    def generate(self, prompt, temperature, max_tokens):
        if "boom" in prompt:
            raise RuntimeError("service unavailable")
        return prompt.upper()


def _flaky():
    return _Flaky()


def test_stamped_write_and_streaming_read(spark):
    from tillwise.sources.tables import read_table, write_table

    base = tempfile.mkdtemp(prefix="tables-")
    write_table(spark.createDataFrame([(1,)], "x int"), base, "report", stamp="generated_at")
    assert read_table(spark, base, "report").columns == ["x", "generated_at"]
    write_table(spark.createDataFrame([(2,)], "x int"), base, "report", mode="append", stamp="generated_at")
    stream = read_table(spark, base, "report", streaming=True)
    assert stream.isStreaming
    assert sorted(r.x for r in read_table(spark, base, "report").collect()) == [1, 2]
