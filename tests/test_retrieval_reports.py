"""Retrieval, reports and the layered pipeline checked against brute force and the underlying queries."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillwise.plans import jobs, pipeline


@pytest.fixture(scope="module")
def base(sf0001):
    return sf0001


def test_product_documents_state_the_figures(spark, base):
    rollup = {r.product_id: r for r in jobs.product_rollup(spark, base).collect()}
    docs = jobs.product_documents(spark, base).collect()
    assert len(docs) == jobs.dim_products(spark, base).select("product_id").distinct().count()
    for d in docs:
        assert d.doc_id == f"product:{d.product_id}" and d.product_id in d.text
        r = rollup.get(d.product_id)
        if r is None:
            assert "for 0.00 dollars" in d.text and "not slow-moving" in d.text
        else:
            assert f"{r.total_sales:.2f} dollars" in d.text and f"{r.total_profit:.2f} dollars" in d.text
            assert f"{r.total_quantity} units" in d.text and ", ".join(r.regions) in d.text


def test_corpus_ids_are_unique_and_complete(spark, base):
    corpus = jobs.retrieval_corpus(spark, base)
    parts = sum(
        getattr(jobs, n)(spark, base).count() for n in ("product_documents", "product_region_documents", "vendor_documents")
    )
    assert corpus.count() == parts == corpus.select("doc_id").distinct().count()


def test_product_qa_logs_what_it_retrieved(spark, base):
    qa = {r.question_id: r for r in jobs.product_qa(spark, base).collect()}
    ctx = {r.question_id: r for r in jobs.retrieval_context(spark, base).collect()}
    assert set(qa) == set(ctx)
    for qid, row in qa.items():
        assert row.retrieved_documents == ctx[qid].documents_json
        assert row.retrieved_count == str(ctx[qid].retrieved_count)
        assert float(row.top_distance) == pytest.approx(ctx[qid].top_distance)
        assert row.answer and row.generated_at is not None


def test_reports_keep_the_computed_columns(spark, base):
    issues = jobs.issue_summary(spark, base)
    report = jobs.dq_audit_report(spark, base)
    cols = issues.columns
    assert sorted(report.select(*cols).collect()) == sorted(issues.collect())
    assert report.where(F.col("ai_explanation").isNull()).count() == 0

    fraud = jobs.fraud_investigation_report(spark, base)
    flagged = jobs.return_anomaly_scores(spark, base).where("anomaly_score >= 40")
    assert fraud.count() == flagged.count()
    assert fraud.where(F.col("anomaly_score") < 40).count() == 0

    insights = {r.insight_type: json.loads(r.kpi_data) for r in jobs.executive_insights(spark, base).collect()}
    revenue = jobs.revenue_kpis(spark, base).first()
    assert insights["revenue_performance"]["grand_total_revenue"] == revenue.grand_total_revenue
    assert len(insights["vendor_return_rate"]) == jobs.vendor_kpis(spark, base).count()
    assert insights["slow_moving_inventory"]["total_product_region_combos"] == jobs.inventory_kpis(spark, base).first()[0]

    regions = jobs.region_assessments(spark, base)
    assert regions.select("region").distinct().count() == jobs.mv_monthly_revenue_by_region(spark, base).select("region").distinct().count()
    vendors = jobs.vendor_recommendations(spark, base)
    assert vendors.count() == jobs.mv_return_rate_by_vendor(spark, base).count()


def test_generate_text_answers_every_question(spark, base):
    out = jobs.generate_text(spark, base)
    questions = spark.read.parquet(f"{base}/shopper_questions.parquet").where(F.col("question").isNotNull())
    assert out.count() == questions.count() == out.select("question_id").distinct().count()


def test_pipeline_laws(spark, base):
    silver = pipeline.silver_harmonize(spark, base).collect()
    for r in silver:
        assert r.bronze_count == r.silver_count + r.failed_rows
        assert r.quarantine_rows >= r.failed_rows
    gold = {r.table_name: r.row_count for r in pipeline.gold_model_build(spark, base).collect()}
    assert gold["fact_sales"] == jobs.fact_sales(spark, base).count()
    assert gold["dim_dates"] == jobs.dim_dates(spark, base).count()
    marts = {r.table_name: r.row_count for r in pipeline.marts_refresh(spark, base).collect()}
    assert len(marts) == 9
    assert marts["mv_vendor_product_performance"] == jobs.mv_vendor_product_performance(spark, base).count()


def test_product_return_documents_state_the_costs(spark, base):
    impact = {(r.product_id, r.product_name, r.brand, r.region): r for r in jobs.mv_product_return_impact(spark, base).collect()}
    docs = jobs.product_return_documents(spark, base).collect()
    assert len(docs) == len(impact) == len({d.doc_id for d in docs})
    by_text = {d.text for d in docs}
    for r in impact.values():
        cost = f"came to {(r.total_return_cost or 0.0):.2f} dollars"
        assert any(cost in t and f"Buyers in {r.region} " in t and f"on {r.return_line_count} order lines" in t for t in by_text)
