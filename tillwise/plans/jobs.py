"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every function returns a lazy DataFrame over the whole tables in ``base``
(``<base>/<table>.parquet``); nothing is collected to the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import extract_answer
from tillwise.operators import dimensional as dm
from tillwise.operators import generation as gen
from tillwise.operators import reports as rp
from tillwise.operators import retrieval as rt
from tillwise.operators import marts as mv
from tillwise.operators import quality as dq
from tillwise.operators import questions as qs
from tillwise.operators import scoring as fr
from tillwise.operators.generation import ModelFactory, template_model
from tillwise.operators.knn import knn_join
from tillwise.plans.model import RetailModel
from tillwise.sources.tables import fresh_dir, materialize, read_stored, read_table, store_table


def _model(spark: SparkSession, base: str) -> RetailModel:
    return RetailModel(spark, base)


def _publish(df: DataFrame, name: str, folder: str | None = None, append: bool = False) -> DataFrame:
    """Store a report once and return it as written, so that generated text is never generated again.

    It replaces the table of that name in ``folder``, or is added to it.
    Without a folder it goes to a new one in the shared work area.
    """
    folder = folder or fresh_dir(df.sparkSession, "reports")
    store_table(df, folder, name, append)
    return read_stored(df.sparkSession, folder, name)


# Silver and quality


def clean_customers(spark: SparkSession, base: str) -> DataFrame:
    """Harmonised customers passing rules 1-4."""
    return _model(spark, base).clean("customers")


def clean_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders with standard ship modes and statuses and parsed dates, passing rules 5-9."""
    return _model(spark, base).clean("orders")


def clean_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Typed order lines passing rules 10-14."""
    return _model(spark, base).clean("transactions")


def clean_returns(spark: SparkSession, base: str) -> DataFrame:
    """Unified returns with mapped statuses, amounts and dates, passing rules 15-19."""
    return _model(spark, base).clean("returns")


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed products with repaired UPCs, passing rules 20-21."""
    return _model(spark, base).clean("products")


def clean_vendors(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed vendors with an id and a name."""
    return _model(spark, base).clean("vendors")


def rejected_records(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine: one row per raw record and failed rule."""
    return _model(spark, base).rejected_records()


def audit_log(spark: SparkSession, base: str) -> DataFrame:
    """Bronze, silver and rejected counts reconciled per entity."""
    return _model(spark, base).audit_log()


def expectation_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Pass and fail counts of the 23 expectations, before filtering."""
    return _model(spark, base).expectation_metrics()


def issue_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejections per entity, field and issue with rates and samples."""
    m = _model(spark, base)
    return dq.issue_summary(m.rejected_records(), m.audit_log())


def rejection_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Entities and issue types ranked by quarantine rows."""
    return dq.rejection_ranking(_model(spark, base).rejected_records())


# Gold


def dim_customers(spark: SparkSession, base: str) -> DataFrame:
    """One surviving row per customer with a surrogate key."""
    return _model(spark, base).dim_customers


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    """Every clean product row with a surrogate key."""
    return _model(spark, base).dim_products


def dim_vendors(spark: SparkSession, base: str) -> DataFrame:
    """Every clean vendor row with a surrogate key."""
    return _model(spark, base).dim_vendors


def dim_dates(spark: SparkSession, base: str) -> DataFrame:
    """Calendar of whole years covering all order and return dates."""
    return _model(spark, base).dim_dates


def fact_sales(spark: SparkSession, base: str) -> DataFrame:
    """Order lines joined to orders with all dimension keys."""
    return dm.public(_model(spark, base).fact_sales)


def fact_returns(spark: SparkSession, base: str) -> DataFrame:
    """Returns attributed to their order's customer and vendor."""
    return dm.public(_model(spark, base).fact_returns)


def bridge_return_products(spark: SparkSession, base: str) -> DataFrame:
    """Refunds spread over order lines in proportion to line sales."""
    return _model(spark, base).bridge_return_products


def return_allocation_check(spark: SparkSession, base: str) -> DataFrame:
    """Per return, the allocated shares added back and the rounding gap."""
    m = _model(spark, base)
    return dm.return_allocation_check(m.fact_returns, m.fact_sales)


def sales_star(spark: SparkSession, base: str) -> DataFrame:
    """Sales fact widened with every dimension's attributes."""
    m = _model(spark, base)
    return dm.sales_star(m.fact_sales, m.dim_customers, m.dim_products, m.dim_vendors, m.dim_dates)


def returns_star(spark: SparkSession, base: str) -> DataFrame:
    """Returns fact widened with customer and calendar attributes."""
    m = _model(spark, base)
    return dm.returns_star(m.fact_returns, m.dim_customers, m.dim_dates)


# Marts


def mv_revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).mv_revenue_by_region


def mv_return_rate_by_vendor(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).mv_return_rate_by_vendor


def mv_slow_moving_products(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).mv_slow_moving_products


def slow_moving_products_approx(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return mv.slow_moving_products_approx(m.fact_sales, m.dim_products, m.dim_customers)


def mv_monthly_revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).mv_monthly_revenue_by_region


def mv_segment_profitability(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).mv_segment_profitability


def mv_customer_return_history(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).mv_customer_return_history


def mv_return_reason_analysis(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).mv_return_reason_analysis


def mv_vendor_product_performance(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).mv_vendor_product_performance


def mv_product_return_impact(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).mv_product_return_impact


def sales_by_ship_mode(spark: SparkSession, base: str) -> DataFrame:
    """Orders, lines, revenue and return rate per order month and ship mode."""
    m = _model(spark, base)
    return mv.sales_by_ship_mode(m.fact_sales, m.fact_returns)


# Ranked questions


def revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return mv.revenue_by_region(m.fact_sales, m.dim_customers)


def revenue_by_region_for_year(spark: SparkSession, base: str, year: int = 2017) -> DataFrame:
    m = _model(spark, base)
    return mv.revenue_by_region(m.fact_sales, m.dim_customers, m.dim_dates, year=year)


def top_customers_by_spend(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    m = _model(spark, base)
    return mv.top_customers_by_spend(m.fact_sales, m.dim_customers, n)


def top_products_in_region(spark: SparkSession, base: str, region: str = "West", n: int = 5) -> DataFrame:
    m = _model(spark, base)
    return mv.top_products_in_region(m.fact_sales, m.dim_customers, m.dim_products, region, n)


def top_refund_customers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    m = _model(spark, base)
    return mv.top_refund_customers(m.fact_returns, m.dim_customers, n)


def vendor_return_ranking(spark: SparkSession, base: str) -> DataFrame:
    return mv.vendor_return_ranking(_model(spark, base).mv_return_rate_by_vendor)


def top_return_cost_products(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    m = _model(spark, base)
    return mv.top_return_cost_products(m.bridge_return_products, m.dim_products, n)


def slow_movers(spark: SparkSession, base: str) -> DataFrame:
    return mv.slow_movers(_model(spark, base).mv_slow_moving_products)


# Sales and returns side by side


def category_return_costs(spark: SparkSession, base: str) -> DataFrame:
    """Return cost per product category relative to its sales."""
    m = _model(spark, base)
    return qs.category_return_costs(m.fact_sales, m.bridge_return_products, m.dim_products)


def customer_sales_and_returns(spark: SparkSession, base: str) -> DataFrame:
    """Sales, refunds and return rate per customer."""
    m = _model(spark, base)
    return qs.customer_sales_and_returns(m.fact_sales, m.fact_returns, m.dim_customers)


def over_refunded_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders that were refunded more than they were worth."""
    m = _model(spark, base)
    return qs.over_refunded_orders(m.clean("returns"), m.clean("transactions"), m.clean("orders"))


def revenue_overstatement(spark: SparkSession, base: str) -> DataFrame:
    """Revenue counted more than once because customers have several records."""
    m = _model(spark, base)
    return qs.revenue_overstatement(m.clean("customers"), m.dim_customers, m.fact_sales)


def stock_reallocation(spark: SparkSession, base: str) -> DataFrame:
    """Where to move the stock of products that sell slowly in a region."""
    m = _model(spark, base)
    return qs.stock_reallocation(m.mv_slow_moving_products, m.mv_product_return_impact)


def vendor_return_concentration(spark: SparkSession, base: str) -> DataFrame:
    """How much of a vendor's return cost its costliest product causes."""
    return qs.vendor_return_concentration(_model(spark, base).mv_vendor_product_performance)


# Returns fraud


def return_profiles(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).return_profiles


def fraud_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).fraud_thresholds


def fraud_thresholds_approx(spark: SparkSession, base: str) -> DataFrame:
    return fr.quantile_thresholds(_model(spark, base).return_profiles, approximate=True)


def return_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).return_anomaly_scores


def flagged_customers(spark: SparkSession, base: str) -> DataFrame:
    return fr.flag_customers(_model(spark, base).return_anomaly_scores)


# KPIs


def revenue_kpis(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return rp.revenue_kpis(m.mv_monthly_revenue_by_region, m.mv_segment_profitability)


def vendor_kpis(spark: SparkSession, base: str) -> DataFrame:
    return rp.vendor_kpis(_model(spark, base).mv_vendor_product_performance)


def inventory_kpis(spark: SparkSession, base: str) -> DataFrame:
    return rp.inventory_kpis(_model(spark, base).mv_product_return_impact)


# Text generation


def generate_text(spark: SparkSession, base: str, model_factory: ModelFactory = template_model) -> DataFrame:
    """One model reply per shopper question, failures captured as text."""
    questions = read_table(spark, base, "shopper_questions").where(F.col("question").isNotNull())
    return gen.generate_text(questions, "question", model_factory, keep=["question_id"], out="response")


def extract_answers(spark: SparkSession, base: str) -> DataFrame:
    """The answer text of every raw model reply."""
    replies = read_table(spark, base, "model_replies")
    return replies.select("reply_id", extract_answer(F.col("reply")).alias("answer"))


# Retrieval


def _corpus(m: RetailModel) -> DataFrame:
    docs = rt.product_documents(m.dim_products, rt.product_rollup(m.mv_slow_moving_products))
    regions = rt.product_region_documents(m.mv_slow_moving_products)
    vendors = rt.vendor_documents(m.mv_return_rate_by_vendor)
    return rt.build_corpus(docs, regions, vendors)


def product_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rt.product_rollup(_model(spark, base).mv_slow_moving_products)


def product_documents(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base)
    return rt.product_documents(m.dim_products, rt.product_rollup(m.mv_slow_moving_products))


def product_region_documents(spark: SparkSession, base: str) -> DataFrame:
    return rt.product_region_documents(_model(spark, base).mv_slow_moving_products)


def product_return_documents(spark: SparkSession, base: str) -> DataFrame:
    """One retrieval text per product and region of the return-impact mart."""
    return rt.product_return_documents(_model(spark, base).mv_product_return_impact)


def vendor_documents(spark: SparkSession, base: str) -> DataFrame:
    return rt.vendor_documents(_model(spark, base).mv_return_rate_by_vendor)


def vendor_region_documents(spark: SparkSession, base: str) -> DataFrame:
    """One retrieval text per vendor and customer region."""
    m = _model(spark, base)
    return rt.vendor_region_documents(qs.vendor_region_sales(m.fact_sales, m.fact_returns, m.dim_customers, m.dim_vendors))


def retrieval_corpus(spark: SparkSession, base: str) -> DataFrame:
    return _corpus(_model(spark, base))


def embed_corpus(spark: SparkSession, base: str, encoder_factory: rt.EncoderFactory = rt.hashing_encoder) -> DataFrame:
    return rt.embed(_corpus(_model(spark, base)), "text", encoder_factory).select("doc_id", "embedding")


def knn_search(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Exact nearest neighbours of every stored vector among the others."""
    vectors = read_table(spark, base, "embeddings")
    return knn_join(vectors, vectors, "vec_id", "vec_id", k=k, exclude_same_id=True)


def _contexts(spark: SparkSession, base: str, encoder_factory: rt.EncoderFactory) -> DataFrame:
    corpus = materialize(rt.embed(_corpus(_model(spark, base)), "text", encoder_factory))
    questions = read_table(spark, base, "shopper_questions")
    return rt.assemble_context(rt.retrieve(questions, corpus, encoder_factory))


def retrieval_context(spark: SparkSession, base: str, encoder_factory: rt.EncoderFactory = rt.hashing_encoder) -> DataFrame:
    return _contexts(spark, base, encoder_factory)


def product_qa(
    spark: SparkSession,
    base: str,
    encoder_factory: rt.EncoderFactory = rt.hashing_encoder,
    model_factory: ModelFactory = template_model,
    report_dir: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Answer every shopper question from its five nearest documents; ``append`` keeps earlier answers."""
    questions = read_table(spark, base, "shopper_questions")
    return _publish(rt.qa_history(questions, _contexts(spark, base, encoder_factory), model_factory), "rag_query_history", report_dir, append)


# Reports


def dq_audit_report(
    spark: SparkSession, base: str, model_factory: ModelFactory = template_model, report_dir: str | None = None
) -> DataFrame:
    return _publish(rp.dq_audit_report(issue_summary(spark, base), model_factory), "dq_audit_report", report_dir)


def fraud_investigation_report(
    spark: SparkSession, base: str, model_factory: ModelFactory = template_model, report_dir: str | None = None
) -> DataFrame:
    return _publish(rp.flagged_return_customers(_model(spark, base).return_anomaly_scores, model_factory), "flagged_return_customers", report_dir)


def executive_insights(
    spark: SparkSession, base: str, model_factory: ModelFactory = template_model, report_dir: str | None = None
) -> DataFrame:
    m = _model(spark, base)
    payloads = rp.insight_payloads(
        rp.revenue_kpis(m.mv_monthly_revenue_by_region, m.mv_segment_profitability),
        rp.vendor_kpis(m.mv_vendor_product_performance),
        rp.inventory_kpis(m.mv_product_return_impact),
    )
    return _publish(rp.ai_business_insights(payloads, model_factory), "ai_business_insights", report_dir)


def reports_refresh(
    spark: SparkSession, base: str, report_dir: str | None = None, append_answers: bool = False, model_factory: ModelFactory = template_model
) -> DataFrame:
    """Store the four reports as named tables in ``report_dir`` and count their rows and failed model calls.

    A rerun replaces the tables; with ``append_answers`` the question history
    keeps earlier runs.
    """
    folder = report_dir or fresh_dir(spark, "reports")
    dq_audit_report(spark, base, model_factory, folder)
    fraud_investigation_report(spark, base, model_factory, folder)
    product_qa(spark, base, model_factory=model_factory, report_dir=folder, append=append_answers)
    executive_insights(spark, base, model_factory, folder)
    written = {
        "dq_audit_report": "ai_explanation",
        "flagged_return_customers": "investigation_brief",
        "rag_query_history": "answer",
        "ai_business_insights": "executive_summary",
    }
    counts = [
        read_stored(spark, folder, table).agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(text).startswith(gen.FAILURE_PREFIX)).alias("failed_calls"),
        )
        for table, text in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def region_assessments(spark: SparkSession, base: str, model_factory: ModelFactory = template_model) -> DataFrame:
    return _publish(rp.region_assessments(_model(spark, base).mv_monthly_revenue_by_region, model_factory), "region_assessments")


def vendor_recommendations(spark: SparkSession, base: str, model_factory: ModelFactory = template_model) -> DataFrame:
    return _publish(rp.vendor_recommendations(_model(spark, base).mv_return_rate_by_vendor, model_factory), "vendor_recommendations")
