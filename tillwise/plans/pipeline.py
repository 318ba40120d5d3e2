"""The refresh pipeline: bronze → silver (with quarantine and audit) → gold → marts.

Every layer is written before the next one reads it, so lineage is cut at
each layer: a lost executor recomputes at most one layer's stage, never the
whole chain. Silver takes in new bronze files only; gold tables and marts are
replaced by new versions, and the former ones stay readable until then.
Layer folders live in the shared work area named by the session's
``spark.checkpoint.dir`` unless given explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import dimensional as dm
from tillwise.operators import entities as en
from tillwise.operators import quality as dq
from tillwise.operators import retrieval as rt
from tillwise.operators.document_index import read_index, refresh_index
from tillwise.operators.generation import ModelFactory, template_model
from tillwise.operators.questions import order_status_history, vendor_region_sales
from tillwise.plans.model import MART_COMMENTS, RetailModel
from tillwise.sources.tables import RAW_TABLES, fresh_dir, materialize, read_stored, read_table, store_table
from tillwise.streaming.incremental import bronze_table_path, ingest_incremental, read_bronze
from tillwise.streaming.silver import clean_batch, read_clean, read_rejected, read_rule_counts, refresh_silver

_COUNTS = "table_name string, row_count long"


def reconcile_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Store the audit log and the expectation metrics of the silver tables as they are now.

    Returns one row per entity: bronze_count, silver_count, failed_rows and
    quarantine_rows. All of them add up the rule counts of the batches, so
    neither bronze nor the clean tables are read again.
    """
    sums = [F.sum(c).alias(c) for c in ("passed_rows", "failed_rows", "clean_rows")]
    rules = read_rule_counts(spark, silver_dir).groupBy("entity", "rule").agg(*sums)
    store_table(rules.drop("clean_rows"), silver_dir, "expectation_metrics")
    entities = spark.createDataFrame([(r.entity,) for r in en.ENTITIES], "entity string")
    found = rules.groupBy("entity").agg(
        F.max(F.col("passed_rows") + F.col("failed_rows")).alias("bronze_count"),
        F.max("clean_rows").alias("silver_count"),
        F.sum("failed_rows").alias("quarantine_rows"),
    )
    counts = entities.join(found, "entity", "left").na.fill(0).withColumn("failed_rows", F.col("bronze_count") - F.col("silver_count"))
    keys = (
        read_rejected(spark, silver_dir)
        .groupBy(dq.entity_of(F.col("source_table")).alias("entity"))
        .agg(F.count_distinct(F.struct("record_key", "_source_file")).alias("rejected_count"))
    )
    audited = counts.withColumnRenamed("failed_rows", "rejected_rows").join(keys, "entity", "left").na.fill(0)
    store_table(dq.audit_log(audited), silver_dir, "audit_log")
    return counts.select("entity", "bronze_count", "silver_count", "failed_rows", "quarantine_rows")


def clean_all(spark: SparkSession, base: str, silver_dir: str) -> DataFrame:
    """Write the silver tables from the raw tables under ``base`` in one batch and reconcile them."""
    for recipe in en.ENTITIES:
        clean_batch(read_table(spark, base, recipe.raw_table), recipe, silver_dir)
    return reconcile_silver(spark, silver_dir)


DIMENSIONS = ("dim_customers", "dim_products", "dim_vendors", "dim_dates")
FACTS = ("fact_sales", "fact_returns")


BRIDGE = "bridge_return_products"
GOLD_TABLES = (*DIMENSIONS, *FACTS, BRIDGE)


def refresh_status_history(spark: SparkSession, orders_dir: str, silver_dir: str, checkpoint_dir: str) -> DataFrame:
    """Clean the order files that are new in ``orders_dir`` and replace the table of order status periods."""
    refresh_silver(spark, {en.ORDERS.raw_table: orders_dir}, silver_dir, checkpoint_dir)
    store_table(order_status_history(read_clean(spark, silver_dir, en.ORDERS)), silver_dir, "order_status_history")
    return read_stored(spark, silver_dir, "order_status_history")


def build_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> DataFrame:
    """Write dimensions, then facts, then the bridge; each step reads the tables written before it."""
    counts, written = [], ()
    for step in (DIMENSIONS, FACTS, (BRIDGE,)):
        model = RetailModel(spark, None, silver=silver_dir).preload(gold_dir, written)
        counts += [(name, store_table(dm.public(getattr(model, name)), gold_dir, name)) for name in step]
        written += step
    return spark.createDataFrame(counts, _COUNTS)


def refresh_marts(spark: SparkSession, gold_dir: str, metrics_dir: str) -> DataFrame:
    """Recompute and replace the nine marts from the gold tables."""
    model = RetailModel(spark, None).preload(gold_dir, GOLD_TABLES)
    return spark.createDataFrame([(name, store_table(getattr(model, name), metrics_dir, name, comment=text)) for name, text in MART_COMMENTS.items()], _COUNTS)


def business_documents(model: RetailModel) -> DataFrame:
    """The documents of all five kinds that questions about the business are answered from."""
    slow = materialize(model.mv_slow_moving_products, "slow_moving")
    regions = vendor_region_sales(model.fact_sales, model.fact_returns, model.dim_customers, model.dim_vendors)
    return rt.business_corpus(
        rt.product_documents(model.dim_products, rt.product_rollup(slow)),
        rt.product_region_documents(slow),
        model.mv_product_return_impact,
        rt.vendor_documents(model.mv_return_rate_by_vendor),
        rt.vendor_region_documents(regions),
    )


def refresh_document_index(
    spark: SparkSession, bronze: dict[str, str], work_dir: str, encoder_factory: rt.EncoderFactory = rt.hashing_encoder
) -> DataFrame:
    """Take in new bronze files and bring the document index under ``work_dir`` up to date.

    ``bronze`` maps raw tables to their folders. Returns the index changes per kind of document.
    """
    silver_dir, gold_dir = f"{work_dir}/silver", f"{work_dir}/gold"
    refresh_silver(spark, bronze, silver_dir, f"{work_dir}/checkpoints/silver")
    build_gold(spark, silver_dir, gold_dir)
    documents = business_documents(RetailModel(spark, None).preload(gold_dir, GOLD_TABLES))
    kinds = spark.createDataFrame([(kind,) for kind in rt.DOCUMENT_KINDS], "kind string")
    return kinds.join(refresh_index(documents, f"{work_dir}/index", encoder_factory), "kind", "left").na.fill(0)


def business_qa(
    spark: SparkSession,
    base: str,
    work_dir: str | None = None,
    encoder_factory: rt.EncoderFactory = rt.hashing_encoder,
    model_factory: ModelFactory = template_model,
) -> DataFrame:
    """Answer every stored question from the documents of all five kinds and add the answers to ``question_history``.

    With the same ``work_dir``, a later run encodes only documents that changed since.
    """
    work = work_dir or fresh_dir(spark, "business-qa")
    clean_all(spark, base, f"{work}/silver")
    build_gold(spark, f"{work}/silver", f"{work}/gold")
    refresh_index(business_documents(RetailModel(spark, None).preload(f"{work}/gold", GOLD_TABLES)), f"{work}/index", encoder_factory)
    questions = read_table(spark, base, "shopper_questions")
    sources = rt.nearest_sources(questions, read_index(spark, f"{work}/index"), encoder_factory)
    # Written once, so that no question is asked twice.
    answers = materialize(rt.answer_questions(questions, materialize(sources, "sources"), model_factory), "answers")
    store_table(answers, work, "question_history", append=True)
    return answers


def silver_harmonize(spark: SparkSession, base: str, silver_dir: str | None = None) -> DataFrame:
    """Silver layer from the raw tables under ``base`` read as bronze."""
    return clean_all(spark, base, silver_dir or fresh_dir(spark, "silver"))


def gold_model_build(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Silver, then the star schema, from the raw tables under ``base``."""
    work = work_dir or fresh_dir(spark, "gold-build")
    clean_all(spark, base, f"{work}/silver")
    return build_gold(spark, f"{work}/silver", f"{work}/gold")


def marts_refresh(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Silver, gold and the nine marts from the raw tables under ``base``."""
    work = work_dir or fresh_dir(spark, "marts")
    clean_all(spark, base, f"{work}/silver")
    build_gold(spark, f"{work}/silver", f"{work}/gold")
    return refresh_marts(spark, f"{work}/gold", f"{work}/metrics")


def retail_refresh(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    label: str | None = None,
) -> DataFrame:
    """Full refresh from landed files: incremental bronze and silver, then gold and marts.

    ``work_dir`` holds the layers and the checkpoints. Rerunning with the same
    ``work_dir`` lands and cleans only new files and replaces gold and marts.
    Returns (layer, table_name, row_count) per table.
    """
    bronze_dir, silver_dir = f"{work_dir}/bronze", f"{work_dir}/silver"
    gold_dir, metrics_dir = f"{work_dir}/gold", f"{work_dir}/metrics"
    ingest_incremental(spark, landing_dir, bronze_dir, f"{work_dir}/checkpoints/landing", label)
    rows = []
    for table in RAW_TABLES:
        bronze = read_bronze(spark, bronze_dir, table)
        rows.append(("bronze", table, 0 if bronze is None else bronze.count()))
    refresh_silver(spark, {t: bronze_table_path(bronze_dir, t) for t in RAW_TABLES}, silver_dir, f"{work_dir}/checkpoints/silver")
    silver = reconcile_silver(spark, silver_dir).collect()
    rows += [("silver", en.BY_NAME[r.entity].clean_table, r.silver_count) for r in silver]
    rows += [("silver", "rejected_records", sum(r.quarantine_rows for r in silver)), ("silver", "audit_log", len(silver))]
    rows += [("gold", r.table_name, r.row_count) for r in build_gold(spark, silver_dir, gold_dir).collect()]
    rows += [("metrics", r.table_name, r.row_count) for r in refresh_marts(spark, gold_dir, metrics_dir).collect()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count long")
