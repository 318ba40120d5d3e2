"""Silver tables kept current from bronze, batch by batch.

Every batch of bronze rows appends to the clean table of its entity, to
``rejected_records`` and to ``rule_counts``, each in a folder named after
entity and batch. A batch that is replayed after a stop replaces its own
folders, so rows are neither lost nor repeated, and the tables don't depend
on how bronze was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import entities as en
from tillwise.operators import quality as dq
from tillwise.sources.tables import try_read_parquet

REJECTED_RECORDS = "rejected_records"
RULE_COUNTS = "rule_counts"


def clean_batch(batch: DataFrame, recipe: en.EntityRecipe, silver_dir: str, batch_id: int = 0) -> None:
    """Append one batch of an entity's bronze rows to the silver tables."""
    flagged = en.flagged(batch, recipe)
    outputs = {
        recipe.clean_table: dq.passing(flagged).select(*recipe.columns),
        REJECTED_RECORDS: dq.quarantine(flagged, recipe),
        RULE_COUNTS: dq.file_rule_counts(flagged, recipe),
    }
    for table, rows in outputs.items():
        rows.write.mode("overwrite").parquet(f"{silver_dir.rstrip('/')}/{table}/{recipe.entity}-{batch_id:08d}")


def refresh_silver(
    spark: SparkSession, bronze: dict[str, str], silver_dir: str, checkpoint_dir: str, max_files_per_batch: int = 1000
) -> None:
    """Clean the bronze files that no earlier run has cleaned, then stop.

    ``bronze`` maps raw tables to their folders. Tables that it lacks and tables without files are skipped.
    """
    running = []
    for recipe in en.ENTITIES:
        folder = bronze.get(recipe.raw_table)
        known = folder and try_read_parquet(spark, folder, recursiveFileLookup="true", mergeSchema="true")
        if not known:
            continue
        arrivals = (
            spark.readStream.schema(known.schema)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_batch)
            .parquet(folder)
        )

        def clean_arrivals(batch: DataFrame, batch_id: int, recipe: en.EntityRecipe = recipe) -> None:
            clean_batch(batch, recipe, silver_dir, batch_id)

        running.append(
            arrivals.writeStream.foreachBatch(clean_arrivals)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{recipe.entity}")
            .trigger(availableNow=True)
            .start()
        )
    for query in running:
        query.awaitTermination()


def _no_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "_source_file string, _load_timestamp timestamp")


def _read(spark: SparkSession, silver_dir: str, table: str) -> DataFrame | None:
    return try_read_parquet(spark, f"{silver_dir.rstrip('/')}/{table}", recursiveFileLookup="true")


def read_clean(spark: SparkSession, silver_dir: str, recipe: en.EntityRecipe) -> DataFrame:
    """The clean table of an entity; empty if none of its files has arrived."""
    rows = _read(spark, silver_dir, recipe.clean_table)
    return en.clean(_no_rows(spark), recipe) if rows is None else rows


def batches_cleaned(spark: SparkSession, silver_dir: str) -> dict[str, int]:
    """How many batches of each entity are complete; a batch writes its rule counts last."""
    counts = _read(spark, silver_dir, RULE_COUNTS)
    if counts is None:
        return {}
    number = F.regexp_extract(F.col("_metadata.file_path"), r"-(\d{8})/[^/]*$", 1).cast("int")
    return {r.entity: r.n for r in counts.groupBy("entity").agg((F.max(number) + 1).alias("n")).collect()}


def read_clean_batches(spark: SparkSession, silver_dir: str, recipe: en.EntityRecipe, first: int, end: int) -> DataFrame:
    """The clean rows of an entity's batches from ``first`` up to but without ``end``."""
    if first >= end:
        return en.clean(_no_rows(spark), recipe)
    folder = f"{silver_dir.rstrip('/')}/{recipe.clean_table}/{recipe.entity}"
    return spark.read.parquet(*[f"{folder}-{i:08d}" for i in range(first, end)])


def read_rejected(spark: SparkSession, silver_dir: str) -> DataFrame:
    """All rule failures so far."""
    rows = _read(spark, silver_dir, REJECTED_RECORDS)
    return dq.quarantine(en.flagged(_no_rows(spark), en.ORDERS), en.ORDERS) if rows is None else rows


def read_rule_counts(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Per source file and rule of its entity: passed, failed and clean rows over all batches."""
    rows = _read(spark, silver_dir, RULE_COUNTS)
    if rows is None:
        rows = dq.file_rule_counts(en.flagged(_no_rows(spark), en.ORDERS), en.ORDERS)
    counts = [F.sum(c).alias(c) for c in ("passed_rows", "failed_rows", "clean_rows")]
    return rows.groupBy("entity", "source_file", "rule").agg(*counts)
