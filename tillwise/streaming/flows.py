"""Streaming silver flows: clean tables and the quarantine kept current from bronze.

Harmonising, validating and quarantining are stateless row operations, so
the batch definitions run unchanged on a stream of bronze appends. Each
flow writes to its own Parquet folder with its own checkpoint; the file
sink's commit log makes a replayed micro-batch invisible to readers, so a
restart neither loses nor repeats rows, and one flow stopping never blocks
another. The quarantine table is the union of its six flow folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.operators import entities as en
from tillwise.operators.quality import quarantine
from tillwise.sources.tables import try_read_parquet


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def _sink(df: DataFrame, target: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .queryName(name)
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_clean_flow(
    spark: SparkSession,
    source: str,
    schema: StructType,
    recipe: en.EntityRecipe,
    target: str,
    checkpoint: str,
    max_files_per_batch: int = 1000,
) -> StreamingQuery:
    """Start a triggered flow appending clean rows of newly arrived bronze files to ``target``."""
    rows = _source(spark, source, schema, max_files_per_batch)
    return _sink(en.clean(rows, recipe), target, checkpoint, f"clean_{recipe.entity}_{abs(hash(target)) % 10**8}")


def append_flows(flows: dict[str, DataFrame], target_dir: str, checkpoint_dir: str) -> list[StreamingQuery]:
    """Append several independent streams to one table, one folder and checkpoint per flow.

    A streaming file sink owns the commit log of its folder, so each flow
    writes its own subfolder; readers take the union (``read_flows``).
    """
    return [
        _sink(df, f"{target_dir.rstrip('/')}/{name}", f"{checkpoint_dir.rstrip('/')}/{name}", f"{name}_{abs(hash(target_dir)) % 10**8}")
        for name, df in flows.items()
    ]


def read_flows(spark: SparkSession, target_dir: str, names: Sequence[str]) -> DataFrame:
    """The table fed by ``append_flows``: the committed rows of every flow folder."""
    found = [try_read_parquet(spark, f"{target_dir.rstrip('/')}/{n}") for n in names]
    parts = [p for p in found if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_quarantine_flows(
    spark: SparkSession,
    sources: dict[str, tuple[str, StructType]],
    quarantine_dir: str,
    checkpoint_dir: str,
    recipes: Sequence[en.EntityRecipe] = en.ENTITIES,
    max_files_per_batch: int = 1000,
) -> list[StreamingQuery]:
    """Start one independent quarantine flow per entity; ``sources`` maps raw table → (path, schema)."""
    flows = {}
    for recipe in recipes:
        if recipe.raw_table not in sources:
            continue
        path, schema = sources[recipe.raw_table]
        rows = _source(spark, path, schema, max_files_per_batch)
        flows[recipe.entity] = quarantine(en.flagged(rows, recipe), recipe, F.current_timestamp())
    return append_flows(flows, quarantine_dir, checkpoint_dir)


def read_quarantine(spark: SparkSession, quarantine_dir: str, recipes: Sequence[en.EntityRecipe] = en.ENTITIES) -> DataFrame:
    """The quarantine table: the committed rows of every flow folder."""
    return read_flows(spark, quarantine_dir, [r.entity for r in recipes])


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
