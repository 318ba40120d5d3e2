"""Reading and writing stored tables.

A table is a Parquet dataset named ``<name>.parquet`` (a file or a folder)
under a base path. Tables that are rewritten regularly are kept in versions:
each run writes a new folder, and a list of versions names the folders that
make up the current table. A run that fails leaves the former version as it
was. Old versions are never removed here.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
RAW_TABLES = ("raw_customers", "raw_orders", "raw_transactions", "raw_returns", "raw_products", "raw_vendors")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that begin here remove their shuffle files when they end.

    Otherwise the files stay on every disk until the driver happens to collect
    its garbage, which many steps on large tables may not wait for.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, streaming: bool = False, max_files_per_batch: int = 1000) -> DataFrame:
    """Scan a stored table as a snapshot, or as a stream of the files appended to it."""
    if not streaming:
        return spark.read.parquet(table_path(base, name))
    schema = spark.read.parquet(table_path(base, name)).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_batch).parquet(table_path(base, name))


def write_table(
    df: DataFrame,
    base: str,
    name: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    stamp: str | None = None,
) -> str:
    """Write ``df`` as table ``name`` under ``base`` (replace, or ``mode="append"``) and return its path.

    ``stamp`` names a column that receives the write time, as report tables
    carry ``generated_at``.
    """
    path = table_path(base, name)
    if stamp is not None:
        df = df.withColumn(stamp, F.current_timestamp())
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _current_parts(spark: SparkSession, base: str, name: str) -> list[str]:
    """Folders of the current version of a table, relative to the table's own; none if it was never written."""
    versions = try_read_parquet(spark, f"{base.rstrip('/')}/{name}.versions")
    if versions is None:
        return []
    return versions.agg(F.max_by("parts", F.struct("written_at", "parts"))).first()[0]


def store_table(df: DataFrame, base: str, name: str, append: bool = False, comment: str | None = None) -> int:
    """Make ``df`` the new content of table ``name`` under ``base``, or add its rows, and return how many were written.

    Readers see the former version until all rows are written. ``comment``
    says what the table holds; ``table_comment`` reads it.
    """
    spark, part = df.sparkSession, uuid.uuid4().hex
    kept = _current_parts(spark, base, name) if append else []
    written = Observation(f"rows_{part}")
    with shuffles_freed(spark):
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{base.rstrip('/')}/{name}/{part}")
    version = spark.createDataFrame([([*kept, part], comment)], "parts array<string>, comment string").withColumn("written_at", F.current_timestamp())
    version.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/{name}.versions")
    return int(written.get["rows"])


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The current version of a table written by ``store_table``."""
    parts = _current_parts(spark, base, name)
    if not parts:
        raise ValueError(f"no table {name} has been stored in {base}")
    return spark.read.parquet(*[f"{base.rstrip('/')}/{name}/{part}" for part in parts])


def table_comment(spark: SparkSession, base: str, name: str) -> str | None:
    """The latest comment that a table was stored with."""
    versions = spark.read.option("mergeSchema", "true").parquet(f"{base.rstrip('/')}/{name}.versions")
    if "comment" not in versions.columns:
        return None
    return versions.where("comment IS NOT NULL").agg(F.max_by("comment", "written_at")).first()[0]


def is_stored(spark: SparkSession, base: str, name: str) -> bool:
    """Whether ``store_table`` has written a table of that name."""
    return bool(_current_parts(spark, base, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can
    reach. Only when the session has none (a local test run) is a fresh
    temporary folder created and registered as the checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not conf.get("spark.master", "").split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillwise-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def try_read_parquet(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        reader = spark.read
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.parquet(path)
    except AnalysisException as error:
        # A folder without data is no error; anything else is.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def materialize(df: DataFrame, label: str = "materialized", compression: str = "snappy") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared work area and read it back.

    This cuts the lineage: later jobs read the written files instead of
    recomputing the plan, and a lost executor does not rerun upstream stages.
    """
    path = fresh_dir(df.sparkSession, label)
    with shuffles_freed(df.sparkSession):
        df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
