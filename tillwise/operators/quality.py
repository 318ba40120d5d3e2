"""Rule-based validation: flag, filter, quarantine and reconcile.

A rule is a predicate that is true when a row passes. Flagging adds one
never-null ``_fail_<rule>`` boolean per rule in a single projection, so the
clean table, the quarantine and the counters all come from one pass over
the raw rows. Nothing here shuffles except the counting aggregates, which
combine partially on the map side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import ratio_half_up

ANY_FAILURE = "_has_any_failure"


@dataclass(frozen=True)
class Rule:
    """One named expectation.

    ``passes`` builds the predicate over the harmonised row; a null result
    counts as a failure, so every rule also rejects a null value.
    """

    flag: str
    field: str
    issue: str
    passes: Callable[[], Column]

    @property
    def column(self) -> str:
        return f"_fail_{self.flag}"


def not_null(flag: str, column: str) -> Rule:
    return Rule(flag, column, "missing_value", lambda: F.col(column).isNotNull())


def one_of(flag: str, column: str, allowed: Sequence[str], issue: str = "invalid_value") -> Rule:
    values = list(allowed)
    return Rule(flag, column, issue, lambda: F.col(column).isin(values))


def holds(flag: str, column: str, issue: str, predicate: Callable[[Column], Column]) -> Rule:
    return Rule(flag, column, issue, lambda: predicate(F.col(column)))


@dataclass(frozen=True)
class EntityRecipe:
    """How one raw entity is harmonised, validated and quarantined."""

    entity: str
    raw_table: str
    key: str
    harmonize: Callable[[DataFrame], DataFrame]
    rules: tuple[Rule, ...]
    columns: tuple[str, ...]
    snapshot: tuple[str, ...]
    needs: tuple[str, ...] = ()
    lineage: tuple[str, ...] = field(default=("_source_file", "_load_timestamp"))

    @property
    def clean_table(self) -> str:
        return f"clean_{self.entity}"


def flag_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a never-null ``_fail_*`` flag per rule and their OR as ``_has_any_failure``."""
    flags = {r.column: ~F.coalesce(r.passes(), F.lit(False)) for r in rules}
    out = df.withColumns(flags)
    any_fail = F.lit(False)
    for r in rules:
        any_fail = any_fail | F.col(r.column)
    return out.withColumn(ANY_FAILURE, any_fail)


def passing(flagged: DataFrame) -> DataFrame:
    """Rows that fail no rule."""
    return flagged.where(~F.col(ANY_FAILURE))


def record_snapshot(columns: Sequence[str]) -> Column:
    """JSON object of the chosen fields as text, with nulls written as ``"NULL"``."""
    return F.to_json(
        F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("NULL")).alias(c) for c in columns])
    )


def quarantine(flagged: DataFrame, recipe: EntityRecipe, rejected_at: Column | None = None) -> DataFrame:
    """One row per (failing row, failed rule) in a single pass, no union of branches."""
    failed = F.filter(
        F.array(
            *[
                F.when(
                    F.col(r.column),
                    F.struct(F.lit(r.field).alias("affected_field"), F.lit(r.issue).alias("issue_type")),
                )
                for r in recipe.rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    stamp = rejected_at if rejected_at is not None else F.current_timestamp()
    return (
        flagged.where(F.col(ANY_FAILURE))
        .select(
            F.lit(recipe.clean_table).alias("source_table"),
            F.col(recipe.key).cast("string").alias("record_key"),
            F.explode(failed).alias("_failure"),
            record_snapshot(recipe.snapshot).alias("record_data"),
            F.col("_source_file"),
            stamp.alias("rejected_at"),
        )
        .select(
            "source_table",
            "record_key",
            F.col("_failure.affected_field").alias("affected_field"),
            F.col("_failure.issue_type").alias("issue_type"),
            "record_data",
            "_source_file",
            "rejected_at",
        )
    )


def expectation_counts(flagged: DataFrame, recipe: EntityRecipe) -> DataFrame:
    """Pass and fail counts of every rule of one entity, measured before filtering."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(r.column)).alias(r.column) for r in recipe.rules
    ]
    totals = flagged.agg(*aggs)
    per_rule = F.array(
        *[
            F.struct(F.lit(i).alias("ordinal"), F.lit(r.flag).alias("rule"), F.col(r.column).alias("failed"))
            for i, r in enumerate(recipe.rules)
        ]
    )
    return totals.select(F.col("_rows"), F.inline(per_rule)).select(
        F.lit(recipe.entity).alias("entity"),
        "rule",
        (F.col("_rows") - F.col("failed")).alias("passed_rows"),
        F.col("failed").alias("failed_rows"),
        "ordinal",
    )


def file_rule_counts(flagged: DataFrame, recipe: EntityRecipe) -> DataFrame:
    """Per source file and rule: rows that pass and fail it, and rows of the file that pass every rule."""
    failed = [F.count_if(F.col(r.column)).alias(r.column) for r in recipe.rules]
    totals = flagged.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(~F.col(ANY_FAILURE)).alias("clean_rows"), *failed
    )
    per_rule = F.array(*[F.struct(F.lit(r.flag).alias("rule"), F.col(r.column).alias("failed_rows")) for r in recipe.rules])
    return totals.select("source_file", "_rows", "clean_rows", F.inline(per_rule)).select(
        F.lit(recipe.entity).alias("entity"), "source_file", "rule", (F.col("_rows") - F.col("failed_rows")).alias("passed_rows"), "failed_rows", "clean_rows"
    )


def entity_counts(flagged: DataFrame, recipe: EntityRecipe) -> DataFrame:
    """One row of reconciliation counts for an entity, from one aggregate pass.

    ``rejected_count`` counts distinct (record_key, _source_file) pairs among
    failing rows, a null key being one value; ``rejected_rows`` counts the
    failing rows exactly; ``quarantine_rows`` counts (row, failed rule) pairs.
    """
    failures = sum((F.col(r.column).cast("long") for r in recipe.rules), F.lit(0).cast("long"))
    return flagged.agg(
        F.count(F.lit(1)).alias("bronze_count"),
        F.count_if(~F.col(ANY_FAILURE)).alias("silver_count"),
        F.count_if(F.col(ANY_FAILURE)).alias("rejected_rows"),
        F.count_distinct(
            F.when(F.col(ANY_FAILURE), F.struct(F.col(recipe.key).cast("string"), F.col("_source_file")))
        ).alias("rejected_count"),
        F.sum(failures).alias("quarantine_rows"),
    ).select(F.lit(recipe.entity).alias("entity"), "*")


def audit_log(counts: DataFrame, audit_time: Column | None = None) -> DataFrame:
    """Reconciliation per entity: the project's count by distinct key and file, plus an exact one."""
    stamp = audit_time if audit_time is not None else F.current_timestamp()
    return counts.select(
        "entity",
        "bronze_count",
        "silver_count",
        "rejected_count",
        (F.col("bronze_count") - F.col("silver_count") - F.col("rejected_count")).alias("reconciliation_diff"),
        "rejected_rows",
        (F.col("bronze_count") - F.col("silver_count") - F.col("rejected_rows")).alias("exact_diff"),
        stamp.alias("audit_timestamp"),
    )


def entity_of(source_table: Column) -> Column:
    return F.regexp_replace(source_table, "^clean_", "")


def issue_summary(rejected: DataFrame, audit: DataFrame, samples: int = 3) -> DataFrame:
    """Rejections per entity, field and issue, their rate against bronze volume and samples.

    Samples are the smallest ``record_data`` texts of each group. They are
    chosen with a per-group top-n that Spark applies before the shuffle, so
    a group never gathers more than ``samples`` snapshots in one task.
    """
    keyed = rejected.select(
        entity_of(F.col("source_table")).alias("entity"), "affected_field", "issue_type", "record_data"
    )
    group = ["entity", "affected_field", "issue_type"]
    counts = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("rejected_count"))
    w = Window.partitionBy(*group).orderBy("record_data")
    sample = (
        keyed.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= samples)
        .groupBy(*group)
        .agg(F.array_sort(F.collect_list("record_data")).alias("_samples"))
    )
    totals = audit.select("entity", F.col("bronze_count").alias("_total"))
    return (
        counts.join(sample, group, "left")
        .join(F.broadcast(totals), "entity", "left")
        .select(
            *group,
            F.col("rejected_count").cast("int").alias("rejected_count"),
            F.coalesce(F.col("_total"), F.lit(0)).cast("int").alias("total_entity_records"),
            F.when(F.coalesce(F.col("_total"), F.lit(0)) == 0, F.lit(0.0))
            .otherwise(ratio_half_up(F.col("rejected_count"), F.col("_total"), 2, scale=100))
            .alias("rejection_rate_pct"),
            F.to_json(F.coalesce(F.col("_samples"), F.array().cast("array<string>"))).alias("sample_records"),
        )
    )


def rejection_ranking(rejected: DataFrame) -> DataFrame:
    """Rank entities and (entity, issue type) groups by quarantine rows, ties sharing a rank.

    Entities and issue types are small fixed sets, so the final ranking
    windows run over a handful of pre-aggregated rows.
    """
    per_issue = (
        rejected.select(entity_of(F.col("source_table")).alias("entity"), "issue_type")
        .groupBy("entity", "issue_type")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
    )
    per_entity = per_issue.groupBy("entity").agg(F.sum("rejected_count").alias("entity_total"))
    ranked_entities = per_entity.withColumn(
        "entity_rank", F.rank().over(Window.orderBy(F.desc("entity_total"))).cast("int")
    )
    return (
        per_issue.withColumn("rank_in_all", F.rank().over(Window.orderBy(F.desc("rejected_count"))).cast("int"))
        .join(ranked_entities, "entity")
        .select("entity", "issue_type", "rejected_count", "rank_in_all", "entity_total", "entity_rank")
    )
