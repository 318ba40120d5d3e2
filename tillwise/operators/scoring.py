"""Explainable returns-fraud scoring.

Customers' return profiles are scored by five weighted rules against
75th-percentile thresholds. The thresholds are one row, broadcast to every
task, so scoring is a single map-side projection. Every customer is scored
before any text is generated, and only flagged customers reach the model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.marts import return_history
from tillwise.operators.stats import approx_percentile, discrete_percentile, with_position

#: Score at or above which a customer is flagged for investigation.
FLAG_CUTOFF = 40
#: Smallest return count that can count as "high", whatever the percentile.
MIN_COUNT_THRESHOLD = 3


@dataclass(frozen=True)
class WeightedRule:
    name: str
    weight: int
    fires: Callable[[], Column]


#: The five rules, in reporting order, with their weights (they add up to 100).
FRAUD_RULES: tuple[WeightedRule, ...] = (
    WeightedRule("high_return_count", 20, lambda: F.col("total_returns") > F.col("count_threshold")),
    WeightedRule("high_total_refund", 25, lambda: F.col("total_refund_value") > F.col("refund_threshold")),
    WeightedRule("high_avg_refund", 20, lambda: F.col("avg_refund_per_return") > F.col("avg_refund_threshold")),
    WeightedRule(
        "high_approval_rate", 15, lambda: (F.col("approval_rate") > 90) & (F.col("total_returns") >= 2)
    ),
    WeightedRule("multiple_reasons", 20, lambda: F.col("distinct_reason_count") >= 3),
)

PROFILE_COLUMNS = [
    "customer_id",
    "customer_name",
    "segment",
    "region",
    "total_returns",
    "total_refund_value",
    "avg_refund_per_return",
    "distinct_reason_count",
    "return_reasons",
    "approved_count",
    "approval_rate",
]


def return_profiles(returns: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with known returns: the inputs to scoring."""
    return return_history(returns, customers).withColumnRenamed("approval_rate_pct", "approval_rate").select(
        *PROFILE_COLUMNS
    )


def quantile_thresholds(profiles: DataFrame, approximate: bool = False) -> DataFrame:
    """One row of 75th-percentile thresholds; no row when there are no profiles.

    The exact form uses the discrete percentile (smallest value with at
    least 75% of customers at or below it); the approximate form a one-pass
    sketch for very many customers.
    """
    metrics = profiles.select(
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("metric"), F.col("total_returns").cast("double").alias("value")),
                F.struct(F.lit("refund").alias("metric"), F.col("total_refund_value").cast("double").alias("value")),
                F.struct(F.lit("avg").alias("metric"), F.col("avg_refund_per_return").cast("double").alias("value")),
            )
        ).alias("m")
    ).select("m.metric", "m.value")
    pct = approx_percentile if approximate else discrete_percentile
    p75 = pct(metrics, "value", 0.75, by=["metric"], out="p75")

    def pick(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == F.lit(metric), F.col("p75")))

    row = p75.agg(pick("count").alias("_count"), pick("refund").alias("_refund"), pick("avg").alias("_avg"))
    return row.where(F.col("_count").isNotNull()).select(
        F.greatest(F.col("_count"), F.lit(float(MIN_COUNT_THRESHOLD))).alias("count_threshold"),
        F.col("_refund").alias("refund_threshold"),
        F.col("_avg").alias("avg_refund_threshold"),
    )


def score_rules(df: DataFrame, rules: tuple[WeightedRule, ...] = FRAUD_RULES) -> DataFrame:
    """Add ``score_<rule>`` (its weight when it fires, else 0) and their sum ``anomaly_score``."""
    scores = {f"score_{r.name}": F.when(r.fires(), F.lit(r.weight)).otherwise(F.lit(0)).cast("int") for r in rules}
    total = sum((F.col(k) for k in scores), F.lit(0))
    return df.withColumns(scores).withColumn("anomaly_score", total.cast("int"))


def explain_rules(scored: DataFrame, rules: tuple[WeightedRule, ...] = FRAUD_RULES) -> DataFrame:
    """``rules_violated``: each fired rule as 'name (weight)', in rule order, joined by ', '."""
    parts = [F.when(F.col(f"score_{r.name}") > 0, F.lit(f"{r.name} ({r.weight})")) for r in rules]
    return scored.withColumn("rules_violated", F.concat_ws(", ", *parts))


def return_anomaly_scores(profiles: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every profile scored from 0 to 100 with the rules that fired."""
    with_limits = profiles.crossJoin(F.broadcast(thresholds))
    scored = explain_rules(score_rules(with_limits))
    return scored.select(
        *PROFILE_COLUMNS,
        *[f"score_{r.name}" for r in FRAUD_RULES],
        "anomaly_score",
        "rules_violated",
    )


def flag_customers(scored: DataFrame, cutoff: int = FLAG_CUTOFF) -> DataFrame:
    """Customers scoring at least ``cutoff``, numbered highest first."""
    kept = scored.where(F.col("anomaly_score") >= cutoff).select(
        "customer_id",
        "customer_name",
        "segment",
        "region",
        "total_returns",
        "total_refund_value",
        "anomaly_score",
        "rules_violated",
    )
    return with_position(kept, [F.desc("anomaly_score"), F.desc("total_refund_value"), F.asc("customer_id")])
