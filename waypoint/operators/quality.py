"""Expectations: filtering by rules, per-rule metrics, problem rows, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.rules import Rule, all_pass, disposition


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep the rows that pass every rule (expect-or-drop)."""
    return df.where(all_pass(rules))


def rule_metrics(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: `rule, passed, failed`, each rule judged on its own.

    A single aggregation pass over the input (partial counts per task, one
    tiny final merge), then the per-rule counts are unpivoted into rows.
    """
    counts = df.agg(
        *[F.count_if(r.passes).alias(f"p{i}") for i, r in enumerate(rules)],
        *[F.count_if(r.fails).alias(f"f{i}") for i, r in enumerate(rules)],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.col(f"p{i}").alias("passed"),
                    F.col(f"f{i}").alias("failed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(rows)


def problem_rows(df: DataFrame, rules: list[Rule], key_count: str) -> DataFrame:
    """Rows that fail any rule or whose key occurs more than once."""
    return df.where((F.col(key_count) > 1) | ~all_pass(rules))


def with_disposition(df: DataFrame, rules: list[Rule], key_count: str, name: str = "silver_disposition") -> DataFrame:
    """Label each row with what cleaning does to it (NULL when it is kept)."""
    return df.withColumn(name, disposition(rules, key_count))
