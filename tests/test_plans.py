"""Plan shape of the main jobs: what a scan reads, what reaches it, and what runs once per row.

These properties do not change results, only cost, so they are checked on
the optimized and physical plans rather than on rows.
"""

from pyspark.sql import functions as F

from waypoint.functions.parsing import DECIMAL_PATTERN, INSTANT_PATTERN
from waypoint.plans import audit, silver
from waypoint.sources.landing import SINGLE, with_parsed


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typing_runs_once_per_row(spark, tables_small):
    # Validation filters the parsed values; it must not push a second copy
    # of the parse below the projection.
    plan = optimized(silver.clean_pings_batch(spark, tables_small))
    assert plan.count(INSTANT_PATTERN) == 1
    assert plan.count(DECIMAL_PATTERN) == 2


def test_filters_on_raw_columns_reach_the_scan(spark, tables_small):
    typed = silver.typed_bronze(spark, tables_small)
    plan = physical(typed.where(F.col("truck_id") == "T-0001"))
    assert "EqualTo(truck_id,T-0001)" in plan


def test_scans_read_only_needed_columns(spark, tables_small):
    counts = physical(audit.rescued_row_counts(spark, tables_small))
    assert "ReadSchema: struct<_rescued_data:string>" in counts
    typed = physical(silver.typed_bronze(spark, tables_small))
    # Drifted fields in Bronze are never read by the typed projection.
    assert "fuel_percent" not in typed
    assert "lat:" not in typed


def test_flat_objects_are_parsed_once(spark):
    # The two parses that judge nested or broken lines stay behind the condition.
    lines = spark.createDataFrame([('{"a": 1}',)], "body string")
    plan = optimized(with_parsed(lines).select(SINGLE))
    condition, _, parses = plan.partition(" ELSE ")
    assert "RLIKE" in condition and "array<string>" not in condition.lower() and "ArrayType" not in condition
    assert "ArrayType" in parses
