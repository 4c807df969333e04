"""Audit jobs: how raw rows fare in cleaning, and what the watermark drops.

All of them read Bronze, type it as the Silver stream does, and count or
label rows; none changes a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT
from waypoint.functions.dates import seconds_between, utc_date
from waypoint.functions.rules import all_pass, ping_rules
from waypoint.operators.keys import duplicate_keys, key_counts as count_keys, match_counts, with_key_count
from waypoint.operators.quality import problem_rows, rule_metrics, with_disposition
from waypoint.operators.conform import conform
from waypoint.operators.runs import flag_late, kept_rows, run_watermarks
from waypoint.plans.silver import typed_bronze
from waypoint.sources.landing import FIELDS, OBJECT, SINGLE, line_kind, with_parsed
from waypoint.sources.tables import read_input

C = PING_CONTRACT
KEY = list(C.key)
ROW_COLUMNS = [C.entity, C.latitude, C.longitude, C.event_time, C.ingested_at, C.source_file]


def expectation_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per named rule, raw rows passing and failing, before deduplication."""
    return rule_metrics(typed_bronze(spark, tables), ping_rules(C))


def key_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows per typed ping key, NULL parts grouping together."""
    return count_keys(typed_bronze(spark, tables), KEY, "key_count")


def key_multiplicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw row with the number of raw rows sharing its typed ping key."""
    typed = typed_bronze(spark, tables).select(*ROW_COLUMNS)
    return with_key_count(typed, KEY, "bronze_key_count")


def problem_rows_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows that are duplicated, incomplete or out of range, with their key multiplicity."""
    typed = typed_bronze(spark, tables)
    counted = with_key_count(typed, KEY, "bronze_key_count")
    return problem_rows(counted, ping_rules(C), "bronze_key_count")


def row_disposition(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw row labelled with what cleaning does to it."""
    typed = typed_bronze(spark, tables).select(*ROW_COLUMNS)
    counted = with_key_count(typed, KEY, "bronze_key_count")
    return with_disposition(counted, ping_rules(C), "bronze_key_count")


def rescued_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows, and raw rows carrying rescued data."""
    bronze = read_input(spark, tables, "bronze_pings")
    return bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col(C.rescued).isNotNull()).alias("rescued_rows"),
    )


def silver_duplicate_check(spark: SparkSession, tables: str) -> DataFrame:
    """Ping keys held by more than one valid raw row: what deduplication must collapse."""
    typed = typed_bronze(spark, tables)
    valid = typed.where(all_pass(ping_rules(C)))
    return duplicate_keys(valid, KEY, "duplicate_count")


def silver_key_counts(flagged: DataFrame) -> DataFrame:
    return count_keys(kept_rows(flagged, C), KEY, "silver_key_count")


def null_safe_key_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw row matched to Silver by ping key, NULL matching NULL."""
    typed = typed_bronze(spark, tables)
    silver_counts = silver_key_counts(flag_late(typed, ping_rules(C), C))
    matched = match_counts(typed.select(*ROW_COLUMNS), silver_counts, KEY, "silver_key_count")
    return matched.withColumn("in_silver", F.col("silver_key_count") > 0)


def quality_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Every problem raw row, each copy listed, against Silver: how many Silver rows hold it and why."""
    rules = ping_rules(C)
    typed = typed_bronze(spark, tables)
    # Silver holds a key once if any valid copy of it came in time, so one aggregate serves both counts.
    marked = typed.join(run_watermarks(typed, rules, C), C.ingested_at, "left")
    in_time = all_pass(rules) & ~F.coalesce(F.col(C.event_time) <= F.col("watermark"), F.lit(False))
    counts = F.struct(F.count("*").alias("bronze"), F.max(in_time.cast("long")).alias("silver")).alias("counts")
    matched = match_counts(typed.select(*ROW_COLUMNS), marked.groupBy(*KEY).agg(counts), KEY, "counts", default=None)
    counted = matched.select(
        *ROW_COLUMNS, F.col("counts.bronze").alias("bronze_key_count"),
        F.col("counts.silver").alias("silver_key_count"), (F.col("counts.silver") > 0).alias("in_silver"),
    )
    labelled = with_disposition(problem_rows(counted, rules, "bronze_key_count"), rules, "bronze_key_count")
    return labelled.select(
        C.entity,
        C.event_time,
        C.latitude,
        C.longitude,
        C.ingested_at,
        C.source_file,
        "bronze_key_count",
        "silver_key_count",
        "in_silver",
        "silver_disposition",
    ).orderBy(F.col(C.ingested_at).desc(), F.col(C.entity).asc())


def late_rows_report(spark: SparkSession, tables: str) -> DataFrame:
    """Valid raw rows the streaming watermark drops as late, with the watermark they missed."""
    flagged = flag_late(typed_bronze(spark, tables), ping_rules(C), C)
    late = flagged.where(F.col("late"))
    kept = kept_rows(flagged, C).select(*KEY).withColumn("in_silver", F.lit(True))
    joined = late.join(kept, KEY, "left")
    return joined.select(*ROW_COLUMNS, "watermark", F.coalesce(F.col("in_silver"), F.lit(False)).alias("in_silver"))


def ingestion_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per triggered run: rows received and what validation, deduplication and the watermark did."""
    rules = ping_rules(C)
    required, coordinates = rules
    typed = typed_bronze(spark, tables)
    per_run = typed.groupBy(C.ingested_at).agg(
        F.count_distinct(C.source_file).alias("files"),
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col(C.rescued).isNotNull()).alias("rescued_rows"),
        F.count_if(required.fails).alias("required_failed"),
        F.count_if(coordinates.fails).alias("coordinates_failed"),
    )
    marks = run_watermarks(typed, rules, C)
    flagged = flag_late(typed, rules, C, marks)
    late = flagged.groupBy(C.ingested_at).agg(F.count_if(F.col("late")).alias("late_rows"))
    silver = kept_rows(flagged, C).groupBy(C.ingested_at).agg(F.count(F.lit(1)).alias("silver_rows"))
    out = (
        per_run.join(marks, C.ingested_at, "left")
        .join(late, C.ingested_at, "left")
        .join(silver, C.ingested_at, "left")
    )
    return out.select(
        C.ingested_at,
        "files",
        "bronze_rows",
        "rescued_rows",
        "required_failed",
        "coordinates_failed",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        "watermark",
    )


def drift_containment_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw file with drifted fields: drifted rows, and how many rows still pass both rules."""
    typed = typed_bronze_with(spark, tables, ["fuel_percent", "lat"])
    rows = typed.groupBy(C.source_file).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("fuel_percent").isNotNull()).alias("fuel_percent_rows"),
        F.count_if(F.col("lat").isNotNull()).alias("lat_rows"),
        F.count_if(all_pass(ping_rules(C))).alias("valid_rows"),
    )
    return rows.where((F.col("fuel_percent_rows") > 0) | (F.col("lat_rows") > 0))


def typed_bronze_with(spark: SparkSession, tables: str, keep: list[str]) -> DataFrame:
    return conform(read_input(spark, tables, "bronze_pings"), C, keep=keep)


def valid_bronze(spark: SparkSession, tables: str) -> DataFrame:
    return typed_bronze(spark, tables).where(all_pass(ping_rules(C)))


def lateness_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC ingestion date: approximate p50, p90, p99 and exact max of arrival delay in seconds."""
    valid = valid_bronze(spark, tables)
    delays = valid.select(
        utc_date(C.ingested_at).alias("day"), seconds_between(C.ingested_at, C.event_time).alias("delay")
    )
    per_day = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("delay").alias("max_delay"),
    )
    return per_day.select(
        "day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_delay"
    )


def daily_active_trucks_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC event date: estimated distinct trucks with a valid ping (HyperLogLog++)."""
    valid = valid_bronze(spark, tables)
    return valid.groupBy(utc_date(C.event_time).alias("day")).agg(
        F.approx_count_distinct(C.entity, rsd).alias("active_trucks")
    )


def top_pinging_trucks(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The n trucks sending the most raw rows, with their share of all rows."""
    bronze = read_input(spark, tables, "bronze_pings").select(C.entity)
    per_truck = bronze.groupBy(C.entity).agg(F.count(F.lit(1)).alias("bronze_rows"))
    total = per_truck.agg(F.sum("bronze_rows")).scalar()
    ranked = per_truck.where(F.col(C.entity).isNotNull()).orderBy(F.col("bronze_rows").desc(), F.col(C.entity).asc()).limit(n)
    return ranked.select(C.entity, "bronze_rows", (F.col("bronze_rows") / total).alias("share"))


def rescued_field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level keys found in rescued payloads: rows holding each, first and last ingestion."""
    bronze = read_input(spark, tables, "bronze_pings").select(C.rescued, C.ingested_at)
    payloads = with_parsed(bronze.where(F.col(C.rescued).isNotNull()), C.rescued)
    objects = payloads.where(line_kind(C.rescued, F.col(FIELDS), F.col(SINGLE)) == OBJECT)
    fields = objects.select(F.explode(F.array_distinct(F.map_keys(FIELDS))).alias("field_name"), C.ingested_at)
    return fields.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(C.ingested_at).alias("first_ingested_at"),
        F.max(C.ingested_at).alias("last_ingested_at"),
    )
