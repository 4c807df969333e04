"""Jobs that type, check and clean raw pings.

Each job takes the session and the folder holding the input tables
(`bronze_pings.parquet`, `truck_details.parquet`, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT, PingContract
from waypoint.functions.rules import ping_rules
from waypoint.operators.conform import conform
from waypoint.operators.quality import apply_rules
from waypoint.operators.runs import deduplicate_batch, flag_late, kept_rows, run_statistics, watermarks_of
from waypoint.session import fresh_work_dir
from waypoint.sources.tables import read_input, stored


def typed_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze pings cast to the Silver schema, one row per raw row."""
    return conform(read_input(spark, tables, "bronze_pings"), PING_CONTRACT)


def clean(typed: DataFrame, validate_first: bool = True) -> DataFrame:
    """Typed pings to Silver in batch: valid, one row per ping key.

    Validating before or after deduplicating gives the same rows in batch,
    because validity depends only on the key's own columns.
    """
    rules = ping_rules(PING_CONTRACT)
    if validate_first:
        return deduplicate_batch(apply_rules(typed, rules), PING_CONTRACT)
    return apply_rules(deduplicate_batch(typed, PING_CONTRACT), rules)


def conform_types(spark: SparkSession, tables: str) -> DataFrame:
    """Raw text pings cast to typed columns; unreadable values are NULL, drifted fields dropped."""
    return typed_bronze(spark, tables)


def clean_pings_batch(spark: SparkSession, tables: str) -> DataFrame:
    """All raw pings cleaned in one batch: typed, valid, one row per ping key, no lateness rule."""
    return clean(typed_bronze(spark, tables))


def late_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Valid typed Bronze rows with the watermark of their run and whether it drops them."""
    return flag_late(typed_bronze(spark, tables), ping_rules(PING_CONTRACT), PING_CONTRACT)


def silver_by_runs(spark: SparkSession, tables: str) -> DataFrame:
    """The Silver table the triggered stream builds, one micro-batch per recorded run."""
    return kept_rows(late_flags(spark, tables), PING_CONTRACT)


def process_new_runs(typed: DataFrame, folder: str, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """Append the Silver rows of runs not yet processed, then record those runs; returns the Silver table.

    `folder` holds `silver/` and `runs/` (per run: rows read, failures per
    rule, greatest valid event time), which carry the watermark from one call
    to the next. A ping kept earlier is not kept again; only Silver rows after
    the last watermark can meet new ones, so only those are read, or all if no
    run is recorded. Runs are recorded last: a call that stopped in between,
    also the first, is repeated without copies.
    Rows without a run time belong to the first call.
    """
    c, spark, rules = contract, typed.sparkSession, ping_rules(contract)

    def table(name: str, like: DataFrame) -> DataFrame:
        spark.createDataFrame([], like.schema).coalesce(1).write.mode("ignore").parquet(f"{folder}/{name}")
        return spark.read.schema(like.schema).parquet(f"{folder}/{name}")

    done = table("runs", run_statistics(typed, rules, c))
    silver = table("silver", typed.select(*c.typed_columns))
    last, newest = done.agg(F.unix_micros(F.max(c.ingested_at)), F.unix_micros(F.max("newest_event"))).first()
    new = typed if last is None else typed.where(F.col(c.ingested_at) > F.timestamp_micros(F.lit(last)))
    runs = stored(run_statistics(new, rules, c), "new-runs")
    marks = stored(watermarks_of(done.unionByName(runs), c), "run-watermarks")
    kept = kept_rows(flag_late(new, rules, c, marks), c)
    earlier = silver
    if newest is not None:
        earlier = silver.where(F.col(c.event_time) > F.timestamp_micros(F.lit(newest - c.delay_seconds * 1_000_000)))
    kept = kept.join(earlier.select(*c.key), list(c.key), "left_anti")
    kept.select(*c.typed_columns).write.mode("append").parquet(f"{folder}/silver")
    runs.write.mode("append").parquet(f"{folder}/runs")
    return table("silver", silver)


def bronze_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Type, validate and deduplicate raw pings under a 10-minute watermark, run by run, into a Silver table."""
    return process_new_runs(typed_bronze(spark, tables), fresh_work_dir(spark, "bronze-to-silver"))
