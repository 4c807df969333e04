"""Rebuilds: of all derived tables from retained raw rows, also under a changed reading rule, of the history alone, and their preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT, PingContract
from waypoint.operators.dimension import corrected, with_newest_record
from waypoint.plans.maintenance import KEY, RECORDED_AT, backfill_active_flag
from waypoint.plans.serving import enriched_history, extend_history, refresh_history
from waypoint.plans.silver import clean_pings_batch, process_new_runs, silver_by_runs, typed_bronze
from waypoint.session import fresh_work_dir
from waypoint.sources.tables import read_input
from waypoint.streaming.update import Layout, read_history, read_silver, rebuild


def full_refresh_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every raw ping as one micro-batch on new checkpoints and return the rebuilt history.

    No row is late on a fresh checkpoint, so Silver becomes the batch-cleaned
    pings, and each is joined to today's dimension attributes.
    """
    layout = Layout(fresh_work_dir(spark, "full-refresh"))
    generation, _ = rebuild(
        spark,
        layout,
        lambda: read_input(spark, tables, "truck_details"),
        bronze_source=f"{tables.rstrip('/')}/bronze_pings.parquet",
    )
    return read_history(spark, generation)


def adopt_renamed_latitude(spark: SparkSession, tables: str) -> DataFrame:
    """Read `lat` where `latitude` is NULL, from now on and in a rebuild of all derived tables; returns the pings this recovers."""
    generation, _ = rebuild(
        spark,
        Layout(fresh_work_dir(spark, "adopt-latitude")),
        lambda: read_input(spark, tables, "truck_details"),
        bronze_source=f"{tables.rstrip('/')}/bronze_pings.parquet",
        renamed={PING_CONTRACT.latitude: "lat"},
    )
    keys = list(PING_CONTRACT.key)
    known = clean_pings_batch(spark, tables).select(*keys)
    return read_silver(spark, generation).join(known, keys, "left_anti").select(*PING_CONTRACT.typed_columns)


def selective_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Renew only the enriched history, from Silver as it is, after the dimension was backfilled."""
    work = fresh_work_dir(spark, "selective-refresh")
    silver = process_new_runs(typed_bronze(spark, tables), work)
    extend_history(silver, read_input(spark, tables, "truck_details"), f"{work}/history")
    return refresh_history(silver, backfill_active_flag(spark, tables), f"{work}/history")


def history_changes(stored_history: DataFrame, new_history: DataFrame, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """Per truck, the pings that a new history would add, remove, or give other attributes.

    A ping has one row per matching dimension row. Both histories are counted
    per ping and attributes, one upwards and one downwards, so that equal rows
    cancel out whatever their order and number of copies.
    """
    c = contract
    columns = lambda h: [*c.key, *[F.col(a) if a in h.columns else F.lit(None).alias(a) for a in c.attributes]]
    old, new = F.struct(F.lit(1).alias("old"), F.lit(0).alias("new")), F.struct(F.lit(0).alias("old"), F.lit(1).alias("new"))
    both = stored_history.select(*columns(stored_history), old.alias("side")).union(new_history.select(*columns(new_history), new.alias("side")))
    # Spread by ping once; both counts below then need no further exchange.
    rows = both.repartition(*c.key).groupBy(*c.key, *c.attributes).agg(F.sum("side.old").alias("old"), F.sum("side.new").alias("new"))
    pings = rows.groupBy(*c.key).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("differs")
    )
    count = lambda condition, name: F.count_if(condition).alias(name)
    return pings.where("differs").groupBy(c.entity).agg(
        count(F.col("old") == 0, "pings_added"), count(F.col("new") == 0, "pings_removed"),
        count((F.col("old") > 0) & (F.col("new") > 0), "pings_restamped"),
    )


def refresh_preview(spark: SparkSession, tables: str) -> DataFrame:
    """What a full refresh after a correction of the dimension would change in the history, per truck; changes no table."""
    dim = read_input(spark, tables, "truck_details")
    today = corrected(with_newest_record(dim, read_input(spark, tables, "truck_roster"), KEY, RECORDED_AT))
    return history_changes(enriched_history(silver_by_runs(spark, tables), dim), enriched_history(clean_pings_batch(spark, tables), today))
