"""Gold jobs: enriched history, current positions and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT
from waypoint.operators.enrich import enrich
from waypoint.operators.latest import latest_per_key
from waypoint.plans.silver import clean_pings_batch, silver_by_runs
from waypoint.session import fresh_work_dir
from waypoint.sources.tables import append_rows, ensure_table, read_current, read_input, write_version

C = PING_CONTRACT
HISTORY_COLUMNS = [C.entity, C.latitude, C.longitude, C.event_time, C.ingested_at, C.source_file]
POSITION_COLUMNS = [C.entity, C.latitude, C.longitude, C.event_time]
# Ties on event time are broken by the later run, then the greater coordinates.
LATEST_ORDER = [C.event_time, C.ingested_at, C.latitude, C.longitude]


def enriched_history(silver: DataFrame, dim: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Each Silver row with its truck's attributes (NULL when the truck is unknown)."""
    return enrich(silver, dim, C.entity, HISTORY_COLUMNS, list(C.attributes), broadcast)


def current_positions_of(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest Silver row per truck joined to the dimension as it is now.

    The latest row is picked before the join, so the join sees one row per
    truck instead of one per ping.
    """
    latest = latest_per_key(silver.select(*POSITION_COLUMNS, C.ingested_at), [C.entity], LATEST_ORDER)
    return enrich(latest, dim, C.entity, POSITION_COLUMNS, list(C.attributes))


def refresh_view(df: DataFrame, table_path: str) -> str:
    """Replace a stored view: write the new result as a version, commit it when complete."""
    return write_version(df, table_path)


def extend_history(silver: DataFrame, dim: DataFrame, table: str) -> DataFrame:
    """Append the Silver rows of runs newer than the history in `table`; returns the history.

    Rows already there keep the attributes they were joined with.
    """
    spark, added = silver.sparkSession, enriched_history(silver, dim)
    ensure_table(spark, table, added.schema)
    last = read_current(spark, table).agg(F.unix_micros(F.max(C.ingested_at))).first()[0]
    if last is not None:
        added = added.where(F.col(C.ingested_at) > F.timestamp_micros(F.lit(last)))
    append_rows(added, table)
    return read_current(spark, table)


def refresh_history(silver: DataFrame, dim: DataFrame, table: str) -> DataFrame:
    """Write the history anew from all of Silver with today's attributes, and switch readers once it is complete.

    Only this table changes; later calls of `extend_history` go on from it.
    """
    write_version(enriched_history(silver, dim), table)
    return read_current(silver.sparkSession, table)


def silver_to_enriched_history(spark: SparkSession, tables: str) -> DataFrame:
    """Event-level history: every Silver row with the attributes its truck had when processed."""
    dim = read_input(spark, tables, "truck_details")
    return extend_history(silver_by_runs(spark, tables), dim, f"{fresh_work_dir(spark, 'enriched-history')}/history")


def current_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Latest valid position of every truck with current attributes, stored as a view, by truck_id."""
    view = current_positions_of(silver_by_runs(spark, tables), read_input(spark, tables, "truck_details"))
    path = f"{fresh_work_dir(spark, 'current-positions')}/gold_truck_current"
    refresh_view(view, path)
    return read_current(spark, path).orderBy(C.entity)


def recent_events(history: DataFrame, n: int = 50) -> DataFrame:
    """The n newest enriched pings, ties broken by the remaining columns ascending, NULL first."""
    columns = [C.entity, C.event_time, C.latitude, C.longitude, "driver", "home_depot", "region"]
    order = [F.col(C.event_time).desc()] + [F.col(c).asc_nulls_first() for c in columns if c != C.event_time]
    return history.select(*columns).orderBy(*order).limit(n)


def recent_enriched_pings(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 newest enriched pings with driver, depot and region."""
    return recent_events(enriched_history(silver_by_runs(spark, tables), read_input(spark, tables, "truck_details")), 50)


def unknown_trucks(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Trucks with clean pings but no dimension row: ping count and first and last event time.

    Pings are reduced to one row per truck before the anti join.
    """
    per_truck = clean.groupBy(C.entity).agg(
        F.count(F.lit(1)).alias("pings"),
        F.min(C.event_time).alias("first_event_ts"),
        F.max(C.event_time).alias("last_event_ts"),
    )
    keys = dim.select(F.col(C.entity).alias("__dim_key")).where(F.col("__dim_key").isNotNull())
    return per_truck.join(keys, per_truck[C.entity] == keys["__dim_key"], "left_anti")


def unknown_truck_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Trucks sending clean pings without a dimension row."""
    return unknown_trucks(clean_pings_batch(spark, tables), read_input(spark, tables, "truck_details"))
