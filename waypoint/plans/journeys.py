"""Jobs along each truck's time line: distance per day, trips, attributes in force, trucks gone silent, help nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypoint.contract import INGESTED_AT, PING_CONTRACT
from waypoint.functions.dates import utc_date
from waypoint.functions.distance import kilometres
from waypoint.operators.along_time import in_force, seconds_apart, stretches
from waypoint.operators.latest import latest_per_key
from waypoint.operators.nearest import nearest
from waypoint.plans.silver import clean_pings_batch
from waypoint.sources.tables import read_input, stored

C = PING_CONTRACT
TRIP_GAP_SECONDS = 30 * 60
SILENCE_HOURS = 24
BACKUPS = 3


def mileage_per_day(clean: DataFrame) -> DataFrame:
    """truck_id, day, pings, distance_km: a leg between neighbouring pings counts on the day it ends."""
    parts = stretches(clean)
    leg = F.coalesce(kilometres(F.col("before"), F.col("first")), F.lit(0.0))
    # A stretch lies within an hour, so within a day.
    return parts.groupBy(C.entity, utc_date(F.col("first.event_ts")).alias("day")).agg(
        F.sum("pings").alias("pings"), F.sum(F.col("km") + leg).alias("distance_km")
    )


def daily_truck_mileage(spark: SparkSession, tables: str) -> DataFrame:
    """Distance that each truck covered per UTC day, over its clean pings."""
    return mileage_per_day(clean_pings_batch(spark, tables))


def trips(clean: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Each truck's trips: pings that follow one another within `gap_seconds`, with start, end and distance."""
    parts = stretches(clean, gap_seconds)
    goes_on = F.coalesce(seconds_apart("before", "first") <= gap_seconds, F.lit(False))
    so_far = Window.partitionBy(C.entity).orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    km = F.col("km") + F.when(goes_on, kilometres(F.col("before"), F.col("first"))).otherwise(0.0)
    numbered = parts.select(C.entity, "first", "last", "pings", km.alias("km"), F.sum(F.when(goes_on, 0).otherwise(1)).over(so_far).alias("trip"))
    found = numbered.groupBy(C.entity, "trip").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pings").alias("pings"), F.sum("km").alias("distance_km")
    )
    return found.select(
        C.entity, F.col("first.event_ts").alias("started_at"), F.col("last.event_ts").alias("ended_at"),
        F.col("first.latitude").alias("start_latitude"), F.col("first.longitude").alias("start_longitude"),
        F.col("last.latitude").alias("end_latitude"), F.col("last.longitude").alias("end_longitude"), "pings", "distance_km",
    )


def truck_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Each truck's trips, split where it sent nothing for more than 30 minutes."""
    return trips(clean_pings_batch(spark, tables))


def point_in_time_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every clean ping with the fleet record in force at its event time, whenever the ping arrived."""
    pings = stored(clean_pings_batch(spark, tables).select(C.entity, C.latitude, C.longitude, C.event_time), "clean-pings")
    roster = read_input(spark, tables, "truck_roster").select(C.entity, "updated_at", *C.attributes)
    found = in_force(pings, roster, C.entity, C.event_time, "updated_at")
    return found.select(*pings.columns, *[F.col(f"record.{a}").alias(a) for a in C.attributes], F.col("record.updated_at").alias("valid_from"))


def silent(clean: DataFrame, dim: DataFrame, newest_run: DataFrame, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """Rows of active trucks without a ping in the last `silence_hours` before the newest run.

    `newest_run` is one row with the instant `now`, NULL if nothing was ever ingested.
    """
    last = clean.groupBy(C.entity).agg(F.max(C.event_time).alias("last_event_ts"))
    fleet = dim.where(F.col(C.entity).isNotNull() & F.coalesce("active_flag", F.lit(True)))
    seen = fleet.join(last, C.entity, "left").join(F.broadcast(newest_run))  # one row
    recent = F.col("last_event_ts") > F.col("now") - F.make_dt_interval(hours=F.lit(silence_hours))
    return seen.where(~F.coalesce(recent, F.lit(False))).select(C.entity, "driver", "home_depot", "last_event_ts")


def silent_trucks(spark: SparkSession, tables: str) -> DataFrame:
    """Active trucks of the fleet that sent no ping for a day, or never did, with whom to contact."""
    newest_run = read_input(spark, tables, "bronze_pings").agg(F.max(INGESTED_AT).alias("now"))
    return silent(clean_pings_batch(spark, tables), read_input(spark, tables, "truck_details"), newest_run)


def backups(clean: DataFrame, newest_run: DataFrame, count: int = BACKUPS, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """For every truck the `count` nearest others that sent a ping in the last `silence_hours` before the newest run.

    Each truck stands where its newest ping puts it. `newest_run` is one row with the instant `now`.
    """
    order = [C.event_time, C.latitude, C.longitude]
    last = latest_per_key(clean.select(C.entity, *order), [C.entity], order).withColumnsRenamed({C.entity: "id", C.latitude: "latitude", C.longitude: "longitude"})
    trucks = stored(last.join(F.broadcast(newest_run)), "last-places")  # one row
    reporting = trucks.where(F.col(C.event_time) > F.col("now") - F.make_dt_interval(hours=F.lit(silence_hours)))
    found = nearest(trucks, reporting, count)
    return found.select(F.col("id").alias(C.entity), "rank", F.col("neighbour").alias(f"backup_{C.entity}"), "distance_m")


def nearest_backup_trucks(spark: SparkSession, tables: str) -> DataFrame:
    """The three nearest trucks that still report, for every truck, to send help or take over its load."""
    newest_run = read_input(spark, tables, "bronze_pings").agg(F.max(INGESTED_AT).alias("now"))
    return backups(clean_pings_batch(spark, tables), newest_run)
