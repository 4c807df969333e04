"""Work along each entity's time line that splits by time as well, so that a busy entity fills no single task.

A time line is cut into slices of fixed length, and each slice of each entity is
worked through on its own. Only a short summary of every slice is then put in
order per entity, to carry over what the next slice needs to know.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT, PingContract
from waypoint.functions.distance import kilometres

SLICE_SECONDS = 3600


def slice_of(at: Column, slice_seconds: int = SLICE_SECONDS) -> Column:
    """The number of the time slice that holds an instant."""
    return F.floor(F.unix_micros(at) / F.lit(slice_seconds * 1_000_000)).cast("long")


def stretches(
    pings: DataFrame, gap_seconds: int | None = None, contract: PingContract = PING_CONTRACT, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Neighbouring pings of an entity within one slice, summed up, each with the last ping before it.

    A stretch also ends where the next ping is more than `gap_seconds` later.
    Pings are in order of time, then latitude and longitude, and must not repeat.
    Columns: the entity, `first` and `last` ping (time and coordinates), `pings`,
    `km` along them, and `before`, the last ping of the stretch before (NULL for the entity's first).
    """
    c = contract
    place = F.struct(c.event_time, c.latitude, c.longitude)
    placed = pings.select(c.entity, slice_of(F.col(c.event_time), slice_seconds).alias("slice"), place.alias("ping"))
    in_slice = Window.partitionBy(c.entity, "slice").orderBy("ping")
    steps = placed.withColumn("previous", F.lag("ping").over(in_slice))
    if gap_seconds is None:
        breaks = F.lit(0)
    else:
        breaks = F.when(seconds_apart("previous", "ping", c) > gap_seconds, 1).otherwise(0)
    steps = steps.withColumn("breaks", breaks)
    numbered = steps.withColumn("stretch", F.sum("breaks").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    km = F.when(F.col("breaks") == 0, kilometres(F.col("previous"), F.col("ping"), c.latitude, c.longitude))
    summed = numbered.groupBy(c.entity, "slice", "stretch").agg(
        F.min("ping").alias("first"), F.max("ping").alias("last"), F.count("*").alias("pings"), F.coalesce(F.sum(km), F.lit(0.0)).alias("km")
    )
    before = F.lag("last").over(Window.partitionBy(c.entity).orderBy("first"))
    return summed.select(c.entity, "first", "last", "pings", "km", before.alias("before"))


def seconds_apart(earlier: str, later: str, contract: PingContract = PING_CONTRACT) -> Column:
    """Seconds between the times of two pings, to the microsecond."""
    micros = lambda ping: F.unix_micros(F.col(f"{ping}.{contract.event_time}"))
    return (micros(later) - micros(earlier)) / F.lit(1_000_000)


def in_force(
    events: DataFrame, records: DataFrame, key: str, at: str, since: str, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Each event with `record`, the struct of the latest record of its key from `since` at or before `at`.

    Records without a key or a time are never in force. Of records with the same
    key and time the greatest by their other columns, in order, counts. An
    event without a record keeps NULL. `events` is read twice.
    """
    others = [c for c in records.columns if c not in (key, since)]
    dated = records.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    unique = dated.groupBy(key, since).agg(F.max(F.struct(*others)).alias("values"))
    record = F.struct(F.col(since), *[F.col(f"values.{c}").alias(c) for c in others])
    marks = unique.select(key, F.col(since).alias("__at"), slice_of(F.col(since), slice_seconds).alias("__slice"), record.alias("record"))
    sliced = events.withColumns({"__at": F.col(at), "__slice": slice_of(F.col(at), slice_seconds)})

    # What is in force when a slice begins: the latest record of all earlier slices.
    no_record = F.lit(None).cast(marks.schema["record"].dataType)
    slices = marks.select(key, "__slice", "record").union(sliced.select(key, "__slice").distinct().withColumn("record", no_record))
    newest = slices.groupBy(key, "__slice").agg(F.max("record").alias("newest"))
    earlier = Window.partitionBy(key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select(F.col(key).alias("__key"), F.col("__slice").alias("__of"), F.max("newest").over(earlier).alias("carried"))

    # Within a slice, records and events share one order, a record before the events of its time.
    both = sliced.withColumn("record", no_record).withColumn("__event", F.lit(True)).unionByName(
        marks.withColumn("__event", F.lit(False)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(key, "__slice").orderBy("__at", "__event").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("record", F.max("record").over(so_far)).where("__event")
    joined = found.join(carried, (found[key] == carried["__key"]) & (found["__slice"] == carried["__of"]), "left")
    return joined.select(*events.columns, F.coalesce("record", "carried").alias("record"))
