"""What the watermark costs: losses per delay, losses to fast clocks, and their repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT, PingContract
from waypoint.functions.rules import all_pass, ping_rules
from waypoint.operators.along_time import slice_of
from waypoint.operators.runs import run_statistics
from waypoint.plans.serving import current_positions_of, enriched_history, extend_history, refresh_view
from waypoint.plans.silver import clean, process_new_runs, silver_by_runs, typed_bronze
from waypoint.session import fresh_work_dir
from waypoint.sources.tables import append_rows, read_current, read_input, stored

C = PING_CONTRACT
DELAY_MINUTES = (10, 60, 360, 1440, 4320)


def newest_events(typed: DataFrame, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """Per run, the greatest valid event time of all runs `before` it, and of all runs up to it (`after`)."""
    c = contract
    # One row per run, so the windows are small.
    order = Window.orderBy(c.ingested_at)
    newest = lambda last: F.max("newest_event").over(order.rowsBetween(Window.unboundedPreceding, last))
    return run_statistics(typed, ping_rules(c), c).select(c.ingested_at, newest(-1).alias("before"), newest(0).alias("after"))


def _forgotten_at(runs: DataFrame) -> DataFrame:
    """slice, above, up_to, forgotten: the run after which an instant in (above, up_to] is passed by the newest event.

    An interval is repeated for every hour it touches, so that instants find theirs by an equi-join.
    """
    steps = runs.where("after is not null").groupBy("after").agg(F.min(C.ingested_at).alias("forgotten"))
    just_before = F.timestamp_micros(F.unix_micros("after") - 1)
    above = F.coalesce(F.lag("after").over(Window.orderBy("after")), just_before)
    hours = F.explode(F.sequence(slice_of(F.col("above")), slice_of(F.col("after"))))
    return steps.withColumn("above", above).select(hours.alias("slice"), "above", F.col("after").alias("up_to"), "forgotten")


def losses_per_delay(typed: DataFrame, delay_minutes: Sequence[int] = DELAY_MINUTES, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """Per watermark delay: rows and pings lost as late, pings kept, and the most keys remembered after a run.

    A ping's later copies are later still, so whether a delay loses it depends
    on its first run alone, and one aggregate over the keys serves all delays.
    """
    c, spark = contract, typed.sparkSession
    runs = stored(newest_events(typed, c), "newest-events")
    lag = F.unix_micros("before") - F.unix_micros(c.event_time)
    late = lambda minutes: F.coalesce(F.col("lag") >= F.lit(minutes * 60_000_000), F.lit(False))
    rows = typed.where(all_pass(ping_rules(c))).join(runs, c.ingested_at).withColumn("lag", lag)
    keys = stored(rows.groupBy(*c.key).agg(
        F.min(F.struct(c.ingested_at, "lag")).alias("first"), *[F.count_if(late(m)).alias(f"late_{m}") for m in delay_minutes]
    ).select(c.event_time, f"first.{c.ingested_at}", "first.lag", *[f"late_{m}" for m in delay_minutes]), "ping-lags")

    delays = F.array(*[F.struct(F.lit(m).cast("long").alias("delay_minutes"), F.col(f"late_{m}").alias("late_rows"), late(m).alias("lost")) for m in delay_minutes])
    per_delay = keys.select(c.event_time, c.ingested_at, F.inline(delays))
    counts = per_delay.groupBy("delay_minutes").agg(
        F.sum("late_rows").alias("late_rows"), F.count_if(~F.col("lost")).alias("silver_rows"), F.count_if("lost").alias("lost_pings")
    )

    # A kept key is remembered from its run until the newest event passes its time by the delay, which the first one may do at once.
    first = runs.agg(F.min("after").alias("first_event"))
    passed = F.timestamp_micros(F.unix_micros(c.event_time) + F.col("delay_minutes") * 60_000_000)
    kept = per_delay.where("not lost").join(F.broadcast(first)).withColumn("passed", F.greatest(passed, "first_event"))
    ended = kept.withColumn("slice", slice_of(F.col("passed"))).join(_forgotten_at(runs), "slice").where("passed > above and passed <= up_to")
    changes = kept.groupBy("delay_minutes", F.col(c.ingested_at).alias("run")).agg(F.count("*").alias("change")).union(
        ended.groupBy("delay_minutes", F.col("forgotten").alias("run")).agg((-F.count("*")).alias("change"))
    )
    in_order = Window.partitionBy("delay_minutes").orderBy("run")
    held = changes.groupBy("delay_minutes", "run").agg(F.sum("change").alias("change")).withColumn("held", F.sum("change").over(in_order))
    peak = held.groupBy("delay_minutes").agg(F.max("held").alias("peak_state_keys"))
    asked = spark.createDataFrame([(m,) for m in delay_minutes], "delay_minutes long")
    found = asked.join(counts, "delay_minutes", "left").join(peak, "delay_minutes", "left")
    return found.na.fill(0).select("delay_minutes", "late_rows", "silver_rows", "lost_pings", "peak_state_keys")


def watermark_tradeoff(spark: SparkSession, tables: str) -> DataFrame:
    """What delays from ten minutes to three days would lose, and how many keys deduplication would remember."""
    return losses_per_delay(typed_bronze(spark, tables))


def fast_clocks(typed: DataFrame, silver: DataFrame, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """Per truck whose clock pushed the watermark ahead: rows and pings that were late only because of it.

    A row is ahead if its event time is later than the run that ingested it.
    The fair watermark is the one without such rows. `silver` holds the pings kept.
    """
    c, rules = contract, ping_rules(contract)
    valid = typed.where(all_pass(rules))
    lead = (F.unix_micros(c.event_time) - F.unix_micros(c.ingested_at)) / F.lit(1_000_000)
    # The greatest event time first, then the smallest truck code.
    newest = F.struct((-F.unix_micros(c.event_time)).alias("ago"), F.col(c.entity).alias("culprit"))
    fair = F.when(lead <= 0, F.unix_micros(c.event_time))
    per_run = valid.groupBy(c.ingested_at).agg(F.min(newest).alias("newest"), F.max(fair).alias("fair"))
    # One row per run, so the window is small.
    earlier = Window.orderBy(c.ingested_at).rowsBetween(Window.unboundedPreceding, -1)
    marks = stored(per_run.select(c.ingested_at, F.min("newest").over(earlier).alias("newest"), F.max("fair").over(earlier).alias("fair")), "run-clocks")
    lag = lambda newest_event: newest_event - F.unix_micros(c.event_time) >= c.delay_seconds * 1_000_000
    lost = valid.join(marks, c.ingested_at).where(lag(-F.col("newest.ago")) & ~F.coalesce(lag(F.col("fair")), F.lit(False)))
    pings = lost.groupBy("newest.culprit", *c.key).agg(F.count("*").alias("rows"))
    kept = silver.select(*c.key, F.lit(True).alias("kept"))
    losses = pings.join(kept, list(c.key), "left").groupBy("culprit").agg(
        F.sum("rows").alias("late_rows"), F.count_if(F.col("kept").isNull()).alias("lost_pings")
    )
    leads = valid.groupBy(c.entity).agg(F.max(lead).alias("max_lead_seconds"))
    return losses.join(leads, losses["culprit"] == leads[c.entity]).select(c.entity, "late_rows", "lost_pings", "max_lead_seconds")


def fast_clock_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Trucks whose clocks run ahead so far that other pings are dropped as late."""
    return fast_clocks(typed_bronze(spark, tables), silver_by_runs(spark, tables))


def recover_late(typed: DataFrame, dim: DataFrame, silver_folder: str, history: str) -> DataFrame:
    """Append the pings that the watermark lost to Silver and, enriched, to the history; returns what the history got.

    Lost are the clean pings that a table lacks, so a run that stopped between
    the two tables is finished by the next, and a further run adds nothing. A
    recovered ping lies behind the watermark, so later runs drop its resends as late.
    """
    spark, keys = typed.sparkSession, list(C.key)
    everything = stored(clean(typed), "clean-pings")
    silver = f"{silver_folder}/silver"
    lost = everything.join(spark.read.schema(everything.schema).parquet(silver).select(*keys), keys, "left_anti")
    lost.select(*C.typed_columns).write.mode("append").parquet(silver)
    missing = everything.join(read_current(spark, history).select(*keys), keys, "left_anti")
    added = stored(enriched_history(missing, dim), "recovered-history")
    append_rows(added, history)
    return added


def recover_late_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Repair Silver and history after late drops, refresh current positions, and return the rows added to the history."""
    typed, dim = typed_bronze(spark, tables), read_input(spark, tables, "truck_details")
    work = fresh_work_dir(spark, "recover-late")
    silver = process_new_runs(typed, work)
    extend_history(silver, dim, f"{work}/history")
    added = recover_late(typed, dim, work, f"{work}/history")
    repaired = spark.read.schema(silver.schema).parquet(f"{work}/silver")
    refresh_view(current_positions_of(repaired, dim), f"{work}/gold_truck_current")
    return added
