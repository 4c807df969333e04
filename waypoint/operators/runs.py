"""What a triggered stream does to recorded runs, computed as one batch job.

Bronze remembers which run ingested each row (`_ingested_at`). Replaying the
Silver stream run by run would cost one micro-batch per run; the same result
follows from three declarative steps:

1. per run, the greatest event time among valid rows (one aggregate);
2. per run, the watermark: the greatest of those over earlier runs, minus the
   delay (a running max over the per-run table, whose size is the number of
   runs, not of rows);
3. a valid row is late when its event time is at or before its run's
   watermark; among the others, a key is kept by the first run that holds it.

This is the rule Structured Streaming applies when rules are checked before
the watermark (so only valid rows advance it) and the deduplication key holds
the event time (so a key's state outlives every copy that is not late).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT, PingContract
from waypoint.functions.rules import Rule, all_pass
from waypoint.sources.tables import stored


def run_statistics(typed: DataFrame, rules: list[Rule], contract: PingContract = PING_CONTRACT) -> DataFrame:
    """One row per run: rows read, failures per rule, and the greatest event time among valid rows."""
    return typed.groupBy(contract.ingested_at).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(r.fails).alias(f"{r.name}_failed") for r in rules],
        F.max(F.when(all_pass(rules), F.col(contract.event_time))).alias("newest_event"),
    )


def watermarks_of(runs: DataFrame, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """The watermark each run of a `run_statistics` table ran with (NULL for the first)."""
    # Global order over runs: one row per run, so this window is small.
    earlier = Window.orderBy(contract.ingested_at).rowsBetween(Window.unboundedPreceding, -1)
    delay = F.make_dt_interval(secs=F.lit(contract.delay_seconds))
    return runs.select(contract.ingested_at, (F.max("newest_event").over(earlier) - delay).alias("watermark"))


def run_watermarks(typed: DataFrame, rules: list[Rule], contract: PingContract = PING_CONTRACT) -> DataFrame:
    """The watermark of every run, stored: one small table that joins without moving the rows."""
    return stored(watermarks_of(run_statistics(typed, rules, contract), contract), "run-watermarks")


def flag_late(
    typed: DataFrame, rules: list[Rule], contract: PingContract = PING_CONTRACT, marks: DataFrame | None = None
) -> DataFrame:
    """Valid rows with their run's `watermark` (from `marks`, by default of these rows) and a `late` flag."""
    c = contract
    marks = run_watermarks(typed, rules, contract) if marks is None else marks
    valid = typed.where(all_pass(rules))
    flagged = valid.join(marks, c.ingested_at, "left")
    late = F.coalesce(F.col(c.event_time) <= F.col("watermark"), F.lit(False))
    return flagged.select(*typed.columns, "watermark", late.alias("late"))


def kept_rows(flagged: DataFrame, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """The Silver rows: per key not dropped as late, one copy from the first run holding it.

    The copy is the least by (run, file, rescued payload), NULL first, so
    reruns pick the same one.
    """
    c = contract
    lineage = [c.ingested_at, c.source_file, c.rescued]
    on_time = flagged.where(~F.col("late"))
    kept = on_time.groupBy(*c.key).agg(F.min(F.struct(*[F.col(x) for x in lineage])).alias("__copy"))
    return kept.select(*c.key, *[F.col(f"__copy.{x}").alias(x) for x in lineage]).select(*c.typed_columns)


def replay_silver(typed: DataFrame, rules: list[Rule], contract: PingContract = PING_CONTRACT) -> DataFrame:
    """The Silver table a triggered stream builds from these runs."""
    return kept_rows(flag_late(typed, rules, contract), contract)


def deduplicate_batch(valid: DataFrame, contract: PingContract = PING_CONTRACT) -> DataFrame:
    """One row per ping key, with no lateness rule: the lineage of the least copy by (run, file, payload)."""
    c = contract
    lineage = [c.ingested_at, c.source_file, c.rescued]
    kept = valid.groupBy(*c.key).agg(F.min(F.struct(*[F.col(x) for x in lineage])).alias("__copy"))
    return kept.select(*c.key, *[F.col(f"__copy.{x}").alias(x) for x in lineage]).select(*c.typed_columns)
