"""Apply-once bookkeeping for change files: checksums, plans and ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.text import is_blank, sha256_hex

SKIP = "SKIP"
CONFLICT = "CONFLICT"
EMPTY = "EMPTY"
APPLY = "APPLY"

LEDGER_COLUMNS = ["migration_id", "checksum", "phase", "applied_at", "bundle_target", "commit_sha"]


def with_checksum(files: DataFrame, text: str = "sql_text") -> DataFrame:
    """Add `checksum`, the SHA-256 hex of the raw text, before any placeholder is filled."""
    return files.withColumn("checksum", sha256_hex(text))


def plan(files: DataFrame, ledger: DataFrame, targets: DataFrame) -> DataFrame:
    """For every target and file: SKIP, CONFLICT, EMPTY or APPLY, the first that applies.

    `targets` has one `bundle_target` column. The ledger is first reduced to
    one row per (target, phase, id) holding its recorded checksums, so
    repeated records do not repeat output rows.
    """
    recorded = ledger.groupBy("bundle_target", "phase", "migration_id").agg(
        F.collect_set("checksum").alias("__checksums")
    )
    # The plan holds every pair of file and target.
    per_target = with_checksum(files).crossJoin(targets.select("bundle_target").distinct())
    joined = per_target.join(recorded, ["bundle_target", "phase", "migration_id"], "left")
    status = (
        F.when(F.array_contains(F.col("__checksums"), F.col("checksum")), F.lit(SKIP))
        .when(F.coalesce(F.size("__checksums"), F.lit(0)) > 0, F.lit(CONFLICT))
        .when(is_blank("sql_text"), F.lit(EMPTY))
        .otherwise(F.lit(APPLY))
    )
    return joined.select("bundle_target", "phase", "migration_id", "checksum", status.alias("status"), "file_name")


def history(ledger: DataFrame, phase: str | None = None) -> DataFrame:
    """Ledger rows in order of application, optionally of one phase."""
    rows = ledger if phase is None else ledger.where(F.col("phase") == phase)
    return rows.select(*LEDGER_COLUMNS).orderBy("applied_at")


def double_records(ledger: DataFrame) -> DataFrame:
    """(target, phase, id) recorded more than once, with how many distinct checksums."""
    return (
        ledger.groupBy("bundle_target", "phase", "migration_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("checksum").alias("checksums"))
        .where(F.col("records") > 1)
    )


def orphans(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger rows whose (phase, id) matches no change file."""
    keys = files.select("phase", "migration_id").distinct()
    return ledger.join(keys, ["phase", "migration_id"], "left_anti").select(*LEDGER_COLUMNS)


def checksum_mismatches(ledger: DataFrame) -> DataFrame:
    """(phase, id) recorded with more than one distinct checksum across all targets."""
    return (
        ledger.groupBy("phase", "migration_id")
        .agg(F.count_distinct("bundle_target").alias("targets"), F.count_distinct("checksum").alias("checksums"))
        .where(F.col("checksums") > 1)
    )
