"""Change-file jobs: apply pending files once per target, dry-run plans, ledger reports.

A change file is recorded in the ledger once per target and phase, with the
SHA-256 of its raw text. A file recorded with that checksum is skipped; one
recorded only with other checksums was edited after it was applied, and a
blank file is a mistake: both stop the run. The decision for every file is a
join of the files with the ledger; only the ordered application of
statements, when an executor is given, runs file by file on the driver,
because change statements must run one after another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from waypoint.operators.ledger import APPLY, CONFLICT, EMPTY, LEDGER_COLUMNS, checksum_mismatches, double_records, history, orphans, plan
from waypoint.session import fresh_work_dir
from waypoint.sources.tables import append_rows, ensure_table, read_current, read_input

LEDGER_SCHEMA = StructType(
    [
        StructField("migration_id", StringType()),
        StructField("checksum", StringType()),
        StructField("phase", StringType()),
        StructField("applied_at", TimestampType()),
        StructField("bundle_target", StringType()),
        StructField("commit_sha", StringType()),
    ]
)

LEDGER_COMMENT = "Change files applied to each target, once each, with the checksum of their text"


class MigrationStopped(RuntimeError):
    """A run met an edited or blank change file; files before it stay applied and recorded."""


def apply_pending(
    spark: SparkSession,
    files: DataFrame,
    ledger_table: str,
    target: str,
    phase: str,
    commit: str = "local",
    execute: Callable[[str], None] | None = None,
    record_only: bool = False,
    on_stop: str = "raise",
) -> DataFrame:
    """Apply a phase's pending files for one target in file-name order and record each once.

    Creates the ledger if absent. `execute` runs one file's text (for
    example `spark.sql`); `record_only` records pending files that were
    applied by other means, and runs nothing. At the first edited or blank file
    the run stops: with `on_stop="raise"` it raises `MigrationStopped` after
    recording the files before it, with `"report"` it returns.
    Returns the ledger rows this run appended, with `error` NULL, and after a
    stop one more row for the refused file, which the ledger does not get:
    `error` says why (CONFLICT or EMPTY), and it has no time and no commit.
    """
    if (execute is None) != record_only:
        raise ValueError("give either execute or record_only=True")
    ensure_table(spark, ledger_table, LEDGER_SCHEMA, LEDGER_COMMENT)
    ledger = read_current(spark, ledger_table).where((F.col("bundle_target") == target) & (F.col("phase") == phase))
    targets = spark.createDataFrame([(target,)], "bundle_target string")
    decided = plan(files.where(F.col("phase") == phase), ledger, targets)
    stop = decided.where(F.col("status").isin(CONFLICT, EMPTY)).orderBy("file_name").limit(1).collect()
    stop_name = stop[0]["file_name"] if stop else None
    pending = decided.where(F.col("status") == APPLY)
    if stop_name is not None:
        pending = pending.where(F.col("file_name") < F.lit(stop_name))
    run_at = dt.datetime.now(dt.timezone.utc)

    def record(rows: DataFrame, at: dt.datetime) -> None:
        append_rows(
            rows.select(
                "migration_id",
                "checksum",
                "phase",
                F.lit(at).cast("timestamp").alias("applied_at"),
                F.lit(target).alias("bundle_target"),
                F.lit(commit).alias("commit_sha"),
            ),
            ledger_table,
        )

    if record_only:
        record(pending, run_at)
    else:
        # Statements run in file-name order, each recorded right after it succeeds.
        texts = files.select("file_name", "sql_text")
        ordered = pending.join(texts, "file_name").orderBy("file_name").select("file_name", "sql_text").collect()
        for row in ordered:
            execute(row["sql_text"])
            record(pending.where(F.col("file_name") == row["file_name"]), run_at)
    appended = read_current(spark, ledger_table).where(
        (F.col("applied_at") == F.lit(run_at).cast("timestamp"))
        & (F.col("bundle_target") == target)
        & (F.col("phase") == phase)
        & (F.col("commit_sha") == commit)
    )
    if stop and on_stop == "raise":
        why = "edited after it was applied" if stop[0]["status"] == CONFLICT else "blank"
        raise MigrationStopped(f"change {stop[0]['migration_id']} ({stop_name}) is {why}")
    refused = [(r["migration_id"], r["checksum"], phase, None, target, None, r["status"]) for r in stop]
    with_error = StructType([*LEDGER_SCHEMA, StructField("error", StringType())])
    return appended.select(*LEDGER_COLUMNS, F.lit(None).cast("string").alias("error")).union(spark.createDataFrame(refused, with_error))


def _ledger_copy(spark: SparkSession, tables: str) -> str:
    table = f"{fresh_work_dir(spark, 'ledger')}/_migrations"
    ensure_table(spark, table, LEDGER_SCHEMA)
    append_rows(read_input(spark, tables, "migration_ledger"), table)
    return table


def apply_migrations(spark: SparkSession, tables: str, target: str = "prod", phase: str = "pre", commit: str = "local") -> DataFrame:
    """Record a phase's pending change files for one target in file-name order, stopping at an edited or blank file."""
    table = _ledger_copy(spark, tables)
    files = read_input(spark, tables, "migration_files")
    return apply_pending(spark, files, table, target, phase, commit, record_only=True, on_stop="report")


def migration_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Dry run: for every ledger target and change file, SKIP, APPLY, CONFLICT or EMPTY."""
    ledger = read_input(spark, tables, "migration_ledger")
    files = read_input(spark, tables, "migration_files")
    decided = plan(files, ledger, ledger.select("bundle_target"))
    return decided.select("bundle_target", "phase", "migration_id", "checksum", "status")


def migration_history(spark: SparkSession, tables: str, phase: str | None = None) -> DataFrame:
    """Ledger records in order of application, optionally of one phase."""
    return history(read_input(spark, tables, "migration_ledger"), phase)


def ledger_double_records(spark: SparkSession, tables: str) -> DataFrame:
    """Changes recorded more than once for the same target."""
    return double_records(read_input(spark, tables, "migration_ledger"))


def ledger_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Ledger records whose change file no longer exists."""
    return orphans(read_input(spark, tables, "migration_ledger"), read_input(spark, tables, "migration_files"))


def checksum_mismatch_across_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Changes recorded with different checksums in different targets."""
    return checksum_mismatches(read_input(spark, tables, "migration_ledger"))
