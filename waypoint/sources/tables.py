"""Tables addressed by path under one storage root.

Input tables are single Parquet datasets named `<name>.parquet` inside a
folder. Derived tables that change as a whole (stored views, rebuilt layers,
the dimension) are versioned: each version's data sits in its own directory,
and an append-only commit log holds one row per committed version with the
schema readers must apply. Readers take the newest committed row, so they
never see a half-written result, and a failed write leaves the previous
version current. Adding a nullable column commits the same data directory
with a wider schema (old files read NULL there), so it rewrites nothing.
This assumes one writer per table, as the update and change jobs run one at
a time.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from waypoint.session import fresh_work_dir

COMMIT_LOG = "_commits"
COMMENT = "_comment"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LOG_SCHEMA = "seq bigint, version string, schema_json string, committed_at timestamp, note string"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back.

    Cuts the lineage at files that survive lost executors, and gives Spark the
    table's true size, by which it decides alone whether to broadcast it. The
    shuffle files behind the table are removed as soon as it is written.
    """
    spark, path = df.sparkSession, fresh_work_dir(df.sparkSession, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def new_version_id() -> str:
    """Sortable, unique version name: microseconds since the epoch, then a random suffix."""
    return f"v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def _log(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/{COMMIT_LOG}"


def version_path(table_path: str, version: str) -> str:
    return f"{table_path.rstrip('/')}/{version}"


def _newest_commit(spark: SparkSession, table_path: str):
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(_log(table_path))
        rows = log.orderBy(F.col("seq").desc()).limit(1).collect()
    except AnalysisException:
        # No commit log yet: the table was never committed.
        return None
    return rows[0] if rows else None


def current(spark: SparkSession, table_path: str) -> tuple[str, StructType] | None:
    """The newest committed (version, schema), or None for a table never committed."""
    row = _newest_commit(spark, table_path)
    if row is None:
        return None
    return row["version"], StructType.fromJson(json.loads(row["schema_json"]))


def commit(spark: SparkSession, table_path: str, version: str, schema: StructType, note: str | None = None) -> None:
    """Append one row to the commit log; from then on readers see `version` with `schema`.

    `note` is free text kept with the commit, such as what the version was built from.
    """
    # Commit order: nanoseconds since the epoch on the (single) writer.
    entry = spark.createDataFrame(
        [(time.time_ns(), version, schema.json(), note)], "seq bigint, version string, schema_json string, note string"
    )
    entry = entry.select("seq", "version", "schema_json", F.current_timestamp().alias("committed_at"), "note")
    entry.coalesce(1).write.mode("append").parquet(_log(table_path))


def current_note(spark: SparkSession, table_path: str) -> str | None:
    """The note of the newest commit, or None."""
    row = _newest_commit(spark, table_path)
    return row["note"] if row is not None else None


def write_version(df: DataFrame, table_path: str, note: str | None = None) -> str:
    """Write `df` as a new version and commit it once the write has finished."""
    version = new_version_id()
    df.write.mode("errorifexists").parquet(version_path(table_path, version))
    commit(df.sparkSession, table_path, version, df.schema, note)
    return version


def read_current(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    """Read the newest committed version; an empty DataFrame of `schema` if there is none."""
    found = current(spark, table_path)
    if found is None:
        if schema is None:
            raise FileNotFoundError(f"table has no committed version: {table_path}")
        return spark.createDataFrame([], schema)
    version, stored = found
    return spark.read.schema(stored).parquet(version_path(table_path, version))


def has_table(spark: SparkSession, table_path: str) -> bool:
    return current(spark, table_path) is not None


def describe(spark: SparkSession, table_path: str, comment: str) -> None:
    """Store what a table is for, beside its data, unless it has a comment."""
    spark.createDataFrame([(comment,)], "comment string").coalesce(1).write.mode("ignore").parquet(f"{table_path.rstrip('/')}/{COMMENT}")


def comment_of(spark: SparkSession, table_path: str) -> str | None:
    """The stored comment of a table, or None."""
    try:
        return spark.read.schema("comment string").parquet(f"{table_path.rstrip('/')}/{COMMENT}").first()["comment"]
    except AnalysisException:
        return None


def ensure_table(spark: SparkSession, table_path: str, schema: StructType, comment: str | None = None) -> bool:
    """Create an empty table with `schema` and a comment unless one exists. Returns True if it was created."""
    if has_table(spark, table_path):
        return False
    if comment:
        describe(spark, table_path, comment)
    write_version(spark.createDataFrame([], schema), table_path)
    return True


def add_column(spark: SparkSession, table_path: str, field: StructField) -> bool:
    """Add a nullable column unless present; rows already written read NULL. Returns True if added."""
    found = current(spark, table_path)
    if found is None:
        raise FileNotFoundError(f"table has no committed version: {table_path}")
    version, schema = found
    if field.name in schema.fieldNames():
        return False
    commit(spark, table_path, version, StructType([*schema.fields, StructField(field.name, field.dataType, True)]))
    return True


def append_rows(df: DataFrame, table_path: str) -> None:
    """Append rows to the current version, aligned to its schema; the commit is unchanged."""
    spark = df.sparkSession
    found = current(spark, table_path)
    if found is None:
        raise FileNotFoundError(f"table has no committed version: {table_path}")
    version, schema = found
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    aligned.write.mode("append").parquet(version_path(table_path, version))
