"""Dimension change jobs: seed by insert-only merge, backfill, correct, drop a column, key checks.

The input `truck_details` is copied once into a versioned table under a
fresh work folder; each job then changes that table the way it would change
the live dimension, and returns the table as it stands afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from waypoint.operators.dimension import (
    backfilled,
    corrected,
    corrections,
    duplicate_dimension_keys,
    key_rejects,
    missing_rows,
    with_newest_record,
)
from waypoint.plans.serving import current_positions_of, refresh_view
from waypoint.plans.silver import silver_by_runs
from waypoint.session import fresh_work_dir
from waypoint.sources.tables import (
    add_column,
    append_rows,
    current,
    ensure_table,
    read_current,
    read_input,
    stored,
    write_version,
)

KEY = "truck_id"
RECORDED_AT = "updated_at"
DIMENSION_SCHEMA = StructType(
    [
        StructField("truck_id", StringType()),
        StructField("make", StringType()),
        StructField("model", StringType()),
        StructField("capacity_lbs", IntegerType()),
        StructField("home_depot", StringType()),
        StructField("region", StringType()),
        StructField("driver", StringType()),
        StructField("active_flag", BooleanType()),
    ]
)
DIMENSION_COMMENT = "Trucks of the fleet with their attributes as they are today"
ACTIVE_FLAG = StructField("active_flag", BooleanType())
DIMENSION_COLUMNS = DIMENSION_SCHEMA.fieldNames()


def roster_source(roster: DataFrame) -> DataFrame:
    """Roster rows as merge source: the dimension's columns, without `updated_at`."""
    return roster.select(*[c for c in DIMENSION_COLUMNS if c in roster.columns])


def seed(spark: SparkSession, table: str, source: DataFrame, rejects_table: str | None = None) -> DataFrame:
    """Create the dimension if absent, ensure `active_flag`, insert source trucks not yet present.

    Existing rows never change; rejected source rows (NULL or repeated key)
    become the new version of `rejects_table` when given. Running it again
    inserts nothing and leaves the same rejects.
    """
    ensure_table(spark, table, DIMENSION_SCHEMA, DIMENSION_COMMENT)
    add_column(spark, table, ACTIVE_FLAG)
    if rejects_table is not None:
        write_version(key_rejects(source, KEY), rejects_table)
    target = read_current(spark, table)
    append_rows(missing_rows(target, source, KEY), table)
    return read_current(spark, table)


def backfill(spark: SparkSession, table: str, source: DataFrame, column: str = "active_flag") -> DataFrame:
    """Fill NULL `column` values from the usable source rows and write the result as a new version."""
    target = read_current(spark, table)
    write_version(backfilled(target, source, KEY, column), table)
    return read_current(spark, table)


def correct(spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
    """Bring existing rows in line with each truck's newest fleet record; returns what changed.

    The result is one new version of the table, or none if nothing changes, so a
    rerun returns no row. No row is added or removed, and rows of the enriched
    history keep the attributes they were written with.
    """
    matched = with_newest_record(read_current(spark, table), records, KEY, RECORDED_AT)
    changes = stored(corrections(matched, KEY, RECORDED_AT), "dimension-corrections")
    if not changes.isEmpty():
        write_version(corrected(matched), table)
    return changes


def drop_column(spark: SparkSession, table: str, column: str = "active_flag") -> DataFrame:
    """Write a new version without `column`; nothing happens when it is already gone."""
    found = current(spark, table)
    if found is not None and column in found[1].fieldNames():
        write_version(read_current(spark, table).drop(column), table)
    return read_current(spark, table)


def _dimension_copy(spark: SparkSession, tables: str, purpose: str) -> str:
    table = f"{fresh_work_dir(spark, purpose)}/truck_details"
    write_version(read_input(spark, tables, "truck_details"), table)
    return table


def seed_truck_details(spark: SparkSession, tables: str) -> DataFrame:
    """Insert roster trucks missing from the dimension, never changing existing rows; twice, to show a rerun adds nothing."""
    table = _dimension_copy(spark, tables, "seed-dimension")
    source = roster_source(read_input(spark, tables, "truck_roster"))
    for _ in range(2):
        seeded = seed(spark, table, source, rejects_table=f"{table}_rejects")
    return seeded


def backfill_active_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Fill NULL active_flag values from the roster, idempotently, as a new dimension version."""
    table = _dimension_copy(spark, tables, "backfill-dimension")
    return backfill(spark, table, roster_source(read_input(spark, tables, "truck_roster")))


def correct_truck_details(spark: SparkSession, tables: str) -> DataFrame:
    """Correct trucks from their newest fleet record, refresh current positions, and return every changed value."""
    table = _dimension_copy(spark, tables, "correct-dimension")
    changes = correct(spark, table, read_input(spark, tables, "truck_roster"))
    refresh_view(current_positions_of(silver_by_runs(spark, tables), read_current(spark, table)), f"{table}_positions")
    return changes


def drop_column_contraction(spark: SparkSession, tables: str) -> DataFrame:
    """Remove active_flag from the dimension as a new version."""
    table = _dimension_copy(spark, tables, "contract-dimension")
    return drop_column(spark, table, "active_flag")


def roster_merge_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Roster rows with a NULL or repeated truck_id, each copy listed with the reason."""
    return key_rejects(read_input(spark, tables, "truck_roster"), KEY)


def dimension_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Dimension keys held by more than one row."""
    return duplicate_dimension_keys(read_input(spark, tables, "truck_details"), KEY)
