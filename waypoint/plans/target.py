"""A target from nothing: dimension changes with their ledger, a first update, and an inventory of all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypoint.plans.maintenance import ACTIVE_FLAG, DIMENSION_COMMENT, DIMENSION_SCHEMA, roster_source, seed
from waypoint.plans.migrations import apply_pending
from waypoint.sources.tables import add_column, comment_of, ensure_table, read_current
from waypoint.streaming.update import Layout, read_tables, update

CREATE, ADD_FLAG, SEED = "create truck_details", "add active_flag to truck_details", "seed truck_details from the roster"
CHANGES = [("00_create_truck_details", CREATE), ("01_add_active_flag", ADD_FLAG), ("02_seed_truck_details", SEED)]


def create_target(
    spark: SparkSession, root: str, landing: str, roster: DataFrame, target: str = "dev", landing_glob: str = "*.json"
) -> DataFrame:
    """Create every table under `root`, ingest all landed files, and return the inventory.

    The three dimension changes run in order and are recorded in the ledger once
    each. Roster rows that cannot key a truck are kept in `truck_details_rejects`.
    Running it again repeats no change and no row.
    """
    dimension, ledger, layout = f"{root}/truck_details", f"{root}/_migrations", Layout(f"{root}/pings")
    without_flag = StructType([f for f in DIMENSION_SCHEMA if f.name != ACTIVE_FLAG.name])
    steps = {
        CREATE: lambda: ensure_table(spark, dimension, without_flag, DIMENSION_COMMENT),
        ADD_FLAG: lambda: add_column(spark, dimension, ACTIVE_FLAG),
        SEED: lambda: seed(spark, dimension, roster_source(roster), f"{dimension}_rejects"),
    }
    files = spark.createDataFrame([("pre", name, f"pre/{name}", text) for name, text in CHANGES], "phase string, migration_id string, file_name string, sql_text string")
    apply_pending(spark, files, ledger, target, "pre", execute=lambda text: steps[text]())
    update(spark, layout, landing, lambda: read_current(spark, dimension), landing_glob=landing_glob)
    return inventory(spark, layout, {"truck_details": dimension, "_migrations": ledger})


def inventory(spark: SparkSession, layout: Layout, others: dict[str, str]) -> DataFrame:
    """table_name, comment, columns and rows of the tables of a deployment and of `others`, given by path."""
    tables = {name: (read_current(spark, path), path) for name, path in others.items()}
    tables |= {name: (table, layout.about(name)) for name, table in read_tables(spark, layout).items()}
    rows = [
        table.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(comment_of(spark, path)).alias("comment"), F.lit(len(table.columns)).cast("long").alias("columns"), "rows"
        )
        for name, (table, path) in tables.items()
    ]
    found = rows[0]
    for row in rows[1:]:
        found = found.union(row)
    return found
