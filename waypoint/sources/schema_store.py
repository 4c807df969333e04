"""The stored list of Bronze columns: it only grows, so old data stays readable.

The store is a small Parquet table of promoted field names with the time
each was first seen. Appending a name never rewrites the table, and names
are never removed, so a later run can only widen Bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT
from waypoint.sources.landing import bronze_columns, promote

STORE_SCHEMA = "field_name string, first_seen_at timestamp"


def ensure(spark: SparkSession, store: str) -> None:
    """Create an empty store if there is none; leave an existing one alone."""
    spark.createDataFrame([], STORE_SCHEMA).coalesce(1).write.mode("ignore").parquet(store)


def load(spark: SparkSession, store: str) -> DataFrame:
    ensure(spark, store)
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def stored_names(spark: SparkSession, store: str) -> list[str]:
    return [r["field_name"] for r in load(spark, store).select("field_name").distinct().collect()]


def evolve(spark: SparkSession, store: str, fields: DataFrame, base: tuple[str, ...] = PING_CONTRACT.source_fields) -> list[str]:
    """Promote newly seen field names, append them to the store, return the Bronze source columns.

    `fields` is the output of `discover_fields` over new lines. Only names
    (one row per distinct name) reach the driver.
    """
    stored = load(spark, store)
    known = set(stored_names(spark, store))
    # The field table is read twice below (its names, and the join back to
    # them); keep it so the lines behind it are scanned once, in one part per
    # core, as a table of names has less for each shuffle partition than a task costs.
    fields = fields.coalesce(spark.sparkContext.defaultParallelism).persist()
    try:
        decided = promote(fields, base, stored)
        new = (
            decided.where(F.col("promoted"))
            .select("field_name", "first_seen_at")
            .orderBy("first_seen_at", "field_name")
            .collect()
        )
    finally:
        fields.unpersist()
    fresh = [(r["field_name"], r["first_seen_at"]) for r in new if r["field_name"] not in known]
    if fresh:
        spark.createDataFrame(fresh, STORE_SCHEMA).coalesce(1).write.mode("append").parquet(store)
    return bronze_columns([*known, *[n for n, _ in fresh]], base)
