"""Changes to a keyed dimension: key checks, insert-only merge, backfill, correction from newer records.

A merge source must key each row uniquely. Rows with a NULL key, or a key
held by more than one source row, are rejected rather than guessed between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.operators.latest import latest_per_key

NULL_KEY = "NULL_KEY"
REPEATED_KEY = "REPEATED_KEY"


def key_rejects(source: DataFrame, key: str) -> DataFrame:
    """Source rows that cannot key a merge, each copy listed, with `reason`."""
    counts = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    joined = source.join(counts, key, "left").select(*[source[c] for c in source.columns], "__n")
    reason = F.when(F.col(key).isNull(), F.lit(NULL_KEY)).when(F.col("__n") > 1, F.lit(REPEATED_KEY))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("__n")


def unique_source(source: DataFrame, key: str) -> DataFrame:
    """Source rows whose key is not NULL and held by exactly one row.

    One aggregate, with no join back: keys seen once keep their only row.
    """
    others = [c for c in source.columns if c != key]
    per_key = source.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"), F.any_value(F.struct(*others)).alias("__row")
    )
    return per_key.where(F.col("__n") == 1).select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


def missing_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Usable source rows whose key matches no target key exactly: what an insert-only merge adds."""
    usable = unique_source(source, key)
    keys = target.select(key).where(F.col(key).isNotNull())
    return usable.join(keys, key, "left_anti")


def backfilled(target: DataFrame, source: DataFrame, key: str, column: str) -> DataFrame:
    """Fill NULLs of `column` from the usable source row with the same key; nothing else changes.

    Row count is kept: the usable source holds each key once.
    """
    fill = unique_source(source, key).select(F.col(key).alias("__k"), F.col(column).alias("__fill"))
    joined = target.join(fill, target[key] == fill["__k"], "left")
    return joined.select(
        *[F.coalesce(target[c], F.col("__fill")).alias(c) if c == column else target[c] for c in target.columns]
    )


def with_newest_record(target: DataFrame, records: DataFrame, key: str, since: str) -> DataFrame:
    """Add `record`: the newest of `records` with the row's key, NULL if there is none.

    Records without a key or a `since` time don't count; of equally new ones
    the greatest by the other columns counts, in the target's order.
    """
    attributes = [c for c in target.columns if c != key and c in records.columns]
    dated = records.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(F.col(key).alias("__k"), since, *attributes)
    newest = latest_per_key(dated, ["__k"], [since, *attributes])
    record = newest.select("__k", F.struct(since, *attributes).alias("record"))
    return target.join(record, target[key] == record["__k"], "left").select(*target.columns, "record")


def corrected(matched: DataFrame) -> DataFrame:
    """Rows of `with_newest_record` with their record's attributes; a NULL in the record replaces nothing."""
    given = matched.schema["record"].dataType.fieldNames()
    return matched.select(*[
        F.coalesce(F.col(f"record.{c}"), F.col(c)).alias(c) if c in given else F.col(c) for c in matched.columns if c != "record"
    ])


def corrections(matched: DataFrame, key: str, since: str) -> DataFrame:
    """What `corrected` changes: one line per row and attribute, with both values as text."""
    attributes = [c for c in matched.schema["record"].dataType.fieldNames() if c != since]
    values = [
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("old_value"), F.col(f"record.{c}").cast("string").alias("new_value"))
        for c in attributes
    ]
    lines = matched.select(key, F.inline(F.array(*values)), F.col(f"record.{since}").alias(since))
    return lines.where(F.col("new_value").isNotNull() & ~F.col("new_value").eqNullSafe(F.col("old_value")))


def duplicate_dimension_keys(dim: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row (NULL keys form one group), with distinct whole rows among them."""
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.struct(*dim.columns)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )
