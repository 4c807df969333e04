"""Counting and matching rows by a composite key in which NULL matches NULL.

Counts are computed with `groupBy`, which combines map-side before the
shuffle, and attached back with a null-safe equi-join. This avoids a window
over the key: a window must hold every row of a key in one task, while the
aggregate shuffles one partial count per key and task, and adaptive execution
splits a hot key's partition on the join side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, keys: list[str] | tuple[str, ...], name: str = "key_count") -> DataFrame:
    """One row per distinct key (NULL parts group together) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: list[str] | tuple[str, ...], name: str = "duplicate_count") -> DataFrame:
    """Keys held by more than one row, with that number of rows."""
    return key_counts(df, keys, name).where(F.col(name) > 1)


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> list:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def match_counts(
    df: DataFrame,
    counts: DataFrame,
    keys: list[str] | tuple[str, ...],
    name: str,
    default: int | None = 0,
) -> DataFrame:
    """Left-join per-key counts onto rows, NULL key parts matching NULL.

    Rows whose key has no count get `default`. Every input row is kept once,
    provided `counts` has one row per key.
    """
    left = df.alias("l")
    right = counts.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col(name)).alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.__k{i}")) for i, k in enumerate(keys)]
    joined = left.join(right, reduce(lambda a, b: a & b, cond), "left")
    value = F.col(f"r.{name}")
    if default is not None:
        value = F.coalesce(value, F.lit(default).cast("bigint"))
    return joined.select(*[F.col(f"l.{c}") for c in df.columns], value.alias(name))


def with_key_count(df: DataFrame, keys: list[str] | tuple[str, ...], name: str) -> DataFrame:
    """Attach to every row the number of rows sharing its key, collapsing none."""
    return match_counts(df, key_counts(df, keys, name), keys, name)
