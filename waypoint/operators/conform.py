"""Typing of raw pings: Bronze text to the fixed Silver schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT, PingContract
from waypoint.functions.parsing import parse_decimal, parse_instant


def _source(df: DataFrame, name: str, dtype: str = "string"):
    # A contract column that never arrived (say, every file so far renamed it)
    # reads as a typed NULL; a rename is never guessed.
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def conform(
    df: DataFrame,
    contract: PingContract = PING_CONTRACT,
    strict: bool = False,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Cast the four source fields, carry lineage, drop every other column.

    One output row per input row. Unreadable coordinates and times become NULL
    (or raise when `strict`). A drifted field such as a renamed latitude stands
    in for a contract field only if the contract says so (`renamed`); list
    drifted fields in `keep` to carry them along as text (absent ones read NULL). The three parsed fields are computed
    together, so selecting only one of them still parses all three; every
    rule and the ping key need all of them anyway.
    """
    c = contract

    def field(name: str):
        return F.coalesce(_source(df, name), *[_source(df, new) for old, new in c.renamed if old == name])

    parsed = F.struct(
        parse_decimal(field(c.latitude), strict).alias(c.latitude),
        parse_decimal(field(c.longitude), strict).alias(c.longitude),
        parse_instant(field(c.event_time), strict).alias(c.event_time),
    )
    # The parsed values leave through a one-row generator. A filter on them
    # (the quality rules, say) then tests the computed values; over a plain
    # projection the optimizer would push the filter below it and run every
    # parse twice per row. Pass-through columns stay outside the generator, so
    # filters on them still reach the scan.
    typed = df.select(
        field(c.entity).cast("string").alias(c.entity),
        _source(df, c.ingested_at, "timestamp").alias(c.ingested_at),
        _source(df, c.source_file).alias(c.source_file),
        _source(df, c.rescued).alias(c.rescued),
        *[_source(df, k).alias(k) for k in keep],
        F.inline(F.array(parsed)),
    )
    return typed.select(*c.typed_columns, *keep)
