"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "bronze_pings",
    "landing_lines",
    "truck_details",
    "truck_roster",
    "migration_files",
    "migration_ledger",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, folder: str, sql: str, ordered: bool | int | list[str] = False) -> None:
    """Same columns and the same rows as multisets.

    `ordered=True` also requires the same row order; an integer n requires
    only the first n columns, and a list of names only those columns (the
    sort key) to come in the same order, since rows tied on the sort key may
    come in any order.
    """
    cols, expected = sql_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    a, e = normalize(actual), normalize(expected)
    assert a == e, _diff(a, e)
    if ordered:
        if isinstance(ordered, list):
            idx = [cols.index(c) for c in ordered]
        else:
            idx = list(range(len(cols) if ordered is True else int(ordered)))
        sa = [tuple(_norm(r[i]) for i in idx) for r in actual]
        se = [tuple(_norm(r[i]) for i in idx) for r in expected]
        assert sa == se, "same rows, different order"


def _diff(a: Counter, e: Counter) -> str:
    extra = list((a - e).items())[:5]
    missing = list((e - a).items())[:5]
    return f"rows {sum(a.values())} vs {sum(e.values())}; only in Spark: {extra}; only in SQL: {missing}"
