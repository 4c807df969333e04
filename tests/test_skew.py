"""A hot truck holding a third of all rows: results stay exact when adaptive execution splits it.

The rows are built here: one truck sends every third row, all of them copies
of two pings, the others are spread over two hundred trucks, and odd rows
(NULL key parts, exact copies) are mixed in. Skew thresholds are lowered so
the hot keys' join partition is actually split, then each operator is
compared with a plain-Python count.
"""

import datetime as dt
import random
from collections import Counter

import pytest

from waypoint.operators.keys import with_key_count

SCHEMA = (
    "truck_id string, latitude double, longitude double, event_ts timestamp, "
    "_ingested_at timestamp, _source_file string, _rescued_data string"
)
KEY = ["truck_id", "event_ts", "latitude", "longitude"]
SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_rows():
    rng = random.Random(11)
    start = dt.datetime(2026, 3, 1)
    runs = [start + dt.timedelta(minutes=15 * i) for i in range(4)]
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            # The hot truck resends two pings over and over: two keys hold a third of all rows.
            truck, ts, lat, lon = "HOT", start + dt.timedelta(seconds=i % 2), 41.5, -87.5
        else:
            truck = f"T{rng.randrange(200):03d}"
            ts = start + dt.timedelta(seconds=rng.randrange(1800))
            lat, lon = round(rng.uniform(40, 42), 1), round(rng.uniform(-88, -86), 1)
        rows.append((truck, lat, lon, ts, rng.choice(runs), f"f{rng.randrange(30)}.json", None))
    # Odd rows: NULL key parts and exact copies.
    rows += [(None, 41.0, -87.0, start, runs[0], "odd.json", None)] * 3
    rows += [("HOT", None, -87.0, start, runs[1], "odd.json", '{"x":"1"}')] * 2
    rows += [rows[0]] * 5
    return rows


def test_hot_key_counts_split_and_exact(skewed):
    rows = hot_rows()
    df = skewed.createDataFrame(rows, SCHEMA).repartition(8)
    counted = with_key_count(df, KEY, "n")
    got = Counter((r["truck_id"], r["event_ts"], r["latitude"], r["longitude"], r["n"]) for r in counted.collect())
    per_key = Counter((r[0], r[3], r[1], r[2]) for r in rows)
    want = Counter((r[0], r[3], r[1], r[2], per_key[(r[0], r[3], r[1], r[2])]) for r in rows)
    assert got == want
    plan = counted._jdf.queryExecution().executedPlan().toString()
    # The hot keys' partition on the row side is read in pieces, each joined to its one count row.
    assert "SortMergeJoin(skew=true)" in plan
    assert "AQEShuffleRead skewed" in plan
