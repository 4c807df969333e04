"""Nearest reporting trucks against a plain comparison of all pairs."""

import datetime as dt
import math
import random

import pytest

from conftest import data_dir
from waypoint.operators.nearest import nearest
from waypoint.plans import journeys
from waypoint.plans.silver import clean_pings_batch

POINT = "id string, latitude double, longitude double"


def metres(a, b):
    la, lo, lb, lp = (math.radians(x) for x in (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def all_pairs(points, candidates, k):
    """Per id its k nearest others as (metres, id), nearest first."""
    out = {}
    for name, *place in points:
        near = sorted((round(metres(place, other)), o) for o, *other in candidates if o != name)
        out[name] = near[:k]
    return out


def by_id(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r[0], r[1])):
        assert r[1] == len(out.setdefault(r[0], [])) + 1
        out[r[0]].append((r[3], r[2]))
    return out


def made_up_places():
    """Towns of different density, a yard with a third of all trucks, both poles, and both sides of longitude 180."""
    rnd = random.Random(8)
    places = [(90.0, 12.0), (90.0, -70.0), (-90.0, 3.0), (10.0, 180.0), (10.0, -180.0), (10.0, 179.9999), (0.0, 0.0), (-0.001, 0.0)]
    for spread in (1e-4, 1e-2, 1.0, 60.0):
        lat, lon = rnd.uniform(-25, 25), rnd.uniform(-110, 110)
        places += [(lat + rnd.uniform(-spread, spread), lon + rnd.uniform(-spread, spread)) for _ in range(60)]
    places += [(41.5, -87.25)] * (len(places) // 2)
    return [(f"T{n:03d}", *place) for n, place in enumerate(places)]


@pytest.mark.parametrize("step", [1, 2, 90, 1000])
def test_nearest_equals_all_pairs(spark, step):
    points = made_up_places()
    candidates = points[::step]
    found = by_id(nearest(spark.createDataFrame(points, POINT), spark.createDataFrame(candidates, POINT), 3))
    assert found == {k: v for k, v in all_pairs(points, candidates, 3).items() if v}


def test_comparisons_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr("waypoint.operators.nearest.PLACES_PER_TASK", 20)
    points = spark.createDataFrame(made_up_places(), POINT)
    few = nearest(points, points, 3)
    assert "REPARTITION_BY_NUM" in few._jdf.queryExecution().executedPlan().toString()
    assert by_id(few) == all_pairs(made_up_places(), made_up_places(), 3)


def test_no_candidates_give_no_rows(spark):
    points = spark.createDataFrame(made_up_places()[:5], POINT)
    assert nearest(points, points.limit(0), 3).isEmpty() and nearest(points.limit(0), points, 3).isEmpty()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_backups_over_tables(spark, which):
    tables = str(data_dir() / which)
    now = max(r[0] for r in spark.read.parquet(f"{tables}/bronze_pings.parquet").select("_ingested_at").collect())
    last = {}
    for truck, *ping in clean_pings_batch(spark, tables).select("truck_id", "event_ts", "latitude", "longitude").collect():
        last[truck] = max(last.get(truck, ping), ping)
    points = [(truck, *ping[1:]) for truck, ping in last.items()]
    reporting = [p for p in points if last[p[0]][0] > now - dt.timedelta(hours=24)]
    assert by_id(journeys.nearest_backup_trucks(spark, tables)) == all_pairs(points, reporting, 3)
