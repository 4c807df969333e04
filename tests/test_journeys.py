"""Jobs along time against plain Python, also with a third of all rows on one truck."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from compare import assert_same
from conftest import data_dir
from waypoint.operators.along_time import in_force
from waypoint.plans import journeys, journeys_sql
from waypoint.plans.silver import clean_pings_batch

CLEAN = "truck_id string, latitude double, longitude double, event_ts timestamp"


def km(a, b):
    (la, lo), (lb, lp) = ((math.radians(x) for x in p[1:]) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def time_lines(rows):
    lines = defaultdict(list)
    for truck, lat, lon, ts in rows:
        lines[truck].append((ts, lat, lon))
    return {truck: sorted(pings) for truck, pings in lines.items()}


def plain_mileage(rows):
    days = defaultdict(lambda: [0, 0.0])
    for truck, pings in time_lines(rows).items():
        for before, ping in zip([None, *pings], pings):
            day = days[truck, ping[0].date()]
            day[0] += 1
            day[1] += km(before, ping) if before else 0
    return sorted((*k, n, round(d, 6)) for k, (n, d) in days.items())


def plain_trips(rows, gap=dt.timedelta(minutes=30)):
    out = []
    for truck, pings in time_lines(rows).items():
        trips = []
        for ping in pings:
            if trips and ping[0] - trips[-1][-1][0] <= gap:
                trips[-1].append(ping)
            else:
                trips.append([ping])
        for t in trips:
            out.append((truck, t[0][0], t[-1][0], *t[0][1:], *t[-1][1:], len(t), round(sum(map(km, t, t[1:])), 6)))
    return sorted(out)


def made_up_pings():
    """One truck with a third of the rows; pings at midnight, across longitude 180, at the same time, and 30 minutes apart."""
    rnd, start = random.Random(5), dt.datetime(2026, 3, 1, 22)
    rows = {("", 10.0, 179.9, start), ("", 10.0, -179.9, start + dt.timedelta(hours=2)), ("T", 90.0, 5.0, start), ("T", 90.0, 7.0, start)}
    rows |= {("edge", 1.0, float(n), start + dt.timedelta(minutes=30 * n)) for n in range(6)}
    rows |= {("edge", 1.0, 9.0, start + dt.timedelta(minutes=180, microseconds=1))}
    for n in range(1500):
        truck = "hot" if n % 3 == 0 else f"T{n % 40}"
        rows.add((truck, rnd.uniform(-90, 90), rnd.uniform(-180, 180), start + dt.timedelta(seconds=rnd.randrange(400_000))))
    return sorted(rows)


def rounded(df):
    return sorted((*r[:-1], round(r[-1], 6)) for r in df.collect())


def test_mileage_and_trips_equal_plain_python(spark):
    rows = made_up_pings()
    clean = spark.createDataFrame(rows, CLEAN).repartition(6)
    assert rounded(journeys.mileage_per_day(clean)) == plain_mileage(rows)
    assert rounded(journeys.trips(clean)) == plain_trips(rows)
    assert journeys.mileage_per_day(clean.limit(0)).isEmpty() and journeys.trips(clean.limit(0)).isEmpty()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_mileage_and_trips_over_tables(spark, which):
    tables = str(data_dir() / which)
    rows = [tuple(r) for r in clean_pings_batch(spark, tables).select("truck_id", "latitude", "longitude", "event_ts").collect()]
    assert rounded(journeys.daily_truck_mileage(spark, tables)) == plain_mileage(rows)
    assert rounded(journeys.truck_trips(spark, tables)) == plain_trips(rows)


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (journeys.point_in_time_history, journeys_sql.PINGS_WITH_RECORD_IN_FORCE_SQL), (journeys.silent_trucks, journeys_sql.SILENT_TRUCKS_SQL),
], ids=["point_in_time_history", "silent_trucks"])
def test_against_sql(spark, which, job, sql):
    tables = str(data_dir() / which)
    assert_same(job(spark, tables), tables, sql)


def test_record_in_force_equals_plain_python(spark):
    rnd, start = random.Random(6), dt.datetime(2026, 3, 1)
    at = lambda: start + dt.timedelta(minutes=rnd.randrange(600))
    key = lambda: rnd.choice(["hot", "a", "b", "", None])
    events = [(key(), at(), n) for n in range(600)]
    records = [(key(), rnd.choice([at(), None]), rnd.choice([None, "x", "y"]), rnd.choice([None, True, False])) for _ in range(120)]
    greatest = lambda r: (r[1], r[2] is not None, r[2] or "", r[3] is not None, r[3] or False)
    expected = []
    for k, t, n in events:
        found = [r for r in records if k is not None and r[0] == k and r[1] is not None and r[1] <= t]
        expected.append((n, max(found, key=greatest)[1:] if found else None))
    result = in_force(
        spark.createDataFrame(events, "k string, t timestamp, n int"),
        spark.createDataFrame(records, "k string, since timestamp, v string, flag boolean"), "k", "t", "since",
    )
    assert sorted((r["n"], r["record"] and tuple(r["record"])) for r in result.collect()) == expected
