"""What the watermark loses, against a replay run by run in plain Python, and its repair."""

import datetime as dt
import random

import pytest

from conftest import data_dir
from waypoint.contract import PING_CONTRACT
from waypoint.plans import lateness
from waypoint.plans.serving import extend_history
from waypoint.plans.silver import clean, clean_pings_batch, process_new_runs, silver_by_runs, typed_bronze

KEY = list(PING_CONTRACT.key)
TYPED = "truck_id string, latitude double, longitude double, event_ts timestamp, _ingested_at timestamp, _source_file string, _rescued_data string"


def runs_of(typed):
    """Valid rows as (run, key), and the runs in order."""
    by_run = {}
    for r in typed.collect():
        if None in (r.truck_id, r.event_ts, r.latitude, r.longitude) or not (-90 <= r.latitude <= 90 and -180 <= r.longitude <= 180):
            continue
        by_run.setdefault(r._ingested_at, []).append((r.truck_id, r.event_ts, r.latitude, r.longitude))
    return sorted(by_run.items())


def replay(runs, delay):
    """late rows, kept pings and the most remembered keys of a replay batch by batch; and the late rows themselves."""
    newest, kept, held, peak, late = None, set(), set(), 0, []
    for run, keys in runs:
        mark = newest - delay if newest else None
        for key in keys:
            if mark is not None and key[1] <= mark:
                late.append((run, key))
            elif key not in kept:
                kept.add(key)
                held.add(key)
        newest = max([k[1] for k in keys] + ([newest] if newest else []))
        held = {k for k in held if k[1] > newest - delay}
        peak = max(peak, len(held))
    return late, kept, peak


def made_up_rows():
    """Late pings, resends, clocks ahead of their run, and a third of all rows from one truck."""
    rnd, start, rows = random.Random(9), dt.datetime(2026, 3, 1), []
    for n in range(900):
        run = start + dt.timedelta(minutes=15 * rnd.randrange(60))
        ago = rnd.choice([1, 5, 12, 60, 400, 2000, -3, -200 if n % 50 == 0 else 2])
        truck = "hot" if n % 3 == 0 else rnd.choice(["fast", "b", ""]) if ago < 0 else rnd.choice("abc")
        rows.append((truck, 1.0, float(rnd.randrange(3)), run - dt.timedelta(minutes=ago), run, f"f{n}", None))
        if n % 4 == 0:
            rows.append((*rows[-1][:4], run + dt.timedelta(minutes=rnd.choice([0, 15, 3000])), f"again{n}", None))
    return rows


@pytest.fixture(params=["made up", "sf0.001", "odd", "empty"])
def typed(request, spark):
    if request.param in ("made up", "empty"):
        return spark.createDataFrame(made_up_rows() if request.param == "made up" else [], TYPED)
    return typed_bronze(spark, str(data_dir() / request.param))


def test_losses_per_delay_equal_a_replay(spark, typed):
    runs, minutes = runs_of(typed), (0, 10, 60, 360, 4320)
    pings = clean(typed).count()
    expected = []
    for m in minutes:
        late, kept, peak = replay(runs, dt.timedelta(minutes=m))
        expected.append((m, len(late), len(kept), pings - len(kept), peak))
    assert sorted(map(tuple, lateness.losses_per_delay(typed, minutes).collect())) == expected


def test_losses_to_fast_clocks_equal_a_replay(spark, typed):
    from waypoint.functions.rules import ping_rules
    from waypoint.operators.runs import replay_silver

    runs, delay = runs_of(typed), dt.timedelta(minutes=10)
    late, kept, _ = replay(runs, delay)
    expected = {}
    for run, key in late:
        earlier = [(r, k) for r, keys in runs if r < run for k in keys]
        fair = [k[1] for r, k in earlier if k[1] <= r]
        if not fair or key[1] > max(fair) - delay:
            newest = max(k[1] for _, k in earlier)
            expected.setdefault(min(k[0] for _, k in earlier if k[1] == newest), []).append(key)
    lead = lambda truck: max((k[1] - r).total_seconds() for r, keys in runs for k in keys if k[0] == truck)
    expected = sorted((t, len(keys), len(set(keys) - kept), lead(t)) for t, keys in expected.items())
    found = lateness.fast_clocks(typed, replay_silver(typed, ping_rules()))
    assert sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_late_pings_are_recovered_once(spark, which, tmp_path):
    tables = str(data_dir() / which)
    typed, dim, work = typed_bronze(spark, tables), spark.read.parquet(f"{tables}/truck_details.parquet"), str(tmp_path)
    silver = process_new_runs(typed, work)
    before = silver.count()
    history = extend_history(silver, dim, f"{work}/history").count()
    added = lateness.recover_late(typed, dim, work, f"{work}/history")
    lost = clean(typed).join(silver_by_runs(spark, tables), KEY, "left_anti")
    assert added.select(*KEY).distinct().exceptAll(lost.select(*KEY)).isEmpty()
    assert added.select(*KEY).distinct().count() == lost.count() == clean_pings_batch(spark, tables).count() - before > 0
    assert lateness.recover_late(typed, dim, work, f"{work}/history").isEmpty()
    # Later updates repeat no recovered ping, also when it is sent again.
    resent = typed.withColumn("_ingested_at", typed["_ingested_at"] + dt.timedelta(days=100))
    again = process_new_runs(typed.union(resent.join(lost.select(*KEY), KEY, "left_semi").select(*typed.columns)), work)
    assert again.count() == again.select(*KEY).distinct().count() == clean(typed).count()
    assert extend_history(again, dim, f"{work}/history").count() == history + added.count()
