"""Triggered streams over small landings the tests write: lateness, resends, drift, dimension changes, rebuilds."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from waypoint.contract import PING_CONTRACT
from waypoint.functions.rules import ping_rules
from waypoint.operators.conform import conform
from waypoint.operators.runs import replay_silver
from waypoint.plans.ingestion import read_bronze
from waypoint.sources import schema_store
from waypoint.streaming import layers
from waypoint.streaming.layers import bronze_writer
from waypoint.streaming.runner import FILE_OPEN_COST, run_available
from waypoint.streaming.update import (
    Layout,
    current_generation,
    progress_table,
    read_history,
    read_silver,
    read_view,
    recover,
    rebuild,
    update,
)

DIM_SCHEMA = (
    "truck_id string, make string, model string, capacity_lbs int, home_depot string, "
    "region string, driver string, active_flag boolean"
)
KEY = list(PING_CONTRACT.key)


def land(folder: Path, name: str, records: list) -> None:
    """Write one landed file; a record is a dict (one JSON object) or raw line text."""
    folder.mkdir(parents=True, exist_ok=True)
    lines = [r if isinstance(r, str) else json.dumps(r) for r in records]
    (folder / name).write_text("\n".join(lines) + "\n")


def ping(truck, ts, lat=41.5, lon=-87.5, **extra):
    return {"truck_id": truck, "latitude": lat, "longitude": lon, "event_ts": ts, **extra}


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def keys_of(df):
    return sorted(
        (r["truck_id"], r["event_ts"].isoformat(), r["latitude"], r["longitude"]) for r in df.select(*KEY).collect()
    )


@pytest.fixture()
def layout(spark, tmp_path):
    return Layout(str(tmp_path / "tables")), tmp_path / "landing"


def dim_of(spark, rows):
    return lambda: spark.createDataFrame(rows, DIM_SCHEMA)


DIM_V1 = [("TRK-A", "Volvo", "VNL", 30000, "Gary", "Midwest", "Ann", True)]
DIM_V2 = [("TRK-A", "Volvo", "VNL", 30000, "Joliet", "Midwest", "Bo", True)]


def test_watermark_resends_and_zero(spark, layout):
    lay, landing = layout
    dim = dim_of(spark, DIM_V1)
    land(landing / "run1", "a.json", [
        ping("TRK-A", "2026-03-01T10:00:00Z"),
        ping("TRK-A", "2026-03-01T10:30:00Z"),
        ping("TRK-A", "2026-03-01T10:30:00Z"),
        # A clock far ahead on an invalid row must not move the watermark.
        ping("TRK-C", "2026-03-01T23:00:00Z", lat=95.0),
        ping("TRK-Z", "2026-03-01T10:05:00Z", lat=0.0),
        ping("TRK-Z", "2026-03-01T10:05:00Z", lat=-0.0),
    ])
    update(spark, lay, str(landing), dim, run_at=utc("2026-03-01T10:45:00"))
    land(landing / "run2", "b.json", [
        ping("TRK-A", "2026-03-01T10:20:00Z"),
        ping("TRK-B", "2026-03-01T10:20:00.000001Z"),
        ping("TRK-A", "2026-03-01T10:25:00Z"),
        ping("TRK-A", "2026-03-01T10:30:00.000000+00:00"),
    ])
    second = update(spark, lay, str(landing), dim, run_at=utc("2026-03-01T11:00:00"))
    silver = read_silver(spark, current_generation(spark, lay))
    assert keys_of(silver) == [
        ("TRK-A", "2026-03-01T10:00:00", 41.5, -87.5),
        ("TRK-A", "2026-03-01T10:25:00", 41.5, -87.5),
        ("TRK-A", "2026-03-01T10:30:00", 41.5, -87.5),
        ("TRK-B", "2026-03-01T10:20:00.000001", 41.5, -87.5),
        ("TRK-Z", "2026-03-01T10:05:00", 0.0, -87.5),
    ]
    assert second.streams["silver"].dropped_by_watermark == 1
    assert second.streams["silver"].observed["silver_rules"]["rows"] == 4

    # Per batch: the Silver batch of the second run read four rows, checked
    # them all, dropped one as late and ran with the watermark of the first
    # run's latest valid time minus ten minutes.
    progress = progress_table(spark, second)
    assert progress.columns == [
        "stream", "batch_id", "input_rows", "dropped_by_watermark", "state_rows", "rows_checked",
        "required_fields_failed", "valid_coordinates_failed", "watermark", "duration_ms",
    ]
    batches = {r["stream"]: r for r in progress.where("input_rows > 0").collect()}
    assert set(batches) == {"bronze", "silver", "history", "positions"}
    s = batches["silver"]
    assert (s["input_rows"], s["rows_checked"], s["dropped_by_watermark"]) == (4, 4, 1)
    assert (s["required_fields_failed"], s["valid_coordinates_failed"]) == (0, 0)
    assert s["watermark"] == dt.datetime(2026, 3, 1, 10, 20)
    assert batches["history"]["input_rows"] == 2
    assert batches["positions"]["state_rows"] == 3
    assert batches["bronze"]["rows_checked"] is None

    # The same runs replayed by the batch rule give the same Silver keys.
    columns = schema_store.stored_names(spark, lay.schema_store)
    typed = conform(read_bronze(spark, lay.bronze_data, sorted(columns)))
    assert keys_of(replay_silver(typed, ping_rules())) == keys_of(silver)

    view = read_view(spark, lay).collect()
    assert [(r["truck_id"], r["event_ts"].isoformat(), r["driver"]) for r in view] == [
        ("TRK-A", "2026-03-01T10:30:00", "Ann"),
        ("TRK-B", "2026-03-01T10:20:00.000001", None),
        ("TRK-Z", "2026-03-01T10:05:00", None),
    ]


def test_dimension_correction_and_rebuild(spark, layout):
    lay, landing = layout
    land(landing / "run1", "a.json", [ping("TRK-A", "2026-03-01T10:00:00Z"), ping("TRK-A", "2026-03-01T11:00:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1), run_at=utc("2026-03-01T11:05:00"))
    land(landing / "run2", "b.json", [ping("TRK-A", "2026-03-01T11:10:00Z"), ping("TRK-A", "2026-03-01T10:30:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V2), run_at=utc("2026-03-01T11:15:00"))

    history = read_history(spark, current_generation(spark, lay))
    drivers = sorted((r["event_ts"].isoformat(), r["driver"]) for r in history.collect())
    # Run 1's rows keep the attributes they were joined with; 10:30 arrived late and is absent.
    assert drivers == [("2026-03-01T10:00:00", "Ann"), ("2026-03-01T11:00:00", "Ann"), ("2026-03-01T11:10:00", "Bo")]

    # A correction with no new ping still shows in the view on the next update.
    fixed = [("TRK-A", "Volvo", "VNL", 30000, "Joliet", "Midwest", "Cy", True)]
    report = update(spark, lay, str(landing), dim_of(spark, fixed), run_at=utc("2026-03-01T11:30:00"))
    assert report.view_refreshed
    assert [r["driver"] for r in read_view(spark, lay).collect()] == ["Cy"]

    old = current_generation(spark, lay)
    generation, _ = rebuild(spark, lay, dim_of(spark, fixed))
    assert current_generation(spark, lay) == generation != old
    rebuilt = sorted((r["event_ts"].isoformat(), r["driver"]) for r in read_history(spark, generation).collect())
    # The late row is recovered, and every row carries today's attributes.
    assert rebuilt == [
        ("2026-03-01T10:00:00", "Cy"),
        ("2026-03-01T10:30:00", "Cy"),
        ("2026-03-01T11:00:00", "Cy"),
        ("2026-03-01T11:10:00", "Cy"),
    ]
    # The old generation is untouched.
    assert read_history(spark, old).count() == 3


def test_drift_and_rescue(spark, layout):
    lay, landing = layout
    dim = dim_of(spark, DIM_V1)
    land(landing / "run1", "a.json", [
        ping("TRK-A", "2026-03-01T10:00:00Z"),
        ping("TRK-A", "2026-03-01T10:01:00Z", lat={"deg": 41.5}),
        "[1, 2, 3]",
        "",
        '{"truck_id": "TRK-A", "latitude": 41.5',
    ])
    update(spark, lay, str(landing), dim, run_at=utc("2026-03-01T10:05:00"))
    land(landing / "run2", "b.json", [
        ping("TRK-A", "2026-03-01T10:02:00Z", fuel_percent=55),
        {"truck_id": "TRK-A", "lat": 41.5, "longitude": -87.5, "event_ts": "2026-03-01T10:03:00Z"},
        {"truck_id": "TRK-A", "Latitude": 41.5, "longitude": -87.5, "event_ts": "2026-03-01T10:04:00Z"},
    ])
    update(spark, lay, str(landing), dim, run_at=utc("2026-03-01T10:10:00"))

    columns = schema_store.stored_names(spark, lay.schema_store)
    assert set(columns) == {"truck_id", "latitude", "longitude", "event_ts", "fuel_percent", "lat"}
    bronze = read_bronze(spark, lay.bronze_data, sorted(columns))
    assert bronze.count() == 7
    corrupt = bronze.where(F.col("_rescued_data").contains("_corrupt_record")).count()
    assert corrupt == 2
    rescued = [r["_rescued_data"] for r in bronze.where(F.col("event_ts") == "2026-03-01T10:04:00Z").collect()]
    # Rescued scalars are kept as JSON strings, as Bronze holds text.
    assert rescued == ['{"Latitude":"41.5"}']
    nested = bronze.where(F.col("event_ts") == "2026-03-01T10:01:00Z").collect()[0]
    assert json.loads(nested["latitude"]) == {"deg": 41.5}

    # Drift stops at Bronze: only the two pings with a readable latitude reach Silver.
    silver = read_silver(spark, current_generation(spark, lay))
    assert [k[1] for k in keys_of(silver)] == ["2026-03-01T10:00:00", "2026-03-01T10:02:00"]
    assert "fuel_percent" not in silver.columns


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_full_refresh_rebuild_against_sql(spark, which):
    from compare import assert_same
    from conftest import data_dir
    from waypoint.plans import rebuild_sql
    from waypoint.plans.rebuild import full_refresh_rebuild
    from waypoint.plans.silver import typed_bronze

    tables = str(data_dir() / which)
    history = full_refresh_rebuild(spark, tables)
    lineage = ["_ingested_at", "_source_file"]
    assert_same(history.drop(*lineage), tables, rebuild_sql.REBUILT_HISTORY_WITHOUT_LINEAGE_SQL, False)
    # Each row's lineage is that of one raw copy of its key.
    copies = typed_bronze(spark, tables).select(*KEY, *lineage).distinct()
    unmatched = history.join(copies, [history[k].eqNullSafe(copies[k]) for k in KEY + lineage], "left_anti")
    assert unmatched.count() == 0


def test_sql_over_registered_views(spark, layout):
    from waypoint.streaming.update import register_views

    lay, landing = layout
    land(landing / "run1", "a.json", [
        ping("TRK-A", "2026-03-01T10:00:00Z"),
        ping("TRK-A", "2026-03-01T10:05:00Z"),
        # A name differing from a column only by case is rescued, not promoted.
        ping("TRK-B", "2026-03-01T10:01:00Z", Latitude=1),
        ping("TRK-B", "2026-03-01T10:01:00Z", Latitude=1),
    ])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1), run_at=utc("2026-03-01T10:10:00"))
    assert register_views(spark, lay) == ["bronze_pings", "silver_pings", "gold_pings_enriched", "gold_truck_current"]

    positions = spark.sql("SELECT truck_id, driver FROM gold_truck_current ORDER BY truck_id").collect()
    assert [tuple(r) for r in positions] == [("TRK-A", "Ann"), ("TRK-B", None)]
    pings = spark.sql("SELECT driver, COUNT(DISTINCT event_ts) FROM gold_pings_enriched GROUP BY driver ORDER BY 1").collect()
    assert [tuple(r) for r in pings] == [(None, 1), ("Ann", 2)]
    rescued = spark.sql("SELECT DISTINCT truck_id FROM bronze_pings WHERE _rescued_data LIKE '%Latitude%'").collect()
    assert [r["truck_id"] for r in rescued] == ["TRK-B"]
    assert spark.sql("SELECT truck_id FROM silver_pings").count() == 3


@pytest.mark.parametrize("delay_seconds, late", [(600, 1), (3600, 0)])
def test_the_watermark_delay_decides_what_is_late(spark, layout, delay_seconds, late):
    lay, landing = layout
    land(landing / "run1", "a.json", [ping("TRK-A", "2026-03-01T11:00:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1), delay_seconds=delay_seconds)
    land(landing / "run2", "b.json", [ping("TRK-A", "2026-03-01T10:30:00Z")])
    second = update(spark, lay, str(landing), dim_of(spark, DIM_V1), delay_seconds=delay_seconds)
    assert second.streams["silver"].dropped_by_watermark == late
    assert read_silver(spark, current_generation(spark, lay)).count() == 2 - late


def test_rebuilding_only_the_history_leaves_silver_as_it_was(spark, layout):
    lay, landing = layout
    land(landing / "run1", "a.json", [ping("TRK-A", "2026-03-01T11:00:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    land(landing / "run2", "b.json", [ping("TRK-A", "2026-03-01T10:30:00Z"), ping("TRK-A", "2026-03-01T11:10:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    old = current_generation(spark, lay)
    generation, report = rebuild(spark, lay, dim_of(spark, DIM_V2), chosen=["history"])
    assert list(report.streams) == ["history"] and not report.view_refreshed
    assert [r["driver"] for r in read_view(spark, lay).collect()] == ["Ann"]
    assert current_generation(spark, lay) == generation and generation.silver == old.silver
    # The late ping stays out, as Silver was not read anew from Bronze.
    assert [r["driver"] for r in read_history(spark, generation).collect()] == ["Bo", "Bo"]
    # Later updates go on from where each layer stands.
    land(landing / "run3", "c.json", [ping("TRK-A", "2026-03-01T11:20:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    drivers = read_history(spark, current_generation(spark, lay)).orderBy("event_ts").collect()
    assert [r["driver"] for r in drivers] == ["Bo", "Bo", "Ann"]


def test_a_backlog_is_ingested_in_batches_of_bounded_size(spark, layout):
    lay, landing = layout
    for n in range(3):
        land(landing, f"{n}.json", [ping("TRK-A", f"2026-03-01T10:0{n}:00Z")])
    ingest = bronze_writer(spark, str(landing), lay.schema_store, lay.bronze_data, utc("2026-03-01T11:00:00"), batch_bytes=1)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 1)
    try:
        report = run_available(ingest, lay.bronze_checkpoint, "bronze")
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    # Every batch is reported, though the query itself keeps one report.
    assert [(b.batch_id, b.input_rows) for b in report.progress if b.input_rows] == [(0, 1), (1, 1), (2, 1)]
    bronze = read_bronze(spark, lay.bronze_data, list(PING_CONTRACT.source_fields))
    assert bronze.count() == 3 and bronze.select("_ingested_at").distinct().count() == 1


def test_many_small_files_are_read_by_a_few_tasks(spark, layout):
    lay, landing = layout
    cores = spark.sparkContext.defaultParallelism
    for n in range(100 * cores):
        land(landing, f"{n}.json", [ping(f"TRK-{n}", "2026-03-01T10:00:00Z")])
    cost = spark.conf.get(FILE_OPEN_COST)
    ingest = bronze_writer(spark, str(landing), lay.schema_store, lay.bronze_data, utc("2026-03-01T11:00:00"))
    assert run_available(ingest, lay.bronze_checkpoint, "bronze").input_rows == 100 * cores
    assert spark.conf.get(FILE_OPEN_COST) == cost
    # Each task writes one file.
    assert len(list(Path(lay.bronze_data).rglob("part-*.parquet"))) <= 2 * cores


def test_an_update_before_any_file_landed_makes_an_empty_view(spark, layout):
    lay, landing = layout
    landing.mkdir()
    update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    assert read_view(spark, lay).isEmpty()


def test_dimension_columns_change(spark, layout):
    lay, landing = layout
    without_flag = lambda: dim_of(spark, DIM_V1)().drop("active_flag")
    land(landing / "run1", "a.json", [ping("TRK-A", "2026-03-01T10:00:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1), run_at=utc("2026-03-01T10:05:00"))
    land(landing / "run2", "b.json", [ping("TRK-A", "2026-03-01T10:10:00Z")])
    update(spark, lay, str(landing), without_flag, run_at=utc("2026-03-01T10:15:00"))
    # History keeps the dropped attribute where it was known, until a rebuild.
    kept = read_history(spark, current_generation(spark, lay)).orderBy("event_ts").collect()
    assert [r["active_flag"] for r in kept] == [True, None]
    # A new column refreshes the view even when it holds only NULL.
    empty_flag = lambda: without_flag().withColumn("active_flag", F.lit(None).cast("boolean"))
    assert update(spark, lay, str(landing), empty_flag).view_refreshed
    assert "active_flag" in read_view(spark, lay).columns
    generation, _ = rebuild(spark, lay, without_flag)
    assert "active_flag" not in read_history(spark, generation).columns


def test_late_pings_are_recovered_beside_the_streams(spark, layout):
    lay, landing = layout
    drivers = lambda: [r["driver"] for r in read_history(spark, current_generation(spark, lay)).orderBy("event_ts").collect()]
    land(landing / "run1", "a.json", [ping("TRK-A", "2026-03-01T11:00:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    late = [ping("TRK-A", "2026-03-01T10:30:00Z"), ping("TRK-B", "2026-03-01T10:40:00Z")]
    land(landing / "run2", "b.json", [*late, ping("TRK-A", "2026-03-01T11:10:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    assert [r["truck_id"] for r in read_view(spark, lay).collect()] == ["TRK-A"]
    assert recover(spark, lay, dim_of(spark, DIM_V2)) == 2 and recover(spark, lay, dim_of(spark, DIM_V2)) == 0
    assert drivers() == ["Bo", None, "Ann", "Ann"]
    # The truck that only sent late pings is shown, the other one still stands where its newest ping was.
    assert [(r["truck_id"], r["event_ts"].minute) for r in read_view(spark, lay).collect()] == [("TRK-A", 10), ("TRK-B", 40)]
    # Later updates repeat no recovered ping, and a new history holds them too.
    land(landing / "run3", "c.json", [*late, ping("TRK-A", "2026-03-01T11:20:00Z")])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    assert drivers() == ["Bo", None, "Ann", "Ann", "Ann"]
    rebuild(spark, lay, dim_of(spark, DIM_V2), chosen=["history"])
    assert drivers() == ["Bo", None, "Bo", "Bo", "Bo"]
    rebuild(spark, lay, dim_of(spark, DIM_V1))
    assert drivers() == ["Ann", None, "Ann", "Ann", "Ann"]


def test_later_updates_follow_an_adopted_field_name_and_delay(spark, layout):
    lay, landing = layout
    renamed = lambda ts, lat: {"truck_id": "TRK-A", "lat": lat, "longitude": -87.5, "event_ts": ts}
    silver = lambda: [(r["event_ts"].minute, r["latitude"]) for r in read_silver(spark, current_generation(spark, lay)).orderBy("event_ts").collect()]
    # A latitude that is present but unreadable is not replaced.
    land(landing / "run1", "a.json", [ping("TRK-A", "2026-03-01T11:00:00Z"), renamed("2026-03-01T11:01:00Z", 10.5), {**ping("TRK-A", "2026-03-01T11:02:00Z", lat="n/a"), "lat": 1}])
    update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    assert silver() == [(0, 41.5)]
    with pytest.raises(ValueError):
        rebuild(spark, lay, dim_of(spark, DIM_V1), chosen=["history"], renamed={"latitude": "lat"})
    rebuild(spark, lay, dim_of(spark, DIM_V1), renamed={"latitude": "lat"}, delay_seconds=3600)
    assert silver() == [(0, 41.5), (1, 10.5)]
    land(landing / "run2", "b.json", [renamed("2026-03-01T11:03:00Z", 11.5), renamed("2026-03-01T10:30:00Z", 12.5)])
    second = update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    assert silver() == [(30, 12.5), (0, 41.5), (1, 10.5), (3, 11.5)] and second.streams["silver"].dropped_by_watermark == 0
    generation, _ = rebuild(spark, lay, dim_of(spark, DIM_V1), chosen=["history"])
    assert generation == current_generation(spark, lay)
    assert (generation.delay_seconds, generation.renamed) == (3600, (("latitude", "lat"),))


def test_copies_of_a_resent_ping_meet_in_many_tasks(spark, layout):
    """A third of all rows are copies of two pings: in the first step no part holds more than a few."""
    lay, landing = layout
    hot = [ping("HOT", f"2026-03-01T10:00:0{n % 2}Z") for n in range(4000)]
    land(landing / "run1", "a.json", hot + [ping(f"T{n}", "2026-03-01T10:00:00Z") for n in range(8000)])
    sizes = []
    first_step = lambda batch, _: sizes.extend(r["n"] for r in batch.groupBy("truck_id", "event_ts", layers.PART).agg(F.count("*").alias("n")).collect())
    raw = spark.readStream.schema("truck_id string, event_ts string").json(f"{landing}/run1")
    run_available(layers.in_parts(raw).writeStream.foreachBatch(first_step), f"{lay.root}/parted", "parted")
    assert sum(sizes) == 12000 and max(sizes) < 100
    report = update(spark, lay, str(landing), dim_of(spark, DIM_V1))
    assert read_silver(spark, current_generation(spark, lay)).count() == 8002
    assert report.streams["silver"].state_rows == 8002
