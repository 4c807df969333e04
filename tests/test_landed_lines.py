"""Landed lines that are nearly JSON, odd field names, and files that were ingested before."""

import datetime as dt

import pytest

from waypoint.plans import ingestion
from waypoint.plans.audit import rescued_field_inventory
from waypoint.plans.ingestion import ingest_lines, read_bronze
from waypoint.sources.landing import SINGLE, is_single_json_value, rejects, with_parsed

RUN = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def lines_of(spark, *bodies, file="f1"):
    rows = [(file, i, RUN, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, line_no int, arrived_at timestamp, body string")


def test_a_line_is_one_whole_object_or_rejected(spark):
    # Lines damaged on purpose for the test.
    damaged = ['{"truck_id":"x"}]', '{"truck_id":"x"}}', '{"a":1},{"b":2}', '{"a":1', "{'a':1}"]
    fine = ['{"a":{"b":1,"b":2}}', '{"a`b":1}', "{}", " {\"a\":[1,2]} "]
    found = {r["body"]: r["reason"] for r in rejects(lines_of(spark, *damaged, *fine, "[1]", "  ")).collect()}
    assert found == {**dict.fromkeys(damaged, "NOT_JSON"), "[1]": "NOT_OBJECT"}


def test_flat_objects_are_judged_like_any_line(spark):
    # Lines damaged on purpose for the test.
    bodies = [
        '{"a":1}', "{}", '{"a":1,}', '{"a":1 "b":2}', '{"a":NaN}', '{"a":"x}', '{"a":1} x', '{"a":1}\n', '{"a":1}\r', '{"a":"\t"}', '{"a":1,"a":2}',
        '{"a":1e999}', '{"a":01}', '{"a":"\\q"}', '{"a":"é"}', "{a:1}", "{", "{x}", '{"a"}', '{"a":' + "9" * 1200 + "}",
    ]
    judged = with_parsed(lines_of(spark, *bodies)).select("body", SINGLE, is_single_json_value("body").alias("whole")).collect()
    assert len(judged) == len(bodies) and [r["body"] for r in judged if r[SINGLE] != r["whole"]] == []


def test_files_are_ingested_once_and_any_name_becomes_a_column(spark, tmp_path):
    store, bronze = f"{tmp_path}/_schema", f"{tmp_path}/bronze"
    first = lines_of(spark, '{"truck_id":"x","a`b":1}', '{"a":{"b":1,"b":2}}')
    for _ in range(2):
        columns = ingest_lines(spark, first, store, bronze, RUN)
        assert read_bronze(spark, bronze, columns).count() == 2
    assert "a`b" in columns
    both = first.union(lines_of(spark, '{"truck_id":"y"}', file="f2"))
    ingest_lines(spark, both, store, bronze, RUN)
    rows = read_bronze(spark, bronze, columns).select("truck_id", "`a``b`", "a").collect()
    assert sorted(map(tuple, rows), key=str) == [("x", "1", None), ("y", None, None), (None, None, '{"b":2}')]


def test_rescued_fields_count_rows_of_whole_objects(spark, tmp_path):
    # Payloads made up for the test: a repeated key, single quotes, and text after the object.
    rows = [('{"t":1,"t":2}',), ("{'q':1}",), ('{"t":1} junk',), (None,)]
    payloads = spark.createDataFrame(rows, "_rescued_data string").selectExpr("*", "timestamp'2026-03-01' _ingested_at")
    payloads.write.parquet(f"{tmp_path}/bronze_pings.parquet")
    assert [(r["field_name"], r["rows"]) for r in rescued_field_inventory(spark, str(tmp_path)).collect()] == [("t", 1)]


def test_numbers_keep_their_digits(spark, tmp_path):
    long, nested = "1" * 42 + "7", '{"x":{"latitude":5e0},"latitude":1.25E+1}'
    bodies = [f'{{"latitude":{long},"longitude" : 1e999,"Latitude":-4.10e-400}}', nested, '{"latitude":"2e5","longitude":-0.50}']
    columns = ingest_lines(spark, lines_of(spark, *bodies), f"{tmp_path}/_schema", f"{tmp_path}/bronze", RUN)
    rows = read_bronze(spark, f"{tmp_path}/bronze", columns).select("latitude", "longitude", "_rescued_data").collect()
    expected = [(long, "1e999", '{"Latitude":"-4.10e-400"}'), ("1.25E+1", None, None)]
    assert {tuple(r) for r in rows} >= set(expected) and ("2e5", -0.5) in {(r[0], float(r[1] or 0)) for r in rows}


def test_a_run_stopped_before_recording_its_files_repeats_nothing(spark, tmp_path, monkeypatch):
    store, bronze = f"{tmp_path}/_schema", f"{tmp_path}/bronze"
    record, calls = ingestion._record_files, []

    def stops_after_the_write(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return record(*args)

    monkeypatch.setattr(ingestion, "_record_files", stops_after_the_write)
    first = lines_of(spark, '{"truck_id":"x"}', "  ")
    with pytest.raises(RuntimeError):
        ingest_lines(spark, first, store, bronze, RUN)
    both = first.union(lines_of(spark, '{"truck_id":"y"}', file="f2"))
    for _ in range(2):
        columns = ingest_lines(spark, both, store, bronze, RUN)
    assert sorted(r["truck_id"] for r in read_bronze(spark, bronze, columns).collect()) == ["x", "y"]
    listed = spark.read.parquet(f"{bronze}/{ingestion.INGESTED_FILES}").collect()
    assert sorted(map(tuple, listed)) == [("f1", 0), ("f2", 1)]
