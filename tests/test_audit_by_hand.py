"""Audits of a few raw pings against results worked out by hand, and processing runs in steps."""

import pytest

from waypoint.contract import PING_CONTRACT
from waypoint.operators.conform import conform
from waypoint.plans import audit, serving
from waypoint.plans.silver import process_new_runs, typed_bronze

# Made-up pings of two runs: truck, latitude, longitude, time of day, run, file.
RUN_1, RUN_2 = "10:00", "10:15"
PINGS = [
    ("A", "1", "2", "09:59", RUN_1, "f1"),
    ("A", "1.0", "2", "09:59", RUN_2, "f2"),  # sent again, spelt differently
    (None, "1", "2", "09:58", RUN_1, "f1"),
    ("B", "91", "2", "09:58", RUN_1, "f1"),
    ("C", "1", "2", "09:55", RUN_1, "f1"),
    ("D", "1", "2", "08:00", RUN_2, "f2"),  # over ten minutes before 09:59: late, twice
    ("D", "1", "2", "08:00", RUN_2, "f2"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pings"))
    rows = [(t, a, o, f"2026-03-01T{e}:00Z", f"2026-03-01 {r}:00", f) for t, a, o, e, r, f in PINGS]
    raw = spark.createDataFrame(rows, "truck_id string, latitude string, longitude string, event_ts string, r string, _source_file string")
    raw.selectExpr(
        "truck_id", "latitude", "longitude", "event_ts", "cast(null as string) _rescued_data",
        "cast(r as timestamp) _ingested_at", "_source_file",
    ).write.parquet(f"{path}/bronze_pings.parquet")
    return path


def rows_of(df, *columns):
    shown = df.selectExpr(*[f"date_format({c}, 'HH:mm')" if c in ("_ingested_at", "event_ts", "watermark") else c for c in columns])
    return [tuple(r) for r in shown.collect()]


def test_reconciliation_lists_every_problem_row_newest_run_first(spark, folder):
    found = audit.quality_reconciliation(spark, folder)
    assert rows_of(found, "_ingested_at", "truck_id", "bronze_key_count", "silver_key_count", "in_silver", "silver_disposition") == [
        (RUN_2, "A", 2, 1, True, "DUPLICATES_COLLAPSED_TO_ONE"),
        (RUN_2, "D", 2, 0, False, "DUPLICATES_COLLAPSED_TO_ONE"),
        (RUN_2, "D", 2, 0, False, "DUPLICATES_COLLAPSED_TO_ONE"),
        (RUN_1, None, 1, 0, False, "REMOVED_REQUIRED_FIELD"),
        (RUN_1, "A", 2, 1, True, "DUPLICATES_COLLAPSED_TO_ONE"),
        (RUN_1, "B", 1, 0, False, "REMOVED_INVALID_COORDINATES"),
    ]


def test_late_rows_show_the_watermark_they_missed(spark, folder):
    late = audit.late_rows_report(spark, folder)
    assert rows_of(late, "truck_id", "event_ts", "watermark", "in_silver") == [("D", "08:00", "09:49", False)] * 2


def test_counts_and_labels_per_row(spark, folder):
    by_row = lambda r: tuple((v is not None, v) for v in r)
    counts = rows_of(audit.key_multiplicity(spark, folder), "truck_id", "bronze_key_count")
    assert sorted(counts, key=by_row) == [(None, 1), ("A", 2), ("A", 2), ("B", 1), ("C", 1), ("D", 2), ("D", 2)]
    problems = rows_of(audit.problem_rows_filter(spark, folder), "truck_id")
    assert sorted(problems, key=by_row) == [(None,), ("A",), ("A",), ("B",), ("D",), ("D",)]
    labels = dict(rows_of(audit.row_disposition(spark, folder), "truck_id", "silver_disposition"))
    assert labels[None] == "REMOVED_REQUIRED_FIELD" and labels["C"] is None
    matched = rows_of(audit.null_safe_key_join(spark, folder), "truck_id", "silver_key_count")
    assert sorted(matched, key=by_row) == [(None, 0), ("A", 1), ("A", 1), ("B", 0), ("C", 1), ("D", 0), ("D", 0)]


def test_runs_processed_in_steps_equal_one_pass(spark, folder, tables_small, tmp_path):
    for tables in (folder, tables_small):
        typed = typed_bronze(spark, tables)
        half = typed.selectExpr("percentile_approx(_ingested_at, 0.5)").first()[0]
        name = tables.rsplit("/", 1)[-1]
        steps, whole = f"{tmp_path}/steps-{name}", f"{tmp_path}/whole-{name}"
        process_new_runs(typed.where(typed["_ingested_at"] <= half), steps)
        process_new_runs(typed, steps)
        again = process_new_runs(typed, steps)
        expected = process_new_runs(typed, whole)
        assert again.count() == expected.count() > 0
        assert again.exceptAll(expected).isEmpty()
        # A first run that stored its pings but stopped before it recorded its runs.
        expected.write.parquet(f"{tmp_path}/stopped-{name}/silver")
        assert process_new_runs(typed, f"{tmp_path}/stopped-{name}").count() == expected.count()


def test_history_grows_by_new_runs_only(spark, folder, tmp_path):
    typed = conform(spark.read.parquet(f"{folder}/bronze_pings.parquet"), PING_CONTRACT)
    dim = lambda driver: spark.createDataFrame(
        [("A", "m", "m", 1, "d", "r", driver, True), ("D", "m", "m", 1, "d", "r", driver, True)],
        "truck_id string, make string, model string, capacity_lbs int, home_depot string, region string, driver string, active_flag boolean",
    )
    path, valid = f"{tmp_path}/history", typed.where("truck_id in ('A', 'D')")
    serving.extend_history(valid.where("_source_file = 'f1'"), dim("Ann"), path)
    history = serving.extend_history(valid, dim("Bo"), path)
    assert sorted(rows_of(history, "truck_id", "driver")) == [("A", "Ann"), ("A", "Bo"), ("D", "Bo"), ("D", "Bo")]
