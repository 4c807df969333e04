"""Jobs whose result no SQL states exactly, checked by brute force, round trips and error bounds."""

import datetime as dt
import hashlib
import json
import math
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from waypoint.plans import audit, ingestion
from waypoint.plans.migrations import LEDGER_SCHEMA, MigrationStopped, apply_pending
from waypoint.session import fresh_work_dir
from waypoint.sources.landing import read_landing, write_landing
from waypoint.functions.rules import all_pass, ping_rules
from waypoint.plans.silver import typed_bronze
from waypoint.sources.tables import ensure_table, read_current

BASE = ["truck_id", "latitude", "longitude", "event_ts"]
RESERVED = ["_rescued_data", "_ingested_at", "_source_file"]


def folder(which):
    return str(data_dir() / which)


# ---- landing_json_export: an exact round trip ---------------------------------------------


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_json_export_round_trip(spark, which):
    tables = folder(which)
    exported = ingestion.landing_json_export(spark, tables)
    source = spark.read.parquet(f"{tables}/bronze_pings.parquet").select(*BASE)
    assert Counter(map(tuple, exported.select(*BASE).collect())) == Counter(map(tuple, source.collect()))
    assert exported.count() == source.count()

    # Every written line carries all four keys, NULL as an explicit null.
    files = {r["file_name"] for r in exported.select("file_name").distinct().collect()}
    text = spark.read.text(exported.inputFiles()[0].rsplit("/", 1)[0])
    for row in text.collect():
        record = json.loads(row["value"])
        assert sorted(record) == sorted(BASE)
    assert len(files) == len(exported.inputFiles())

    # Writing the read-back rows again gives the same multiset of records.
    again_folder = f"{fresh_work_dir(spark, 'export-again')}/landing"
    write_landing(exported.select(*BASE), again_folder)
    again = read_landing(spark, again_folder, ingestion.EXPORT_SCHEMA).select(*BASE)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, source.collect()))


# ---- landing_to_bronze: every landed line parsed by Python ---------------------------------


def _reject_constant(name):
    raise ValueError(name)


def _parse(body):
    """The line as a Python value, or a marker when it is not exactly one JSON value."""
    try:
        return json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return ValueError


def _first_value_of_keys(body):
    """Top-level fields keeping the first of repeated keys, as the Bronze parser does."""
    return json.loads(body, object_pairs_hook=lambda pairs: _first_wins(pairs), parse_constant=_reject_constant)


def _first_wins(pairs):
    out = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


def _expected_columns(lines):
    """Promoted names: base fields, then per case-folded name the earliest seen, never a base or reserved name."""
    first_seen = {}
    for arrived, body in lines:
        value = _parse(body) if body.strip() else None
        if isinstance(value, dict):
            for k in value:
                if k not in first_seen or arrived < first_seen[k]:
                    first_seen[k] = arrived
    fixed = {n.lower() for n in BASE + RESERVED}
    by_fold = defaultdict(list)
    for name, at in first_seen.items():
        by_fold[name.lower()].append((at, name))
    extra = sorted(min(v)[1] for fold, v in by_fold.items() if fold not in fixed)
    return BASE + extra


def _same_value(actual_text, expected):
    if expected is None:
        return actual_text is None
    if isinstance(expected, str):
        return actual_text == expected
    if isinstance(expected, bool):
        return actual_text == ("true" if expected else "false")
    if isinstance(expected, (int, float)):
        return actual_text is not None and math.isclose(float(actual_text), float(expected), rel_tol=0, abs_tol=0)
    return actual_text is not None and json.loads(actual_text) == expected


def _same_rescue(actual_json, expected_fields):
    if not expected_fields:
        return actual_json is None
    actual = json.loads(actual_json)
    if sorted(actual) != sorted(expected_fields):
        return False
    # Scalars are kept as text (JSON strings), nested values as JSON.
    return all(
        _same_value(actual[k] if isinstance(actual[k], str) else json.dumps(actual[k]), v) for k, v in expected_fields.items()
    )


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_landing_to_bronze_matches_python_parse(spark, which):
    tables = folder(which)
    landed = spark.read.parquet(f"{tables}/landing_lines.parquet").collect()
    bronze = ingestion.landing_to_bronze(spark, tables)

    expected_columns = _expected_columns([(r["arrived_at"], r["body"]) for r in landed])
    assert bronze.columns == expected_columns + RESERVED

    rows = bronze.collect()
    kept = [r for r in landed if r["body"] is not None and not re.fullmatch(r"\s*", r["body"])]
    assert len(rows) == len(kept)
    assert len({r["_ingested_at"] for r in rows}) == 1

    by_file = defaultdict(list)
    for r in rows:
        by_file[r["_source_file"]].append(r)
    expected_by_file = defaultdict(list)
    for r in kept:
        expected_by_file[r["file_path"]].append(r)
    assert sorted(by_file) == sorted(expected_by_file)

    for path, lines in expected_by_file.items():
        unmatched = list(by_file[path])
        for line in lines:
            value = _parse(line["body"])
            if isinstance(value, dict):
                fields = _first_value_of_keys(line["body"])
                rescue = {k: v for k, v in fields.items() if k not in expected_columns}
            else:
                fields, rescue = {}, None
            for i, got in enumerate(unmatched):
                if not all(_same_value(got[c], fields.get(c)) for c in expected_columns):
                    continue
                if rescue is None:
                    if json.loads(got["_rescued_data"]) != {"_corrupt_record": line["body"]}:
                        continue
                elif not _same_rescue(got["_rescued_data"], rescue):
                    continue
                unmatched.pop(i)
                break
            else:
                raise AssertionError(f"no Bronze row for line {line['line_no']} of {path}: {line['body'][:200]!r}")
        assert unmatched == []


# ---- lateness_quantiles and daily_active_trucks_approx: error bounds against exact values --


def _valid_rows(spark, tables):
    typed = typed_bronze(spark, tables)
    return typed.where(all_pass(ping_rules())).select("truck_id", "event_ts", "_ingested_at").collect()


def _utc_day(ts):
    return ts.replace(tzinfo=dt.timezone.utc).date() if ts.tzinfo is None else ts.astimezone(dt.timezone.utc).date()


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_lateness_quantiles_within_bounds(spark, which):
    tables = folder(which)
    delays = defaultdict(list)
    for r in _valid_rows(spark, tables):
        delays[_utc_day(r["_ingested_at"])].append((r["_ingested_at"] - r["event_ts"]).total_seconds())
    result = {r["day"]: r for r in audit.lateness_quantiles(spark, tables).collect()}
    assert sorted(result) == sorted(delays)
    for day, values in delays.items():
        got = result[day]
        n = len(values)
        assert got["rows"] == n
        assert got["max_delay"] == max(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[name]
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_daily_active_trucks_within_five_percent(spark, which):
    tables = folder(which)
    trucks = defaultdict(set)
    for r in _valid_rows(spark, tables):
        trucks[_utc_day(r["event_ts"])].add(r["truck_id"])
    result = {r["day"]: r["active_trucks"] for r in audit.daily_active_trucks_approx(spark, tables).collect()}
    assert sorted(result) == sorted(trucks)
    for day, names in trucks.items():
        assert abs(result[day] - len(names)) <= 0.05 * len(names)


# ---- apply_migrations: order, stops and reruns on change files the test writes ------------

FILES_SCHEMA = "phase string, migration_id string, file_name string, sql_text string"


def _files(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_apply_in_order_stop_at_blank_and_rerun(spark):
    files = _files(spark, [
        ("pre", "20260101_00_create", "pre/20260101_00_create.sql", "CREATE TABLE t (a INT);"),
        ("pre", "20260101_01_seed", "pre/20260101_01_seed.sql", "INSERT INTO t VALUES (1);"),
        ("pre", "20260101_02_blank", "pre/20260101_02_blank.sql", " \n\t\n"),
        ("pre", "20260101_03_after", "pre/20260101_03_after.sql", "SELECT 1;"),
        ("post", "20260101_00_create", "post/20260101_00_create.sql", "SELECT 2;"),
    ])
    ledger = f"{fresh_work_dir(spark, 'apply')}/_migrations"
    ran = []
    first = apply_pending(spark, files, ledger, "dev", "pre", "abc", execute=ran.append, on_stop="report")
    assert ran == ["CREATE TABLE t (a INT);", "INSERT INTO t VALUES (1);"]
    blank_hash = hashlib.sha256(b" \n\t\n").hexdigest()
    rows = sorted((r["migration_id"], r["bundle_target"], r["commit_sha"], r["phase"], r["error"], r["applied_at"] is None) for r in first.collect())
    assert rows == [
        ("20260101_00_create", "dev", "abc", "pre", None, False),
        ("20260101_01_seed", "dev", "abc", "pre", None, False),
        ("20260101_02_blank", "dev", None, "pre", "EMPTY", True),
    ]
    assert first.where("error = 'EMPTY'").first()["checksum"] == blank_hash
    # A rerun skips what was recorded and stops at the same blank file, appending nothing.
    with pytest.raises(MigrationStopped):
        apply_pending(spark, files, ledger, "dev", "pre", "abc", execute=ran.append)
    assert len(ran) == 2
    assert read_current(spark, ledger).count() == 2
    # Another target has its own history.
    other = apply_pending(spark, files, ledger, "prod", "post", "abc", record_only=True, on_stop="report")
    assert [r["migration_id"] for r in other.collect()] == ["20260101_00_create"]


def test_apply_stops_at_edited_file(spark):
    ledger = f"{fresh_work_dir(spark, 'apply-edited')}/_migrations"
    ensure_table(spark, ledger, LEDGER_SCHEMA)
    original = _files(spark, [("pre", "20260101_00_a", "pre/20260101_00_a.sql", "SELECT 1;")])
    apply_pending(spark, original, ledger, "test", "pre", record_only=True)
    edited = _files(spark, [
        ("pre", "20260101_00_a", "pre/20260101_00_a.sql", "SELECT 1; -- edited"),
        ("pre", "20260101_01_b", "pre/20260101_01_b.sql", "SELECT 2;"),
    ])
    with pytest.raises(MigrationStopped):
        apply_pending(spark, edited, ledger, "test", "pre", record_only=True)
    refused = apply_pending(spark, edited, ledger, "test", "pre", record_only=True, on_stop="report").collect()
    assert [(r["migration_id"], r["error"]) for r in refused] == [("20260101_00_a", "CONFLICT")]
    assert read_current(spark, ledger).count() == 1
