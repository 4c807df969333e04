"""Each job against its reference SQL, on the small tables and the odd ones."""

import pytest

from compare import assert_same
from waypoint.plans import audit, audit_sql, serving, serving_sql, silver, silver_sql

CASES = [
    ("conform_types", silver.conform_types, silver_sql.TYPED_PINGS_SQL, False),
    ("clean_pings_batch", silver.clean_pings_batch, silver_sql.CLEAN_PINGS_SQL, False),
    ("bronze_to_silver", silver.bronze_to_silver, silver_sql.SILVER_BY_RUNS_SQL, False),
    ("silver_to_enriched_history", serving.silver_to_enriched_history, serving_sql.ENRICHED_HISTORY_SQL, False),
    ("current_positions", serving.current_positions, serving_sql.CURRENT_POSITIONS_SQL, 1),
    ("recent_enriched_pings", serving.recent_enriched_pings, serving_sql.RECENT_ENRICHED_PINGS_SQL, True),
    ("unknown_truck_pings", serving.unknown_truck_pings, serving_sql.UNKNOWN_TRUCK_PINGS_SQL, False),
    ("expectation_metrics", audit.expectation_metrics, audit_sql.RULE_METRICS_SQL, False),
    ("key_counts", audit.key_counts, audit_sql.KEY_COUNTS_SQL, False),
    ("rescued_row_counts", audit.rescued_row_counts, audit_sql.RESCUED_ROW_COUNTS_SQL, False),
    ("silver_duplicate_check", audit.silver_duplicate_check, audit_sql.VALID_DUPLICATE_KEYS_SQL, False),
    ("late_rows_report", audit.late_rows_report, audit_sql.LATE_ROWS_SQL, False),
    ("ingestion_run_summary", audit.ingestion_run_summary, audit_sql.RUN_SUMMARY_SQL, False),
    ("drift_containment_report", audit.drift_containment_report, audit_sql.DRIFT_CONTAINMENT_SQL, False),
    ("top_pinging_trucks", audit.top_pinging_trucks, audit_sql.TOP_PINGING_TRUCKS_SQL, True),
    ("rescued_field_inventory", audit.rescued_field_inventory, audit_sql.RESCUED_FIELD_INVENTORY_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, tables_small, name, job, sql, ordered):
    assert_same(job(spark, tables_small), tables_small, sql, ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, tables_odd, name, job, sql, ordered):
    assert_same(job(spark, tables_odd), tables_odd, sql, ordered)
