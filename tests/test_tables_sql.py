"""Dimension and change-file jobs against their reference SQL."""

import pytest

from compare import assert_same
from conftest import data_dir
from waypoint.plans import maintenance, maintenance_sql, migrations, migrations_sql

CASES = [
    ("seed_truck_details", maintenance.seed_truck_details, maintenance_sql.SEEDED_DIMENSION_SQL, False),
    ("backfill_active_flag", maintenance.backfill_active_flag, maintenance_sql.BACKFILLED_DIMENSION_SQL, False),
    ("drop_column_contraction", maintenance.drop_column_contraction, maintenance_sql.CONTRACTED_DIMENSION_SQL, False),
    ("roster_merge_rejects", maintenance.roster_merge_rejects, maintenance_sql.ROSTER_REJECTS_SQL, False),
    ("dimension_duplicate_keys", maintenance.dimension_duplicate_keys, maintenance_sql.DIMENSION_DUPLICATE_KEYS_SQL, False),
    ("migration_plan", migrations.migration_plan, migrations_sql.MIGRATION_PLAN_SQL, False),
    ("migration_history", migrations.migration_history, migrations_sql.LEDGER_HISTORY_SQL, ["applied_at"]),
    ("ledger_double_records", migrations.ledger_double_records, migrations_sql.LEDGER_DOUBLE_RECORDS_SQL, False),
    ("ledger_orphans", migrations.ledger_orphans, migrations_sql.LEDGER_ORPHANS_SQL, False),
    ("checksum_mismatch_across_targets", migrations.checksum_mismatch_across_targets, migrations_sql.CHECKSUM_MISMATCH_SQL, False),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_table_jobs(spark, which, name, job, sql, ordered):
    folder = str(data_dir() / which)
    assert_same(job(spark, folder), folder, sql, ordered)
