"""Reference SQL for the change-file jobs in `migrations.py`."""

MIGRATION_PLAN_SQL = """WITH targets AS (SELECT DISTINCT bundle_target FROM migration_ledger),
files AS (SELECT phase, migration_id, sql_text, sha256(sql_text) AS checksum FROM migration_files),
recorded AS (
  SELECT bundle_target, phase, migration_id, list(DISTINCT checksum) AS checksums
  FROM migration_ledger GROUP BY bundle_target, phase, migration_id
)
SELECT t.bundle_target, f.phase, f.migration_id, f.checksum,
  CASE
    WHEN list_contains(r.checksums, f.checksum) THEN 'SKIP'
    WHEN r.checksums IS NOT NULL THEN 'CONFLICT'
    WHEN regexp_full_match(f.sql_text, '\\s*') THEN 'EMPTY'
    ELSE 'APPLY'
  END AS status
FROM targets t CROSS JOIN files f
LEFT JOIN recorded r ON r.bundle_target = t.bundle_target AND r.phase = f.phase AND r.migration_id = f.migration_id"""

LEDGER_HISTORY_SQL = """SELECT migration_id, checksum, phase, applied_at, bundle_target, commit_sha
FROM migration_ledger ORDER BY applied_at"""

LEDGER_DOUBLE_RECORDS_SQL = """SELECT bundle_target, phase, migration_id, count(*) AS records, count(DISTINCT checksum) AS checksums
FROM migration_ledger GROUP BY bundle_target, phase, migration_id HAVING count(*) > 1"""

LEDGER_ORPHANS_SQL = """SELECT migration_id, checksum, phase, applied_at, bundle_target, commit_sha
FROM migration_ledger l
WHERE NOT EXISTS (SELECT 1 FROM migration_files f WHERE f.phase = l.phase AND f.migration_id = l.migration_id)"""

CHECKSUM_MISMATCH_SQL = """SELECT phase, migration_id, count(DISTINCT bundle_target) AS targets, count(DISTINCT checksum) AS checksums
FROM migration_ledger GROUP BY phase, migration_id HAVING count(DISTINCT checksum) > 1"""
