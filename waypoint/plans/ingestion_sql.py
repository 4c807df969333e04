"""Reference SQL for the landing jobs in `ingestion.py`."""

LINE_REJECTS_SQL = """SELECT file_path, line_no, arrived_at, body,
  CASE WHEN json_valid(body) THEN 'NOT_OBJECT' ELSE 'NOT_JSON' END AS reason
FROM landing_lines
WHERE NOT regexp_full_match(body, '\\s*')
  AND coalesce(json_type(TRY_CAST(body AS JSON)), '') <> 'OBJECT'"""

FIELD_DISCOVERY_SQL = """WITH names AS (
  SELECT DISTINCT file_path, line_no, arrived_at,
    unnest(CASE WHEN json_type(doc) = 'OBJECT' THEN json_keys(doc) END) AS field_name
  FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM landing_lines)
),
fields AS (
  SELECT field_name, min(arrived_at) AS first_seen_at, count(DISTINCT file_path) AS files, count(*) AS lines
  FROM names GROUP BY field_name
)
SELECT field_name, first_seen_at, files, lines,
  field_name IN ('truck_id', 'latitude', 'longitude', 'event_ts')
  OR (lower(field_name) NOT IN ('truck_id', 'latitude', 'longitude', 'event_ts',
                                '_rescued_data', '_ingested_at', '_source_file')
      AND row_number() OVER (PARTITION BY lower(field_name) ORDER BY first_seen_at, field_name) = 1) AS promoted
FROM fields"""
