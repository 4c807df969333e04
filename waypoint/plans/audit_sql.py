"""Reference SQL for the audit jobs in `audit.py`."""

from waypoint.plans.sql_common import (
    COORDINATES_OK,
    REQUIRED_OK,
    SILVER_BY_RUNS,
    TYPED_BRONZE,
    VALID,
)

RULE_METRICS_SQL = f"""WITH {TYPED_BRONZE}
SELECT 'required_fields' AS rule, count(*) FILTER (WHERE {REQUIRED_OK}) AS passed,
       count(*) FILTER (WHERE NOT {REQUIRED_OK}) AS failed FROM typed
UNION ALL
SELECT 'valid_coordinates', count(*) FILTER (WHERE {COORDINATES_OK}),
       count(*) FILTER (WHERE NOT {COORDINATES_OK}) FROM typed"""

KEY_COUNTS_SQL = f"""WITH {TYPED_BRONZE}
SELECT truck_id, event_ts, latitude, longitude, count(*) AS key_count
FROM typed GROUP BY truck_id, event_ts, latitude, longitude"""

RESCUED_ROW_COUNTS_SQL = """SELECT count(*) AS bronze_rows, count(_rescued_data) AS rescued_rows FROM bronze_pings"""

VALID_DUPLICATE_KEYS_SQL = f"""WITH {TYPED_BRONZE}
SELECT truck_id, event_ts, latitude, longitude, count(*) AS duplicate_count
FROM typed WHERE {VALID}
GROUP BY truck_id, event_ts, latitude, longitude HAVING count(*) > 1"""

LATE_ROWS_SQL = f"""WITH {SILVER_BY_RUNS}
SELECT f.truck_id, f.latitude, f.longitude, f.event_ts, f._ingested_at, f._source_file, f.watermark,
  EXISTS (SELECT 1 FROM silver s WHERE s.truck_id = f.truck_id AND s.event_ts = f.event_ts
          AND s.latitude = f.latitude AND s.longitude = f.longitude) AS in_silver
FROM flagged f WHERE f.late"""

RUN_SUMMARY_SQL = f"""WITH {SILVER_BY_RUNS},
per_run AS (
  SELECT _ingested_at, count(DISTINCT _source_file) AS files, count(*) AS bronze_rows,
    count(_rescued_data) AS rescued_rows,
    count(*) FILTER (WHERE NOT {REQUIRED_OK}) AS required_failed,
    count(*) FILTER (WHERE NOT {COORDINATES_OK}) AS coordinates_failed
  FROM typed GROUP BY _ingested_at
),
late AS (SELECT _ingested_at, count(*) FILTER (WHERE late) AS late_rows FROM flagged GROUP BY _ingested_at),
kept AS (SELECT _ingested_at, count(*) AS silver_rows FROM silver GROUP BY _ingested_at)
SELECT p._ingested_at, p.files, p.bronze_rows, p.rescued_rows, p.required_failed, p.coordinates_failed,
  COALESCE(l.late_rows, 0) AS late_rows, COALESCE(k.silver_rows, 0) AS silver_rows, m.watermark
FROM per_run p JOIN marks m USING (_ingested_at)
LEFT JOIN late l USING (_ingested_at) LEFT JOIN kept k USING (_ingested_at)"""

DRIFT_CONTAINMENT_SQL = f"""WITH {TYPED_BRONZE.replace('_rescued_data\n  FROM', '_rescued_data, fuel_percent, lat\n  FROM')}
SELECT _source_file, count(*) AS bronze_rows, count(fuel_percent) AS fuel_percent_rows, count(lat) AS lat_rows,
  count(*) FILTER (WHERE {VALID}) AS valid_rows
FROM typed GROUP BY _source_file
HAVING count(fuel_percent) > 0 OR count(lat) > 0"""

TOP_PINGING_TRUCKS_SQL = """SELECT truck_id, count(*) AS bronze_rows,
  count(*) / (SELECT count(*) FROM bronze_pings)::DOUBLE AS share
FROM bronze_pings WHERE truck_id IS NOT NULL
GROUP BY truck_id ORDER BY bronze_rows DESC, truck_id LIMIT 20"""

RESCUED_FIELD_INVENTORY_SQL = """WITH fields AS (
  SELECT unnest(json_keys(_rescued_data)) AS field_name, _ingested_at
  FROM bronze_pings
  WHERE _rescued_data IS NOT NULL AND json_valid(_rescued_data) AND json_type(_rescued_data) = 'OBJECT'
)
SELECT field_name, count(*) AS rows, min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM fields GROUP BY field_name"""
