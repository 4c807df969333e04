"""Reference SQL for the jobs along time in `journeys.py`."""

from waypoint.plans.sql_common import CLEAN_BATCH

_ATTRIBUTES = "make, model, capacity_lbs, home_depot, region, driver, active_flag"
_GREATEST_FIRST = ", ".join(f"{a} DESC NULLS LAST" for a in _ATTRIBUTES.split(", "))

PINGS_WITH_RECORD_IN_FORCE_SQL = f"""WITH {CLEAN_BATCH},
records AS (
  SELECT truck_id, updated_at, {_ATTRIBUTES} FROM truck_roster WHERE truck_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY truck_id, updated_at ORDER BY {_GREATEST_FIRST}) = 1
)
SELECT c.truck_id, c.latitude, c.longitude, c.event_ts, {_ATTRIBUTES}, r.updated_at AS valid_from
FROM clean c ASOF LEFT JOIN records r ON c.truck_id = r.truck_id AND c.event_ts >= r.updated_at"""

SILENT_TRUCKS_SQL = f"""WITH {CLEAN_BATCH},
latest AS (SELECT truck_id, max(event_ts) AS last_event_ts FROM clean GROUP BY truck_id)
SELECT d.truck_id, d.driver, d.home_depot, l.last_event_ts
FROM truck_details d LEFT JOIN latest l ON d.truck_id = l.truck_id
WHERE d.truck_id IS NOT NULL AND d.active_flag IS DISTINCT FROM FALSE
  AND NOT COALESCE(l.last_event_ts > (SELECT max(_ingested_at) FROM bronze_pings) - INTERVAL 24 HOUR, FALSE)"""
