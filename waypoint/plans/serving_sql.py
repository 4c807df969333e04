"""Reference SQL for the Gold jobs in `serving.py`."""

from waypoint.plans.sql_common import CLEAN_BATCH, SILVER_BY_RUNS

_ATTRS = "d.make, d.model, d.capacity_lbs, d.home_depot, d.region, d.driver, d.active_flag"

ENRICHED_HISTORY_SQL = f"""WITH {SILVER_BY_RUNS}
SELECT s.truck_id, s.latitude, s.longitude, s.event_ts, s._ingested_at, s._source_file, {_ATTRS}
FROM silver s LEFT JOIN truck_details d ON s.truck_id = d.truck_id"""

CURRENT_POSITIONS_SQL = f"""WITH {SILVER_BY_RUNS},
latest AS (
  SELECT * FROM silver
  QUALIFY row_number() OVER (
    PARTITION BY truck_id ORDER BY event_ts DESC, _ingested_at DESC, latitude DESC, longitude DESC) = 1
)
SELECT l.truck_id, l.latitude, l.longitude, l.event_ts, {_ATTRS}
FROM latest l LEFT JOIN truck_details d ON l.truck_id = d.truck_id
ORDER BY l.truck_id"""

RECENT_ENRICHED_PINGS_SQL = f"""WITH {SILVER_BY_RUNS},
history AS (
  SELECT s.truck_id, s.event_ts, s.latitude, s.longitude, d.driver, d.home_depot, d.region
  FROM silver s LEFT JOIN truck_details d ON s.truck_id = d.truck_id
)
SELECT * FROM history
ORDER BY event_ts DESC, truck_id ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST,
         driver ASC NULLS FIRST, home_depot ASC NULLS FIRST, region ASC NULLS FIRST
LIMIT 50"""

UNKNOWN_TRUCK_PINGS_SQL = f"""WITH {CLEAN_BATCH}
SELECT truck_id, count(*) AS pings, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM truck_details d WHERE d.truck_id = c.truck_id)
GROUP BY truck_id"""
