"""Reference SQL for the dimension jobs in `maintenance.py`."""

_COLS = "truck_id, make, model, capacity_lbs, home_depot, region, driver, active_flag"

_USABLE_ROSTER = f"""usable AS (
  SELECT {_COLS} FROM truck_roster
  WHERE truck_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY truck_id) = 1
)"""

SEEDED_DIMENSION_SQL = f"""WITH {_USABLE_ROSTER}
SELECT {_COLS} FROM truck_details
UNION ALL
SELECT {_COLS} FROM usable u WHERE NOT EXISTS (SELECT 1 FROM truck_details d WHERE d.truck_id = u.truck_id)"""

BACKFILLED_DIMENSION_SQL = f"""WITH {_USABLE_ROSTER}
SELECT d.truck_id, d.make, d.model, d.capacity_lbs, d.home_depot, d.region, d.driver,
  COALESCE(d.active_flag, u.active_flag) AS active_flag
FROM truck_details d LEFT JOIN usable u ON d.truck_id = u.truck_id"""

CONTRACTED_DIMENSION_SQL = """SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver FROM truck_details"""

ROSTER_REJECTS_SQL = """SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver, active_flag, updated_at,
  CASE WHEN truck_id IS NULL THEN 'NULL_KEY' ELSE 'REPEATED_KEY' END AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY truck_id) AS n FROM truck_roster)
WHERE truck_id IS NULL OR n > 1"""

DIMENSION_DUPLICATE_KEYS_SQL = f"""SELECT truck_id, count(*) AS row_count,
  count(DISTINCT struct_pack({_COLS})) AS distinct_rows
FROM truck_details GROUP BY truck_id HAVING count(*) > 1"""
