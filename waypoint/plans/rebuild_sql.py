"""Reference SQL for the full rebuild in `rebuild.py`.

Which raw copy of a ping key lends its lineage to the rebuilt row is left
open, so this states the rebuilt history without the two lineage columns.
"""

from waypoint.plans.sql_common import CLEAN_BATCH

REBUILT_HISTORY_WITHOUT_LINEAGE_SQL = f"""WITH {CLEAN_BATCH}
SELECT c.truck_id, c.latitude, c.longitude, c.event_ts,
       d.make, d.model, d.capacity_lbs, d.home_depot, d.region, d.driver, d.active_flag
FROM clean c LEFT JOIN truck_details d ON c.truck_id = d.truck_id"""
