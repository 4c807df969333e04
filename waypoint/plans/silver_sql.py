"""Reference SQL for the cleaning jobs in `silver.py`."""

from waypoint.plans.sql_common import CLEAN_BATCH, SILVER_BY_RUNS, TYPED_BRONZE

TYPED_PINGS_SQL = f"""WITH {TYPED_BRONZE}
SELECT truck_id, latitude, longitude, event_ts, _ingested_at, _source_file, _rescued_data FROM typed"""

CLEAN_PINGS_SQL = f"""WITH {CLEAN_BATCH}
SELECT * FROM clean"""

SILVER_BY_RUNS_SQL = f"""WITH {SILVER_BY_RUNS}
SELECT * FROM silver"""
