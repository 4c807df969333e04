"""SQL building blocks shared by the reference queries that check the jobs.

The reference queries restate each job's rule in plain SQL over the input
tables (registered as views under their names), so a second engine can
confirm the Spark result. Typing follows the same grammar as
`waypoint.functions.parsing`.
"""

from waypoint.functions.parsing import DECIMAL_PATTERN, INSTANT_PATTERN, TIME_WITH_OFFSET_PATTERN

_DEC = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")
_INSTANT = INSTANT_PATTERN.removeprefix("^").removesuffix(r"\z")


def _decimal(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DEC}') THEN TRY_CAST({c} AS DOUBLE) + 0.0 END"


def _instant(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_INSTANT}') THEN TRY_CAST(CASE WHEN regexp_matches({c}, "
        f"'{TIME_WITH_OFFSET_PATTERN}') THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ) END"
    )


# Bronze typed as the Silver stream types it.
TYPED_BRONZE = f"""typed AS (
  SELECT
    truck_id,
    {_decimal('latitude')} AS latitude,
    {_decimal('longitude')} AS longitude,
    {_instant('event_ts')} AS event_ts,
    _ingested_at,
    _source_file,
    _rescued_data
  FROM bronze_pings
)"""

REQUIRED_OK = "(truck_id IS NOT NULL AND event_ts IS NOT NULL)"
COORDINATES_OK = (
    "COALESCE(latitude BETWEEN -90.0 AND 90.0 AND longitude BETWEEN -180.0 AND 180.0"
    " AND NOT isnan(latitude) AND NOT isnan(longitude), FALSE)"
)
VALID = f"({REQUIRED_OK} AND {COORDINATES_OK})"

# Valid rows with their run's watermark and lateness, then the rows Silver keeps.
SILVER_BY_RUNS = f"""{TYPED_BRONZE},
valid AS (SELECT * FROM typed WHERE {VALID}),
run_max AS (
  SELECT _ingested_at, max(CASE WHEN {VALID} THEN event_ts END) AS m FROM typed GROUP BY _ingested_at
),
marks AS (
  SELECT _ingested_at,
         max(m) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 600 SECOND AS watermark
  FROM run_max
),
flagged AS (
  SELECT v.*, k.watermark, COALESCE(v.event_ts <= k.watermark, FALSE) AS late
  FROM valid v JOIN marks k USING (_ingested_at)
),
silver AS (
  SELECT truck_id, latitude, longitude, event_ts, _ingested_at, _source_file, _rescued_data
  FROM flagged WHERE NOT late
  QUALIFY row_number() OVER (
    PARTITION BY truck_id, event_ts, latitude, longitude
    ORDER BY _ingested_at, _source_file NULLS FIRST, _rescued_data NULLS FIRST) = 1
)"""

# Every valid row, one per key, with no lateness rule.
CLEAN_BATCH = f"""{TYPED_BRONZE},
clean AS (
  SELECT truck_id, latitude, longitude, event_ts, _ingested_at, _source_file, _rescued_data
  FROM typed WHERE {VALID}
  QUALIFY row_number() OVER (
    PARTITION BY truck_id, event_ts, latitude, longitude
    ORDER BY _ingested_at, _source_file NULLS FIRST, _rescued_data NULLS FIRST) = 1
)"""
