"""The ping contract: column names, ping key, bounds and watermark delay.

Operators take a contract instead of hard-coded names so the same code can
serve another keyed GPS feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of the Bronze table that every row carries besides the source fields.
RESCUE_COLUMN = "_rescued_data"
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"

# Attributes of the truck dimension, in table order after the key.
DIMENSION_ATTRIBUTES = (
    "make",
    "model",
    "capacity_lbs",
    "home_depot",
    "region",
    "driver",
    "active_flag",
)


@dataclass(frozen=True)
class PingContract:
    """Names and limits of a keyed GPS ping feed."""

    entity: str = "truck_id"
    event_time: str = "event_ts"
    latitude: str = "latitude"
    longitude: str = "longitude"
    ingested_at: str = INGESTED_AT
    source_file: str = SOURCE_FILE
    rescued: str = RESCUE_COLUMN
    delay_seconds: int = 600
    # Source fields that are read where a contract field is NULL: pairs of contract field and source field.
    renamed: tuple[tuple[str, str], ...] = ()
    latitude_bounds: tuple[float, float] = (-90.0, 90.0)
    longitude_bounds: tuple[float, float] = (-180.0, 180.0)
    attributes: tuple[str, ...] = field(default=DIMENSION_ATTRIBUTES)

    @property
    def delay(self) -> str:
        """How far an event may lag behind the newest one, as Spark's watermarks take it."""
        return f"{self.delay_seconds} seconds"

    @property
    def source_fields(self) -> tuple[str, ...]:
        """The four fields every landed record should carry, in Bronze order."""
        return (self.entity, self.latitude, self.longitude, self.event_time)

    @property
    def key(self) -> tuple[str, ...]:
        """The ping key: one Silver row per distinct value."""
        return (self.entity, self.event_time, self.latitude, self.longitude)

    @property
    def lineage(self) -> tuple[str, ...]:
        return (self.ingested_at, self.source_file, self.rescued)

    @property
    def typed_columns(self) -> tuple[str, ...]:
        """Column order of typed pings and of the Silver table."""
        return (
            self.entity,
            self.latitude,
            self.longitude,
            self.event_time,
            self.ingested_at,
            self.source_file,
            self.rescued,
        )


PING_CONTRACT = PingContract()
