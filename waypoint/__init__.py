"""waypoint: a Spark-native engine for fleet GPS pings.

Raw JSON Lines pings land as files and are ingested as text (Bronze), typed,
validated and deduplicated under an event-time watermark (Silver), then joined
to a truck dimension to serve an event-level history and the current position
of every truck (Gold). SQL change files and an apply-once ledger maintain the
dimension. Every operator is a DataFrame-to-DataFrame function built from
Spark's own expressions, so the same code serves batch jobs and Structured
Streaming queries.
"""

from waypoint.contract import PING_CONTRACT, PingContract

__all__ = ["PING_CONTRACT", "PingContract"]
