"""gamepulse: game-telemetry analytics on Spark.

The library cleans raw JSON game events with configurable rules, checks them
against their contracts, counts daily and per-minute player metrics, keeps a
durable user-to-country lookup, and lands events in a partitioned table. The
same DataFrame operators serve batch jobs and Structured Streaming.
"""

from gamepulse.session import prepare_session

__all__ = ["prepare_session"]
