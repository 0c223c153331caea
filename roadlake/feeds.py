"""Feed definitions: the five built-in record schemas and the feed registry.

A feed is data, not code: a name, the topic it travels on, its fixed record schema,
its event-time column and the lateness allowance declared on that column.  The same
definition drives both the producer side (encoding and routing) and the consumer side
(decoding and landing), so the two can never disagree about topics or schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampType,
)

# Columns that start every feed's record.
_PREFIX = [("id", StringType()), ("device_id", StringType()), ("timestamp", TimestampType()),
           ("location", StringType())]


def schema(columns: list[tuple[str, DataType]]) -> StructType:
    """A record schema of nullable columns, in the given order."""
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


PREFIX_SCHEMA = schema(_PREFIX)


@dataclass(frozen=True)
class Feed:
    """One record kind: ``name``, its ``topic``, record ``schema`` and event-time settings."""

    name: str
    topic: str
    schema: StructType
    time_column: str = "timestamp"
    watermark_delay: str = "2 minutes"
    sink_name: str | None = None

    @property
    def sink(self) -> str:
        """Name of the landed table (folder name under ``<root>/data``)."""
        return self.sink_name or self.topic

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @staticmethod
    def from_ddl(name: str, topic: str, ddl: str, time_column: str = "timestamp",
                 watermark_delay: str = "2 minutes", sink_name: str | None = None) -> "Feed":
        """Build a feed from a column-list schema such as ``"id STRING, speed DOUBLE"``."""
        return Feed(name, topic, StructType.fromDDL(ddl), time_column, watermark_delay, sink_name)


def _feed(name: str, topic: str, rest: list[tuple[str, DataType]]) -> Feed:
    return Feed(name, topic, schema(_PREFIX + rest))


S, D, I = StringType(), DoubleType(), IntegerType()

# The five record schemas, in stored column order.  Every column is nullable.
VEHICLE = _feed("vehicle", "vehicle_data", [("speed", D), ("direction", S), ("make", S), ("model", S),
                                            ("year", I), ("fuel_type", S)])
GPS = _feed("gps", "gps_data", [("speed", D), ("direction", S), ("vehicle_type", S)])
TRAFFIC = _feed("traffic", "traffic_data", [("camera_id", S), ("snapshot", S)])
WEATHER = _feed("weather", "weather_data", [("temperature", D), ("weather_condition", S), ("precipitation", D),
                                            ("wind_speed", D), ("humidity", I), ("air_quality_index", D)])
EMERGENCY = _feed("emergency", "emergency_data", [("incident_id", S), ("status", S), ("type", S),
                                                  ("description", S)])

FEEDS: dict[str, Feed] = {f.name: f for f in (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)}


def feeds_from_registry(registry: DataFrame) -> list[Feed]:
    """Read feed definitions from a registry table.

    The registry has one row per feed (``feed, topic, schema_ddl, time_column,
    watermark_delay, sink_name``).  It is configuration, a handful of rows that does
    not grow with the data, so it is read to the driver to start one stream per feed.
    """
    rows = registry.select("feed", "topic", "schema_ddl", "time_column",
                           "watermark_delay", "sink_name").orderBy("feed").collect()
    return [Feed.from_ddl(r.feed, r.topic, r.schema_ddl, r.time_column or "timestamp",
                          r.watermark_delay or "2 minutes", r.sink_name) for r in rows]


def topic_of(registry: DataFrame | None, feed: Feed) -> str:
    """The topic the registry assigns to ``feed``, or the feed's own topic without a registry."""
    if registry is None:
        return feed.topic
    for f in feeds_from_registry(registry):
        if f.name == feed.name:
            return f.topic
    return feed.topic
