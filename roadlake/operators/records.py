"""Records: decoding feeds from messages, and projecting observations to the five feeds.

An observation is one wide reading per device and tick.  The producer side projects it
five ways, one record per feed, each with its own stable id; the consumer side decodes
each topic's messages back into typed records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlake.feeds import EMERGENCY, GPS, PREFIX_SCHEMA, TRAFFIC, VEHICLE, WEATHER, Feed
from roadlake.functions.decode import decode_records
from roadlake.functions.encode import pack_location, record_id


def feed_records(messages: DataFrame, feed: Feed, distinct_values: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """Decode a feed's messages into records.

    With ``distinct_values`` messages identical in value count once (a redelivered copy
    is the same bytes).  Duplicates are removed on a digest after decoding, so that only the
    fields in use are shuffled, never whole payloads.  ``keep`` carries message columns along
    (not combined with ``distinct_values``).
    """
    m = messages.filter(F.col("topic") == feed.topic)
    if distinct_values:
        if keep:
            raise ValueError("keep is not available with distinct_values")
        return decode_distinct(m, feed.schema).drop("topic")
    return decode_records(m, feed.schema, keep)


def decode_distinct(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decoded records with their topic; messages of a topic that are identical in value count once."""
    digests = messages.withColumn("_digest", F.sha2("value", 256))
    return decode_records(digests, schema, ["topic", "_digest"]).dropDuplicates(["topic", "_digest"]).drop("_digest")


def all_records(messages: DataFrame, distinct_values: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Every message decoded into the record prefix shared by all feeds, with its topic."""
    if distinct_values:
        if keep:
            raise ValueError("keep is not available with distinct_values")
        return decode_distinct(messages, PREFIX_SCHEMA)
    return decode_records(messages, PREFIX_SCHEMA, ["topic", *(keep or [])])


def with_ids(observations: DataFrame) -> DataFrame:
    """Stable record ids per feed (and for the incident), from tag, device_id and seq."""
    tags = ["vehicle", "gps", "traffic", "weather", "emergency", "incident"]
    return observations.select("seq", *[record_id(t, "device_id", "seq").alias(f"{t}_id") for t in tags])


def _prefix(tag: str, location: bool = True) -> list[Column]:
    cols = [record_id(tag, "device_id", "seq").alias("id"), F.col("device_id"), F.col("timestamp")]
    if location:
        cols.append(pack_location("lat", "lon").alias("location"))
    return cols


def _plain(*names: str) -> list[Column]:
    return [F.col(n) for n in names]


def vehicle_columns() -> list[Column]:
    """Vehicle-feed record columns over an observation row."""
    return _prefix(VEHICLE.name) + _plain("speed", "direction", "make", "model", "year", "fuel_type")


def gps_columns() -> list[Column]:
    """GPS-feed record columns: the GPS speed reading, never the vehicle's; vehicle_type
    defaults to 'private'; GPS records carry no location."""
    return _prefix(GPS.name, location=False) + [
        F.col("gps_speed").alias("speed"), F.col("direction"),
        F.coalesce(F.col("vehicle_type"), F.lit("private")).alias("vehicle_type")]


def traffic_columns() -> list[Column]:
    """Traffic-camera record columns: camera id and snapshot (never decoded)."""
    return _prefix(TRAFFIC.name) + _plain("camera_id", "snapshot")


def weather_columns() -> list[Column]:
    """Weather record columns: the six readings with time and place."""
    return _prefix(WEATHER.name) + _plain("temperature", "weather_condition", "precipitation", "wind_speed",
                                          "humidity", "air_quality_index")


def emergency_columns() -> list[Column]:
    """Emergency record columns with a record id and a separate incident id; 'None' stays text."""
    return _prefix(EMERGENCY.name) + [record_id("incident", "device_id", "seq").alias("incident_id")] + _plain(
        "status", "type", "description")


FEED_COLUMNS = {
    "vehicle": vehicle_columns,
    "gps": gps_columns,
    "traffic": traffic_columns,
    "weather": weather_columns,
    "emergency": emergency_columns,
}


def to_feed(obs: DataFrame, feed: Feed) -> DataFrame:
    """Project observations to ``feed``'s records."""
    return obs.select(*FEED_COLUMNS[feed.name]())


def vehicle_records(obs: DataFrame) -> DataFrame:
    """Vehicle-feed records: position, speed, heading and vehicle attributes."""
    return to_feed(obs, VEHICLE)


def gps_records(obs: DataFrame) -> DataFrame:
    """GPS-feed records with the GPS speed reading and a default vehicle type."""
    return to_feed(obs, GPS)


def traffic_records(obs: DataFrame) -> DataFrame:
    """Traffic-camera records with camera id, snapshot, time and place."""
    return to_feed(obs, TRAFFIC)


def weather_records(obs: DataFrame) -> DataFrame:
    """Weather records: six readings with time and place."""
    return to_feed(obs, WEATHER)


def emergency_records(obs: DataFrame) -> DataFrame:
    """Emergency records with a record id and a separate incident id."""
    return to_feed(obs, EMERGENCY)
