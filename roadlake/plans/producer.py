"""Producer jobs: observations projected to the five feeds, encoded and published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import FEEDS, VEHICLE, feeds_from_registry
from roadlake.functions.encode import encode_messages, json_value, pack_location
from roadlake.operators import quality, records
from roadlake.session import configure, fresh_folder
from roadlake.sources.tables import Tables
from roadlake.sources.transport import FileTransport, read_topics, stream_path
from roadlake.streaming.ingest import await_all, feed_paths, ingest, read_landed

AVAILABLE_NOW = {"availableNow": True}


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return Tables(tables_dir).read(spark, "observations")


def record_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable UUID-shaped record ids per feed and for the incident, per observation."""
    return records.with_ids(_observations(spark, tables_dir))


def location_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position pair as an array and as compact JSON text."""
    obs = _observations(spark, tables_dir)
    loc = pack_location("lat", "lon")
    return obs.select("seq", loc.alias("location"), F.to_json(loc).alias("location_text"))


def vehicle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations projected to vehicle-feed records."""
    return records.vehicle_records(_observations(spark, tables_dir))


def gps_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations projected to GPS-feed records."""
    return records.gps_records(_observations(spark, tables_dir))


def traffic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations projected to traffic-camera records."""
    return records.traffic_records(_observations(spark, tables_dir))


def weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations projected to weather records."""
    return records.weather_records(_observations(spark, tables_dir))


def emergency_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations projected to emergency records with record and incident ids."""
    return records.emergency_records(_observations(spark, tables_dir))


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle records encoded as keyed messages."""
    return encode_messages(records.vehicle_records(_observations(spark, tables_dir)))


def _topics(registry: DataFrame | None) -> dict[str, str]:
    return {f.name: f.topic for f in feeds_from_registry(registry)} if registry is not None else {}


def observation_messages(obs: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Five messages per observation, one per feed, each routed to its registered topic.

    One pass over the observations: each row becomes an array of its five messages,
    which is then inlined, so the table is read once rather than once per feed.
    """
    topics = _topics(registry)
    messages = []
    for name, feed in FEEDS.items():
        cols = records.FEED_COLUMNS[name]()
        messages.append(F.struct(cols[0].cast("binary").alias("key"), json_value(cols, obs.select(*cols).schema).cast("binary").alias("value"),
                                 F.lit(topics.get(name, feed.topic)).alias("topic")))
    return obs.select(F.inline(F.array(*messages)))


def observation_messages_by_feed(obs: DataFrame, registry: DataFrame | None) -> DataFrame:
    """The same messages as a union of one projection per feed.

    Used for streams written one query per topic: each query's topic filter prunes the
    other feeds' branches, so a query encodes only its own feed."""
    topics = _topics(registry)
    parts = []
    for name, feed in FEEDS.items():
        encoded = encode_messages(records.to_feed(obs, feed))
        parts.append(encoded.withColumn("topic", F.lit(topics.get(name, feed.topic))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn observations into the five feeds' messages, write each to its topic, read them back."""
    obs = _observations(spark, tables_dir)
    registry = Tables(tables_dir).read(spark, "feed_registry")
    messages = observation_messages(obs, registry)
    transport = FileTransport(fresh_folder(spark, "publish_observations"))
    transport.publish(messages)
    topics = [f.topic for f in feeds_from_registry(registry)]
    return read_topics(spark, transport, topics).select("key", "value", "topic")


def publish_observations_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish observations as a stream: one checkpointed query per topic, each with its own
    commit log; returns the distinct messages written."""
    configure(spark)
    tables = Tables(tables_dir)
    obs = _observations(spark, tables_dir)
    stream = spark.readStream.schema(obs.schema).parquet(stream_path(tables.path("observations")))
    registry = tables.read(spark, "feed_registry")
    messages = observation_messages_by_feed(stream, registry)
    root = fresh_folder(spark, "publish_observations_stream")
    transport = FileTransport(f"{root}/topics")
    topics = [f.topic for f in feeds_from_registry(registry)]
    await_all(transport.publish_stream(messages, f"{root}/checkpoints", topics, AVAILABLE_NOW))
    return read_topics(spark, transport, topics).select("key", "value", "topic").distinct()


def republish_landed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the vehicle feed, then send the landed rows back to the topic as messages.

    Rows without an id are skipped.  The landed location text is written as its JSON
    value, so decoding the output gives back the landed rows.
    """
    configure(spark)
    root = fresh_folder(spark, "republish")
    await_all([ingest(spark, Tables(tables_dir).messages(), root, VEHICLE, trigger=AVAILABLE_NOW)])
    landed = read_landed(spark, feed_paths(root, VEHICLE), VEHICLE).filter(F.col("id").isNotNull())
    messages = encode_messages(landed, raw_json=["location"]).withColumn("topic", F.lit(VEHICLE.topic))
    transport = FileTransport(f"{root}/outbox")
    transport.publish(messages)
    return transport.read(spark, VEHICLE.topic).select("key", "value", "topic")


def observations_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine observations that break range rules, with reasons; publish the rest.

    Failing rows go to a quarantine table; only rows with no failure are published.
    Returns the quarantine table.
    """
    obs = _observations(spark, tables_dir)
    failures = quality.validate_observations(obs)
    root = fresh_folder(spark, "observations_validation")
    failures.write.mode("overwrite").parquet(f"{root}/quarantine")
    quarantined = spark.read.parquet(f"{root}/quarantine")
    passing = obs.join(quarantined.select("seq"), "seq", "left_anti")
    FileTransport(f"{root}/outbox").publish(observation_messages(passing, Tables(tables_dir).read(spark, "feed_registry")))
    return quarantined


def duplicate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows stored twice under different seq."""
    return quality.duplicate_ticks(_observations(spark, tables_dir))



# Reference SQL (DuckDB) for the jobs above.
def _id_sql(tag: str) -> str:
    h = f"md5(concat_ws(':', '{tag}', device_id, CAST(seq AS VARCHAR)))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), substr({h}, 17, 4), "
            f"substr({h}, 21, 12))")


_LOCATION = "CASE WHEN lat IS NULL OR lon IS NULL THEN NULL ELSE [lat, lon] END"
_TS = "(\"timestamp\" AT TIME ZONE 'UTC')"

RECORD_ID_SQL = "SELECT seq, " + ", ".join(
    f"{_id_sql(t)} AS {t}_id" for t in ["vehicle", "gps", "traffic", "weather", "emergency", "incident"]
) + " FROM observations"

LOCATION_PACK_SQL = f"SELECT seq, {_LOCATION} AS location, CAST(to_json({_LOCATION}) AS VARCHAR) AS location_text FROM observations"

VEHICLE_RECORDS_SQL = f"""
SELECT {_id_sql('vehicle')} AS id, device_id, {_TS} AS "timestamp", {_LOCATION} AS location, speed, direction,
       make, model, "year", fuel_type FROM observations
"""

GPS_RECORDS_SQL = f"""
SELECT {_id_sql('gps')} AS id, device_id, {_TS} AS "timestamp", gps_speed AS speed, direction,
       coalesce(vehicle_type, 'private') AS vehicle_type FROM observations
"""

TRAFFIC_RECORDS_SQL = f"""
SELECT {_id_sql('traffic')} AS id, device_id, {_TS} AS "timestamp", {_LOCATION} AS location, camera_id, snapshot
FROM observations
"""

WEATHER_RECORDS_SQL = f"""
SELECT {_id_sql('weather')} AS id, device_id, {_TS} AS "timestamp", {_LOCATION} AS location, temperature,
       weather_condition, precipitation, wind_speed, humidity, air_quality_index FROM observations
"""

EMERGENCY_RECORDS_SQL = f"""
SELECT {_id_sql('emergency')} AS id, device_id, {_TS} AS "timestamp", {_LOCATION} AS location,
       {_id_sql('incident')} AS incident_id, status, "type", description FROM observations
"""

OBSERVATIONS_VALIDATION_SQL = """
SELECT seq, device_id, 'no_position' AS reason FROM observations WHERE lat IS NULL OR lon IS NULL
UNION ALL
SELECT seq, device_id, 'bad_position' FROM observations
WHERE lat < -90 OR lat > 90 OR isnan(lat) OR lon < -180 OR lon > 180 OR isnan(lon)
UNION ALL
SELECT seq, device_id, 'bad_speed' FROM observations
WHERE speed < 0 OR isnan(speed) OR gps_speed < 0 OR isnan(gps_speed)
UNION ALL
SELECT seq, device_id, 'bad_humidity' FROM observations WHERE humidity < 0 OR humidity > 100
UNION ALL
SELECT seq, device_id, 'bad_aqi' FROM observations
WHERE air_quality_index < 0 OR air_quality_index > 500 OR isnan(air_quality_index)
"""

DUPLICATE_TICKS_SQL = f"""
SELECT device_id, {_TS} AS "timestamp", count(*) AS "rows", min(seq) AS first_seq,
       list_sort(list(seq))[2:] AS other_seqs,
       count(DISTINCT row(lat, lon, speed, gps_speed, direction, make, model, "year", fuel_type, vehicle_type,
                          camera_id, snapshot, temperature, weather_condition, precipitation, wind_speed,
                          humidity, air_quality_index, "type", status, description)) = 1 AS identical
FROM observations GROUP BY device_id, "timestamp" HAVING count(*) > 1
"""
