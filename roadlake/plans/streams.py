"""Stateful streaming jobs over the broker topics.

Each job reads its topic(s) as a stream from the earliest offset, keeps its state in a
checkpoint under ``root`` (by default a fresh folder of the shared checkpoint folder),
runs until all available input is processed, and returns the table it maintains.
Running a job again with the same ``root`` resumes from its checkpoint: only input that
arrived since is processed, and the maintained table carries on from where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import EMERGENCY, PREFIX_SCHEMA, VEHICLE, WEATHER, Feed
from roadlake.functions.decode import decode_records
from roadlake.plans import reference as R
from roadlake.plans.ingestion import BATCH_FILES
from roadlake.session import configure, fresh_folder
from roadlake.sources.tables import Tables
from roadlake.streaming import state
from roadlake.streaming.ingest import await_all, write_feed, FeedPaths
from roadlake.streaming.tables import KeyedTable

AVAILABLE_NOW = {"availableNow": True}
BROKER_ORDER = ["msg_timestamp", "partition", "offset"]


def _stream(spark: SparkSession, tables_dir: str, topic: str | None) -> DataFrame:
    configure(spark)
    messages = Tables(tables_dir).messages()
    return messages.read_stream(spark, topic, messages.batch_limit(BATCH_FILES))


def _with_digest(messages: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded records with the SHA-256 of their message, by which copies are told apart."""
    return decode_records(messages.withColumn("_digest", F.sha2("value", 256)), feed.schema, ["_digest", *keep])


def _run_merge(stream: DataFrame, table: KeyedTable, columns: list[str], checkpoint: str) -> DataFrame:
    """Merge all available input into ``table`` and return it; it is empty if there was none."""
    query = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(state.merge_into(table, columns)).trigger(**AVAILABLE_NOW).start())
    await_all([query])
    merged = table.read(stream.sparkSession)
    return stream.sparkSession.createDataFrame([], stream.select(*columns).schema) if merged is None else merged


def windowed_feed_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Records per topic in one-minute event-time windows, a count table updated each
    micro-batch; late rows update their window."""
    records = decode_records(_stream(spark, tables_dir, None), PREFIX_SCHEMA, ["topic"])
    counts = state.windowed_counts(records, "1 minute")
    root = root or fresh_folder(spark, "windowed_feed_counts")
    # Split by day: a batch brings up to date the few days that it has records of.
    table = KeyedTable(f"{root}/counts", ("topic", "window_start"), split="to_date(window_start)")
    return _run_merge(counts, table, ["topic", "window_start", "window_end", "records"], f"{root}/checkpoint")


def device_latest_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One current row per device: latest position and speed, upserted from the vehicle stream."""
    records = decode_records(_stream(spark, tables_dir, VEHICLE.topic), VEHICLE.schema,
                             ["partition", "offset", "timestamp"])
    rows = records.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    latest = state.latest_per_key(rows, "device_id", ["timestamp", *BROKER_ORDER],
                                  ["timestamp", "location", "speed"], count_as="records")
    root = root or fresh_folder(spark, "device_latest_state")
    table = KeyedTable(f"{root}/devices", ("device_id",))
    return _run_merge(latest, table, ["device_id", "timestamp", "location", "speed", "records"], f"{root}/checkpoint")


def incident_status_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """A current-state incidents table merged from each incident's latest report.

    A redelivered report counts like any other when the latest is chosen, and once in
    ``reports``.  For that, a table beside it keeps the latest copy of each distinct report by the
    SHA-256 of its bytes; a batch reads only the parts of both tables that hold its incidents.
    """
    records = decode_records(_stream(spark, tables_dir, EMERGENCY.topic), EMERGENCY.schema,
                             ["partition", "offset", "timestamp", "value"])
    rows = (records.filter(F.col("incident_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("incident_id", F.sha2("value", 256).alias("digest"), "timestamp", *BROKER_ORDER, "device_id", "type", "status"))
    root = root or fresh_folder(spark, "incident_status_upsert")
    query = (rows.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(state.merge_latest_reports(f"{root}/reports", f"{root}/incidents", ["timestamp", *BROKER_ORDER])).trigger(**AVAILABLE_NOW).start())
    await_all([query])
    merged = KeyedTable(f"{root}/incidents", ("incident_id",)).read(spark)
    return spark.createDataFrame([], state.INCIDENT_STATE) if merged is None else merged


def vehicle_weather_join(spark: SparkSession, tables_dir: str, delay: str = "3 hours",
                         root: str | None = None) -> DataFrame:
    """Stream-stream join of each vehicle reading with the weather readings of the same
    device and tick.

    Both sides carry a watermark of ``delay`` (longer than any lateness in the feeds), so
    join state is bounded by event time while every pair is still found; redelivered
    copies are dropped within the same horizon.
    """
    def side(feed, cols):
        rows = _with_digest(_stream(spark, tables_dir, feed.topic), feed)
        rows = rows.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
        return rows.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["_digest"]).select(*cols)

    v = side(VEHICLE, [F.col("id").alias("vehicle_id"), F.col("device_id").alias("v_device"),
                       F.col("timestamp").alias("v_time"), "speed"])
    w = side(WEATHER, [F.col("id").alias("weather_id"), F.col("device_id").alias("w_device"),
                       F.col("timestamp").alias("w_time"), "temperature", "weather_condition", "precipitation"])
    pairs = v.join(w, (F.col("v_device") == F.col("w_device")) & (F.col("v_time") == F.col("w_time")))
    out = pairs.select("vehicle_id", "weather_id", F.col("v_device").alias("device_id"),
                       F.col("v_time").alias("timestamp"), "speed", "temperature", "weather_condition",
                       "precipitation")
    root = root or fresh_folder(spark, "vehicle_weather_join")
    await_all([write_feed(out, FeedPaths(f"{root}/data", f"{root}/checkpoint"), AVAILABLE_NOW)])
    return spark.read.schema(out.schema).parquet(f"{root}/data")


def air_quality_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Alerts for weather readings with hazardous air quality (AQI >= 300) or, failing
    that, storm-force wind (>= 100), appended to an alert table as they arrive.

    NULL and NaN readings never alert; a redelivered copy gives no second alert, however
    late it comes.  Only digests of alerting messages are kept as state.
    """
    rows = _with_digest(_stream(spark, tables_dir, WEATHER.topic), WEATHER)
    aqi, wind = F.col("air_quality_index"), F.col("wind_speed")
    reason = (F.when(~F.isnan(aqi) & (aqi >= 300), "air").when(~F.isnan(wind) & (wind >= 100), "wind"))
    alerts = (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()).dropDuplicates(["_digest"])
              .select("id", "device_id", "timestamp", "location", "air_quality_index", "wind_speed", "reason"))
    root = root or fresh_folder(spark, "air_quality_alerts")
    await_all([write_feed(alerts, FeedPaths(f"{root}/alerts", f"{root}/checkpoint"), AVAILABLE_NOW)])
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")


def redelivery_dedupe(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the vehicle feed with broker redeliveries removed: the first-read copy of each
    record id (earliest broker time, then partition, then offset); rows without an id
    once per distinct value."""
    records = _with_digest(_stream(spark, tables_dir, VEHICLE.topic), VEHICLE, ("timestamp", "partition", "offset"))
    key = F.coalesce(F.concat(F.lit("id:"), F.col("id")), F.concat(F.lit("value:"), F.col("_digest")), F.lit("null"))
    rows = records.withColumn("_key", key).drop("_digest")
    root = root or fresh_folder(spark, "redelivery_dedupe")
    data = f"{root}/data/{VEHICLE.sink}"
    query = (rows.writeStream.option("checkpointLocation", f"{root}/checkpoints/{VEHICLE.sink}")
             .foreachBatch(state.append_first_copies(data, "_key", BROKER_ORDER)).trigger(**AVAILABLE_NOW).start())
    await_all([query])
    return state.read_batches(spark, data, rows.drop(*BROKER_ORDER).schema).select(*VEHICLE.columns)


# Reference SQL (DuckDB) for the jobs above.
_BROKER_KEEP = 'partition, "offset", "timestamp" AS broker, value'

WINDOWED_FEED_COUNTS_SQL = f"""
SELECT topic, date_trunc('minute', "timestamp") AS window_start,
       date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end, count(*) AS records
FROM {R.decoded(R.PREFIX_FIELDS, keep='topic')} WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

DEVICE_LATEST_STATE_SQL = f"""
SELECT device_id, "timestamp", location, speed, records FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, broker DESC, partition DESC,
                                "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY device_id) AS records
  FROM {R.feed('vehicle_data', keep=_BROKER_KEEP)} WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE rn = 1
"""

INCIDENT_STATUS_UPSERT_SQL = f"""
SELECT incident_id, device_id, "type", status, first_seen, "timestamp" AS last_update, reports FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY "timestamp" DESC, broker DESC, partition DESC,
                                "offset" DESC) AS rn,
         min("timestamp") OVER (PARTITION BY incident_id) AS first_seen,
         count(DISTINCT value) OVER (PARTITION BY incident_id) AS reports
  FROM {R.feed('emergency_data', keep=_BROKER_KEEP)} WHERE incident_id IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE rn = 1
"""

VEHICLE_WEATHER_JOIN_SQL = f"""
SELECT v.id AS vehicle_id, w.id AS weather_id, v.device_id, v."timestamp", v.speed, w.temperature,
       w.weather_condition, w.precipitation
FROM {R.feed('vehicle_data', distinct_values=True)} v
JOIN {R.feed('weather_data', distinct_values=True)} w ON v.device_id = w.device_id AND v."timestamp" = w."timestamp"
"""

AIR_QUALITY_ALERTS_SQL = f"""
SELECT id, device_id, "timestamp", location, air_quality_index, wind_speed,
       CASE WHEN air_quality_index >= 300 AND NOT isnan(air_quality_index) THEN 'air' ELSE 'wind' END AS reason
FROM {R.feed('weather_data', distinct_values=True)}
WHERE (air_quality_index >= 300 AND NOT isnan(air_quality_index)) OR (wind_speed >= 100 AND NOT isnan(wind_speed))
"""

_VEHICLE_COLS = ", ".join(f'"{n}"' for n, _ in R.FEED_FIELDS["vehicle_data"])

REDELIVERY_DEDUPE_SQL = f"""
SELECT {_VEHICLE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY coalesce('i:' || id, 'v:' || coalesce(base64(value), 'n'))
                               ORDER BY broker, partition, "offset") AS rn
  FROM {R.feed('vehicle_data', keep=_BROKER_KEEP)})
WHERE rn = 1
"""
