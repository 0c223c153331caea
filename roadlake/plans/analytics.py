"""Analytics jobs over the decoded feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from roadlake.feeds import EMERGENCY, FEEDS, GPS, PREFIX_SCHEMA, TRAFFIC, VEHICLE, WEATHER, schema
from roadlake.functions.decode import decode_records
from roadlake.operators import stats
from roadlake.operators.asof import asof_join
from roadlake.operators.records import all_records, decode_distinct, feed_records
from roadlake.plans import reference as R
from roadlake.session import configure
from roadlake.sources.tables import Tables


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return Tables(tables_dir).messages().read(spark)


def speed_stats_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily speed statistics per device from the vehicle feed."""
    return stats.speed_stats_per_device_day(feed_records(_messages(spark, tables_dir), VEHICLE, True))


def _two_feeds(messages: DataFrame, first, second, fields: list) -> tuple[DataFrame, DataFrame]:
    """Two feeds' records, distinct in value, from one scan and one parse per message."""
    both = messages.filter(F.col("topic").isin(first.topic, second.topic))
    decoded = decode_distinct(both, schema([(f.name, f.dataType) for f in PREFIX_SCHEMA.fields] + fields))
    return (decoded.filter(F.col("topic") == first.topic).drop("topic"),
            decoded.filter(F.col("topic") == second.topic).drop("topic"))


def gps_vehicle_speed_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPS speed against the vehicle's own speed at the same tick, per device."""
    vehicle, gps = _two_feeds(_messages(spark, tables_dir), VEHICLE, GPS, [("speed", DoubleType())])
    return stats.speed_gap(vehicle, gps)


def incident_counts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident reports by type and status, with subtotals per type and a grand total."""
    return stats.incident_counts_rollup(feed_records(_messages(spark, tables_dir), EMERGENCY, True))


def incident_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each incident stayed open."""
    return stats.incident_lifecycle(feed_records(_messages(spark, tables_dir), EMERGENCY))


def air_quality_grid_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly air quality on a 0.1-degree grid."""
    return stats.air_quality_grid_hourly(feed_records(_messages(spark, tables_dir), WEATHER, True))


def top_devices_by_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten devices that sent the most records across all feeds."""
    return stats.top_devices(all_records(_messages(spark, tables_dir), distinct_values=True), 10)


def _delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.broker_delays(all_records(_messages(spark, tables_dir), keep=["timestamp"]))


def ingest_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the delay from event time to broker append time, with exact percentiles.

    The delays are read several times (counts, ranks); they are materialised once so each
    payload is parsed once."""
    return stats.latency_stats(_delays(spark, tables_dir).checkpoint())


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and day, approximate broker delay percentiles from mergeable sketches."""
    return stats.approx_latency_quantiles(_delays(spark, tables_dir))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of vehicle speed per device."""
    return stats.approx_speed_quantiles(feed_records(_messages(spark, tables_dir), VEHICLE, True))


def approx_distinct_devices_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active devices per topic and hour."""
    return stats.approx_distinct_devices_hourly(all_records(_messages(spark, tables_dir)))


def heavy_hitter_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that each send at least one percent of all records."""
    return stats.heavy_hitters(all_records(_messages(spark, tables_dir)), 0.01)


def camera_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity and snapshot sizes per traffic camera."""
    return stats.camera_activity(feed_records(_messages(spark, tables_dir), TRAFFIC, True))


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle speeds more than three standard deviations from the device's mean."""
    return stats.speed_outliers(feed_records(_messages(spark, tables_dir), VEHICLE, True))


def fleet_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and active devices per day, make and fuel type."""
    return stats.fleet_mix_daily(feed_records(_messages(spark, tables_dir), VEHICLE, True))


INVENTORY_SCHEMA = schema([(f.name, f.dataType) for f in PREFIX_SCHEMA.fields]
                          + [("make", StringType()), ("model", StringType()), ("year", IntegerType())])


def device_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last seen, feeds used and latest vehicle attributes per device."""
    decoded = decode_records(_messages(spark, tables_dir), INVENTORY_SCHEMA, ["topic"])
    return stats.device_inventory(decoded, VEHICLE.topic)


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle activity sessions separated by ten minutes of silence."""
    return stats.device_sessions(feed_records(_messages(spark, tables_dir), VEHICLE, True), 600)


def device_idle_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than an hour between a device's vehicle sessions, with where it
    stopped and restarted."""
    return stats.device_idle_periods(feed_records(_messages(spark, tables_dir), VEHICLE, True), 600, 3600)


def sliding_weather_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute weather statistics sliding every five minutes, per condition."""
    return stats.sliding_weather_stats(feed_records(_messages(spark, tables_dir), WEATHER, True))


TICK_SCHEMA = schema([(f.name, f.dataType) for f in PREFIX_SCHEMA.fields] + [
    ("speed", DoubleType()), ("vehicle_type", StringType()), ("camera_id", StringType()),
    ("temperature", DoubleType()), ("weather_condition", StringType()), ("air_quality_index", DoubleType()),
    ("incident_id", StringType()), ("type", StringType()), ("status", StringType())])


def tick_reassembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five feeds rejoined into one wide row per device and tick.

    All topics are decoded in one scan with the union of the fields the ticks need;
    field types agree across feeds, so one schema serves them all.
    """
    records = decode_records(_messages(spark, tables_dir), TICK_SCHEMA, ["topic"])
    return stats.tick_reassembly(records, {name: f.topic for name, f in FEEDS.items()})


def device_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day, ticks with all five feeds and ticks lacking some."""
    records = all_records(_messages(spark, tables_dir))
    return stats.device_feed_coverage(records, {name: f.topic for name, f in FEEDS.items()})


def weather_asof_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle reading with the device's latest weather reading at most ten minutes before."""
    vehicle, weather = _two_feeds(_messages(spark, tables_dir), VEHICLE, WEATHER,
                                  [("temperature", DoubleType()), ("precipitation", DoubleType())])
    keep = F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()
    vehicle = vehicle.filter(keep).select(F.col("id").alias("vehicle_id"), "device_id", "timestamp")
    weather = weather.filter(keep).select(
        F.col("id").alias("weather_id"), "device_id", "timestamp", "temperature", "precipitation")
    joined = asof_join(vehicle, weather, "device_id", "timestamp", 600,
                       ["weather_id", "temperature", "precipitation"], "weather_id")
    return joined.select("vehicle_id", "device_id", "timestamp", "weather_id",
                         F.col("_right_time").alias("weather_time"), "temperature", "precipitation")


def speed_profile_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed profile per device and UTC hour of day from the vehicle feed."""
    return stats.speed_profile_by_hour(feed_records(_messages(spark, tables_dir), VEHICLE, True))


def incident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident reports per day and 0.1-degree cell, with the share still active."""
    return stats.incident_hotspots(feed_records(_messages(spark, tables_dir), EMERGENCY, True))


def incident_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from first active to first resolved report, per incident type and day."""
    return stats.incident_response_times(feed_records(_messages(spark, tables_dir), EMERGENCY))


# Reference SQL (DuckDB) for the jobs above.
def _valid(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def _unpack(text: str, i: int) -> str:
    return (f"CASE WHEN coalesce(json_valid({text}) AND json_type({text}) = 'ARRAY', false) "
            f"AND json_type({text}, '$[{i}]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({text}, '$[{i}]') AS DOUBLE) END")


_VEHICLE_D = R.feed("vehicle_data", distinct_values=True)
_GPS_D = R.feed("gps_data", distinct_values=True)
_WEATHER_D = R.feed("weather_data", distinct_values=True)
_TRAFFIC_D = R.feed("traffic_data", distinct_values=True)
_EMERGENCY_D = R.feed("emergency_data", distinct_values=True)
_ALL = R.decoded(R.PREFIX_FIELDS, keep="topic")
_DELAYS = f"""(SELECT topic, broker AT TIME ZONE 'UTC' AS broker_time,
  (epoch_us(broker) - epoch_us("timestamp")) / 1e6 AS delay_s
  FROM {R.decoded(R.PREFIX_FIELDS, keep='topic, "timestamp" AS broker')} WHERE "timestamp" IS NOT NULL)"""

SPEED_STATS_PER_DEVICE_DAY_SQL = f"""
SELECT device_id, CAST("timestamp" AS DATE) AS day, count(*) AS records, min({_valid('speed')}) AS min_speed,
       avg({_valid('speed')}) AS avg_speed, max({_valid('speed')}) AS max_speed
FROM {_VEHICLE_D} WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""

GPS_VEHICLE_SPEED_GAP_SQL = f"""
SELECT v.device_id, count(*) AS pairs, avg(abs(g.speed - v.speed)) AS mean_abs_gap,
       max(abs(g.speed - v.speed)) AS max_abs_gap
FROM {_VEHICLE_D} v JOIN {_GPS_D} g ON v.device_id = g.device_id AND v."timestamp" = g."timestamp"
WHERE v.speed IS NOT NULL AND NOT isnan(v.speed) AND g.speed IS NOT NULL AND NOT isnan(g.speed)
GROUP BY v.device_id
"""

INCIDENT_COUNTS_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping("type", status) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       "type", status, count(*) AS reports, count(DISTINCT incident_id) AS incidents
FROM {_EMERGENCY_D} GROUP BY ROLLUP ("type", status)
"""

INCIDENT_LIFECYCLE_SQL = f"""
WITH r AS (SELECT incident_id, "timestamp" AS ts, status FROM {R.feed('emergency_data')}
           WHERE incident_id IS NOT NULL AND "timestamp" IS NOT NULL),
o AS (SELECT incident_id, min(ts) FILTER (WHERE status = 'Active') AS opened FROM r GROUP BY incident_id),
x AS (SELECT o.incident_id, o.opened,
             min(r.ts) FILTER (WHERE r.status = 'Resolved' AND r.ts >= o.opened) AS resolved,
             max(r.ts) FILTER (WHERE r.status = 'Active') AS last_active
      FROM o JOIN r USING (incident_id) GROUP BY o.incident_id, o.opened)
SELECT incident_id, opened, resolved, (epoch_us(resolved) - epoch_us(opened)) / 6e7 AS open_minutes,
       coalesce(last_active > resolved, false) AS reopened
FROM x
"""

AIR_QUALITY_GRID_HOURLY_SQL = f"""
SELECT hour, CAST(floor(lat * 10) AS BIGINT) AS cell_y, CAST(floor(lon * 10) AS BIGINT) AS cell_x,
       count(*) AS readings, avg({_valid('air_quality_index')}) AS avg_aqi
FROM (SELECT date_trunc('hour', "timestamp") AS hour, {_unpack('location', 0)} AS lat,
             {_unpack('location', 1)} AS lon, air_quality_index FROM {_WEATHER_D} WHERE "timestamp" IS NOT NULL)
WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
"""

TOP_DEVICES_BY_RECORDS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, device_id, records FROM (
  SELECT device_id, records, row_number() OVER (ORDER BY records DESC, device_id ASC) AS rank
  FROM (SELECT device_id, count(*) AS records
        FROM {R.decoded(R.PREFIX_FIELDS, distinct='topic, value')} WHERE device_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

INGEST_LATENCY_STATS_SQL = f"""
WITH d AS (SELECT topic, delay_s, row_number() OVER (PARTITION BY topic ORDER BY delay_s) AS rk,
                  count(*) OVER (PARTITION BY topic) AS n FROM {_DELAYS})
SELECT topic, count(*) AS messages, min(delay_s) AS min_s,
       max(delay_s) FILTER (WHERE rk = ceil(0.5 * n)) AS p50_s,
       max(delay_s) FILTER (WHERE rk = ceil(0.99 * n)) AS p99_s, max(delay_s) AS max_s
FROM d GROUP BY topic
"""

HEAVY_HITTER_DEVICES_SQL = f"""
WITH c AS (SELECT device_id, count(*) AS records_est FROM {_ALL} WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT * FROM c WHERE records_est >= 0.01 * (SELECT sum(records_est) FROM c)
"""

CAMERA_ACTIVITY_SQL = f"""
SELECT camera_id, count(*) AS records, count(DISTINCT device_id) AS devices, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, avg(length(snapshot)) AS avg_snapshot_chars,
       CAST(max(length(snapshot)) AS INTEGER) AS max_snapshot_chars
FROM {_TRAFFIC_D} WHERE camera_id IS NOT NULL GROUP BY camera_id
"""

SPEED_OUTLIERS_SQL = f"""
WITH r AS (SELECT id, device_id, "timestamp", speed FROM {_VEHICLE_D}
           WHERE device_id IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed)),
m AS (SELECT device_id, avg(speed) AS mean_speed, stddev_pop(speed) AS stddev_speed FROM r GROUP BY device_id)
SELECT id, device_id, "timestamp", speed, mean_speed, stddev_speed, (speed - mean_speed) / stddev_speed AS z
FROM r JOIN m USING (device_id) WHERE stddev_speed > 0 AND abs(speed - mean_speed) > 3 * stddev_speed
"""

FLEET_MIX_DAILY_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day, make, fuel_type, count(*) AS records, count(DISTINCT device_id) AS devices
FROM {_VEHICLE_D} WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

_INVENTORY_FIELDS = R.PREFIX_FIELDS + [("make", "string"), ("model", "string"), ("year", "int")]

DEVICE_INVENTORY_SQL = f"""
WITH r AS (SELECT * FROM {R.decoded(_INVENTORY_FIELDS, keep='topic')}
           WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
v AS (SELECT device_id, make, model, "year" FROM (
        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id ASC NULLS LAST) AS rn
        FROM r WHERE topic = 'vehicle_data') WHERE rn = 1)
SELECT a.device_id, a.first_seen, a.last_seen, a.feeds, v.make, v.model, v."year"
FROM (SELECT device_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
             CAST(count(DISTINCT topic) AS INTEGER) AS feeds FROM r GROUP BY device_id) a
LEFT JOIN v USING (device_id)
"""

DEVICE_SESSIONS_SQL = f"""
WITH r AS (SELECT device_id, "timestamp" AS ts FROM {_VEHICLE_D} WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev FROM r))
SELECT device_id, min(ts) AS session_start, max(ts) + INTERVAL 10 MINUTE AS session_end, count(*) AS records
FROM g GROUP BY device_id, sid
"""

SLIDING_WEATHER_STATS_SQL = f"""
WITH r AS (SELECT "timestamp" AS ts, weather_condition, temperature, air_quality_index FROM {_WEATHER_D}
           WHERE "timestamp" IS NOT NULL),
w AS (SELECT *, make_timestamp((epoch_us(ts) // 300000000) * 300000000 - k * 300000000) AS window_start
      FROM r, (SELECT unnest([0, 1]) AS k))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, weather_condition, count(*) AS readings,
       avg(temperature) AS avg_temperature, max(air_quality_index) AS max_aqi
FROM w GROUP BY ALL
"""


def _pick(topic: str, cols: str) -> str:
    return f"""(SELECT device_id, "timestamp", {cols} FROM (
      SELECT *, row_number() OVER (PARTITION BY device_id, "timestamp" ORDER BY id ASC NULLS LAST) AS rn
      FROM {R.feed(topic)} WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1)"""


TICK_REASSEMBLY_SQL = f"""
WITH t AS (SELECT DISTINCT device_id, "timestamp" FROM {_ALL} WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT t.device_id, t."timestamp", {_unpack('v.location', 0)} AS lat, {_unpack('v.location', 1)} AS lon, v.speed,
       g.speed AS gps_speed, g.vehicle_type, c.camera_id, w.temperature, w.weather_condition, w.air_quality_index,
       e.incident_id, e."type", e.status
FROM t
LEFT JOIN {_pick('vehicle_data', 'location, speed')} v USING (device_id, "timestamp")
LEFT JOIN {_pick('gps_data', 'speed, vehicle_type')} g USING (device_id, "timestamp")
LEFT JOIN {_pick('traffic_data', 'camera_id')} c USING (device_id, "timestamp")
LEFT JOIN {_pick('weather_data', 'temperature, weather_condition, air_quality_index')} w USING (device_id, "timestamp")
LEFT JOIN {_pick('emergency_data', 'incident_id, "type", status')} e USING (device_id, "timestamp")
"""

DEVICE_FEED_COVERAGE_SQL = f"""
WITH t AS (SELECT device_id, "timestamp",
                  max(CASE WHEN topic = 'vehicle_data' THEN 1 ELSE 0 END) AS vehicle,
                  max(CASE WHEN topic = 'gps_data' THEN 1 ELSE 0 END) AS gps,
                  max(CASE WHEN topic = 'traffic_data' THEN 1 ELSE 0 END) AS traffic,
                  max(CASE WHEN topic = 'weather_data' THEN 1 ELSE 0 END) AS weather,
                  max(CASE WHEN topic = 'emergency_data' THEN 1 ELSE 0 END) AS emergency
           FROM {_ALL} WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL)
SELECT device_id, CAST("timestamp" AS DATE) AS day, count(*) AS ticks,
       count(*) FILTER (WHERE vehicle + gps + traffic + weather + emergency = 5) AS complete,
       CAST(sum(vehicle) AS BIGINT) AS vehicle, CAST(sum(gps) AS BIGINT) AS gps, CAST(sum(traffic) AS BIGINT) AS traffic,
       CAST(sum(weather) AS BIGINT) AS weather, CAST(sum(emergency) AS BIGINT) AS emergency
FROM t GROUP BY ALL
"""

WEATHER_ASOF_VEHICLE_SQL = f"""
WITH v AS (SELECT id AS vehicle_id, device_id, "timestamp", row_number() OVER () AS vrow FROM {_VEHICLE_D}
           WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT id AS weather_id, device_id, "timestamp" AS weather_time, temperature, precipitation FROM {_WEATHER_D}
      WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
m AS (SELECT v.*, w.weather_id, w.weather_time, w.temperature, w.precipitation,
             row_number() OVER (PARTITION BY v.vrow ORDER BY w.weather_time DESC, w.weather_id ASC NULLS LAST) AS rn
      FROM v LEFT JOIN w ON v.device_id = w.device_id AND w.weather_time <= v."timestamp"
                        AND w.weather_time >= v."timestamp" - INTERVAL 10 MINUTE)
SELECT vehicle_id, device_id, "timestamp", weather_id, weather_time, temperature, precipitation FROM m WHERE rn = 1
"""

SPEED_PROFILE_BY_HOUR_SQL = f"""
WITH r AS (SELECT device_id, CAST(hour("timestamp") AS INTEGER) AS hour_of_day, speed FROM {_VEHICLE_D}
           WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed)),
k AS (SELECT *, row_number() OVER (PARTITION BY device_id, hour_of_day ORDER BY speed) AS rk,
             count(*) OVER (PARTITION BY device_id, hour_of_day) AS n FROM r)
SELECT device_id, hour_of_day, count(*) AS readings, avg(speed) AS avg_speed,
       max(speed) FILTER (WHERE rk = ceil(0.5 * n)) AS p50_speed,
       max(speed) FILTER (WHERE rk = ceil(0.9 * n)) AS p90_speed
FROM k GROUP BY ALL
"""

INCIDENT_HOTSPOTS_SQL = f"""
SELECT day, CAST(floor(lat * 10) AS BIGINT) AS cell_y, CAST(floor(lon * 10) AS BIGINT) AS cell_x, count(*) AS reports,
       count(DISTINCT incident_id) AS incidents, avg(CASE WHEN status = 'Active' THEN 1.0 ELSE 0.0 END) AS active_share
FROM (SELECT CAST("timestamp" AS DATE) AS day, {_unpack('location', 0)} AS lat, {_unpack('location', 1)} AS lon,
             incident_id, status FROM {_EMERGENCY_D} WHERE "timestamp" IS NOT NULL)
WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
"""

INCIDENT_RESPONSE_TIMES_SQL = f"""
WITH r AS (SELECT * FROM {R.feed('emergency_data')} WHERE incident_id IS NOT NULL AND "timestamp" IS NOT NULL),
k AS (SELECT incident_id, "type" FROM (
        SELECT incident_id, "type", row_number() OVER (PARTITION BY incident_id ORDER BY "timestamp", id NULLS LAST) AS rn
        FROM r) WHERE rn = 1),
l AS ({INCIDENT_LIFECYCLE_SQL}),
j AS (SELECT k."type", CAST(l.opened AS DATE) AS day, l.resolved, l.open_minutes
      FROM l JOIN k USING (incident_id) WHERE l.opened IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY "type", day ORDER BY open_minutes) AS rk,
             count(open_minutes) OVER (PARTITION BY "type", day) AS n FROM j)
SELECT "type", day, count(*) AS opened, count(resolved) AS resolved,
       max(open_minutes) FILTER (WHERE rk = ceil(0.5 * n) AND open_minutes IS NOT NULL) AS p50_minutes,
       max(open_minutes) FILTER (WHERE rk = ceil(0.9 * n) AND open_minutes IS NOT NULL) AS p90_minutes
FROM p GROUP BY ALL
"""

DEVICE_IDLE_PERIODS_SQL = f"""
WITH r AS (SELECT device_id, "timestamp" AS ts, id, location FROM {_VEHICLE_D}
           WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id ORDER BY ts, id NULLS LAST ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(ts) OVER (PARTITION BY device_id ORDER BY ts, id NULLS LAST) AS prev FROM r)),
s AS (SELECT device_id, sid, min(ts) AS first_time, max(ts) AS last_time,
             arg_min_null(location, (ts, id IS NULL, id)) AS first_location,
             arg_max_null(location, (ts, id IS NULL, id)) AS last_location
      FROM g GROUP BY device_id, sid),
p AS (SELECT device_id, lag(last_time) OVER w AS idle_from, first_time AS idle_until,
             lag(last_location) OVER w AS stopped_at, first_location AS restarted_at
      FROM s WINDOW w AS (PARTITION BY device_id ORDER BY first_time))
SELECT device_id, idle_from, idle_until, (epoch_us(idle_until) - epoch_us(idle_from)) / 6e7 AS idle_minutes,
       stopped_at, restarted_at
FROM p WHERE idle_from IS NOT NULL AND idle_until - idle_from > INTERVAL 1 HOUR
"""
