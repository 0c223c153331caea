"""Jobs rebuilding journeys from delta-encoded steps and journey plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import VEHICLE, topic_of
from roadlake.functions.encode import encode_messages, record_id
from roadlake.operators import journeys as J
from roadlake.session import configure, fresh_folder
from roadlake.sources.tables import Tables
from roadlake.sources.transport import FileTransport


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    tables = Tables(tables_dir)
    return tables.read(spark, "journey_deltas"), tables.read(spark, "journey_plans")


def running_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each planned step's absolute time: start plus the running sum of gaps."""
    deltas, plans = _inputs(spark, tables_dir)
    return J.with_running_clock(J.planned_steps(deltas, plans)).select("seq", "device_id", "timestamp")


def running_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead reckoning: each planned step's position from the origin and summed displacements."""
    deltas, plans = _inputs(spark, tables_dir)
    return J.with_running_position(J.planned_steps(deltas, plans)).select("seq", "device_id", "lat", "lon")


def until_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each planned device's steps before it first reaches its destination."""
    deltas, plans = _inputs(spark, tables_dir)
    kept = J.until_arrival(J.with_running_position(J.planned_steps(deltas, plans)))
    return kept.select("seq", "device_id", "lat", "lon")


def rebuild_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times and positions rebuilt from deltas, each journey cut at arrival."""
    deltas, plans = _inputs(spark, tables_dir)
    return J.rebuild_journeys(deltas, plans)


def arrival_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether and when each planned journey reaches its destination."""
    deltas, plans = _inputs(spark, tables_dir)
    return J.arrival_times(deltas, plans)


def journey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps, time span, end position and arrival per planned journey."""
    deltas, plans = _inputs(spark, tables_dir)
    return J.journey_summary(deltas, plans)


def journey_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle length of each journey up to arrival."""
    deltas, plans = _inputs(spark, tables_dir)
    return J.journey_distance(deltas, plans)


def step_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and implied speed of each rebuilt step."""
    deltas, plans = _inputs(spark, tables_dir)
    return J.step_speeds(deltas, plans)


def clock_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps whose time gap is missing, zero or negative, or implausibly long."""
    deltas, _ = _inputs(spark, tables_dir)
    return J.clock_anomalies(deltas)


def journey_plan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices with steps but no plan, and plans without steps."""
    deltas, plans = _inputs(spark, tables_dir)
    return J.journey_plan_check(deltas, plans)


def journey_messages(deltas: DataFrame, plans: DataFrame, topic: str) -> DataFrame:
    """Vehicle-feed messages for each rebuilt step before arrival.

    Only time and place are known for a rebuilt step, so the reading columns are written
    as null.
    """
    steps = J.rebuild_journeys(deltas, plans)
    records = steps.select(
        record_id(VEHICLE.name, "device_id", "seq").alias("id"), "device_id", "timestamp", "location",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in VEHICLE.schema.fields[4:]])
    return encode_messages(records).withColumn("topic", F.lit(topic))


def publish_rebuilt_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each rebuilt step before arrival as a vehicle-feed message, then read the
    topic back."""
    deltas, plans = _inputs(spark, tables_dir)
    topic = topic_of(Tables(tables_dir).read(spark, "feed_registry"), VEHICLE)
    transport = FileTransport(fresh_folder(spark, "publish_journeys"))
    transport.publish(journey_messages(deltas, plans, topic))
    return transport.read(spark, topic).select("key", "value", "topic")


# Reference SQL (DuckDB) for the jobs above.
_POSITIONS = """
SELECT d.seq, d.device_id, d.gap_s,
       make_timestamp(epoch_us(p.start_at) + CAST(sum(d.gap_s) OVER w AS BIGINT) * 1000000) AS "timestamp",
       p.origin_lat + CAST(sum(d.dlat) OVER w AS DOUBLE) AS lat,
       p.origin_lon + CAST(sum(d.dlon) OVER w AS DOUBLE) AS lon,
       p.origin_lat, p.origin_lon, p.dest_lat, p.dest_lon
FROM journey_deltas d JOIN journey_plans p USING (device_id)
WINDOW w AS (PARTITION BY d.device_id ORDER BY d.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_ARRIVALS = f"""
SELECT *, coalesce(lat >= dest_lat AND lon >= dest_lon, false) AS arr,
       min(CASE WHEN coalesce(lat >= dest_lat AND lon >= dest_lon, false) THEN seq END)
         OVER (PARTITION BY device_id) AS first_arrival
FROM ({_POSITIONS})
"""

_KEPT = f"SELECT * FROM ({_ARRIVALS}) WHERE first_arrival IS NULL OR seq < first_arrival"


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN ({a}) > 1.0 THEN 1.0 ELSE ({a}) END)))"


def _legs(rows: str) -> str:
    return f"""
SELECT *, {_haversine('prev_lat', 'prev_lon', 'lat', 'lon')} AS km FROM (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN origin_lat ELSE lag(lat) OVER w END AS prev_lat,
            CASE WHEN row_number() OVER w = 1 THEN origin_lon ELSE lag(lon) OVER w END AS prev_lon
  FROM ({rows}) WINDOW w AS (PARTITION BY device_id ORDER BY seq)) x
"""


RUNNING_CLOCK_SQL = f'SELECT seq, device_id, "timestamp" FROM ({_POSITIONS})'
RUNNING_POSITION_SQL = f"SELECT seq, device_id, lat, lon FROM ({_POSITIONS})"
UNTIL_ARRIVAL_SQL = f"SELECT seq, device_id, lat, lon FROM ({_KEPT})"
REBUILD_JOURNEYS_SQL = f"""
SELECT seq, device_id, "timestamp", lat, lon,
       CASE WHEN lat IS NULL OR lon IS NULL THEN NULL ELSE [lat, lon] END AS location
FROM ({_KEPT})
"""

ARRIVAL_TIMES_SQL = f"""
SELECT device_id, bool_or(arr) AS arrived, min(first_arrival) AS arrival_seq,
       min(CASE WHEN seq = first_arrival THEN "timestamp" END) AS arrival_time,
       count(*) FILTER (WHERE first_arrival IS NULL OR seq < first_arrival) AS steps_before
FROM ({_ARRIVALS}) GROUP BY device_id
"""

JOURNEY_SUMMARY_SQL = f"""
SELECT device_id, count(*) AS steps, CAST(sum(gap_s) AS BIGINT) AS total_gap_s,
       arg_max_null("timestamp", seq) AS end_time, arg_max_null(lat, seq) AS final_lat,
       arg_max_null(lon, seq) AS final_lon, bool_or(arr) AS arrived
FROM ({_ARRIVALS}) GROUP BY device_id
"""

JOURNEY_DISTANCE_SQL = f"""
SELECT device_id, count(km) AS legs, coalesce(sum(km), 0.0) AS km FROM ({_legs(_KEPT)}) GROUP BY device_id
"""

STEP_SPEEDS_SQL = f"""
SELECT seq, device_id, km, CASE WHEN gap_s = 0 THEN NULL ELSE km / gap_s * 3600 END AS kmh
FROM ({_legs(_POSITIONS)})
"""

CLOCK_ANOMALIES_SQL = """
SELECT seq, device_id, gap_s,
       CASE WHEN gap_s IS NULL THEN 'missing' WHEN gap_s <= 0 THEN 'zero_or_negative' ELSE 'too_long' END AS reason
FROM journey_deltas WHERE gap_s IS NULL OR gap_s <= 0 OR gap_s > 600
"""

JOURNEY_PLAN_CHECK_SQL = """
SELECT device_id, 'no_plan' AS problem, count(*) AS steps FROM journey_deltas
WHERE device_id NOT IN (SELECT device_id FROM journey_plans) GROUP BY device_id
UNION ALL
SELECT device_id, 'no_steps' AS problem, CAST(0 AS BIGINT) AS steps FROM journey_plans
WHERE device_id NOT IN (SELECT device_id FROM journey_deltas)
"""
