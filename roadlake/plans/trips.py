"""Jobs about vehicles over time: tracks, hours in use and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import VEHICLE
from roadlake.functions.decode import unpack_location
from roadlake.operators import trips
from roadlake.operators.records import feed_records
from roadlake.plans import reference as R
from roadlake.plans.analytics import DEVICE_SESSIONS_SQL
from roadlake.plans.messages import _element
from roadlake.session import configure
from roadlake.sources.tables import Tables


def _vehicle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle records with their position, messages identical in value once."""
    configure(spark)
    records = feed_records(Tables(tables_dir).messages().read(spark), VEHICLE, True)
    lat, lon = unpack_location(F.col("location"))
    return records.select("device_id", "timestamp", lat.alias("lat"), lon.alias("lon"))


def minute_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One position per device and minute, for maps and models that need regular tracks."""
    return trips.minute_tracks(_vehicle_records(spark, tables_dir))


def fleet_utilisation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that each device was active and idle, per UTC day."""
    return trips.utilisation_daily(_vehicle_records(spark, tables_dir))


def trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of trips between cells of 0.1 degrees."""
    return trips.trip_flows(_vehicle_records(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above.
_PLACED = f"(SELECT *, {_element('location', 0)} AS lat, {_element('location', 1)} AS lon FROM {R.feed('vehicle_data', distinct_values=True)})"

MINUTE_TRACKS_SQL = f"""
WITH p AS (SELECT device_id, epoch_us("timestamp") AS t, avg(lat) AS lat, avg(lon) AS lon FROM {_PLACED}
  WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL),
s AS (SELECT *, lead(t) OVER w AS t2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2 FROM p WINDOW w AS (PARTITION BY device_id ORDER BY t)),
m AS (SELECT *, unnest(range(t // 60000000, t2 // 60000000 + 1)) * 60000000 AS m FROM s WHERE t2 - t <= 600000000)
SELECT device_id, make_timestamp(m) AS minute, lat + (lat2 - lat) * (m - t) / (t2 - t) AS lat, lon + (lon2 - lon) * (m - t) / (t2 - t) AS lon
FROM m WHERE m > t AND m < t2
UNION ALL SELECT device_id, make_timestamp(t), lat, lon FROM p WHERE t % 60000000 = 0
"""

FLEET_UTILISATION_DAILY_SQL = f"""
WITH s AS ({DEVICE_SESSIONS_SQL}),
d AS (SELECT device_id, unnest(generate_series(date_trunc('day', min(session_start)), date_trunc('day', max(session_end) - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
  FROM s GROUP BY device_id),
u AS (SELECT d.device_id, d.day, sum(greatest(0, epoch_us(least(session_end, d.day + INTERVAL 1 DAY)) - epoch_us(greatest(session_start, d.day)))) / 6e7 AS active
  FROM d JOIN s ON s.device_id = d.device_id GROUP BY ALL)
SELECT device_id, CAST(day AS DATE) AS day, active AS active_minutes, 1440 - active AS idle_minutes FROM u
"""

TRIP_FLOWS_SQL = f"""
WITH r AS (SELECT device_id, "timestamp" AS t, lat, lon FROM {_PLACED} WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT * FROM ({DEVICE_SESSIONS_SQL})),
x AS (SELECT r.device_id, session_start, (epoch_us(session_end) - 600000000 - epoch_us(session_start)) / 6e7 AS minutes, t, lat, lon,
    row_number() OVER (PARTITION BY r.device_id, session_start ORDER BY t, lat, lon) AS i,
    row_number() OVER (PARTITION BY r.device_id, session_start ORDER BY t DESC, lat DESC, lon DESC) AS j
  FROM r JOIN s ON r.device_id = s.device_id AND t >= session_start AND t < session_end WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT CAST(floor(a.lat * 10) AS BIGINT) AS from_y, CAST(floor(a.lon * 10) AS BIGINT) AS from_x, CAST(floor(b.lat * 10) AS BIGINT) AS to_y,
       CAST(floor(b.lon * 10) AS BIGINT) AS to_x, count(*) AS trips, count(DISTINCT a.device_id) AS devices, avg(a.minutes) AS avg_minutes
FROM x a JOIN x b ON a.device_id = b.device_id AND a.session_start = b.session_start WHERE a.i = 1 AND b.j = 1 GROUP BY ALL
"""
