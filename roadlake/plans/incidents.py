"""Jobs about reported incidents and what was close to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlake.feeds import EMERGENCY, PREFIX_SCHEMA, VEHICLE, schema
from roadlake.functions.decode import decode_records, unpack_location
from roadlake.operators import events
from roadlake.plans import reference as R
from roadlake.plans.messages import _element
from roadlake.session import configure
from roadlake.sources.tables import Tables

_SCHEMA = schema([(f.name, f.dataType) for f in PREFIX_SCHEMA.fields] + [(name, StringType()) for name in ("incident_id", "type", "status")])


def _placed_records(spark: SparkSession, tables_dir: str, *topics: str) -> DataFrame:
    """Records of some topics with their position, decoded once."""
    configure(spark)
    messages = Tables(tables_dir).messages().read(spark).where(F.col("topic").isin(*topics))
    lat, lon = unpack_location(F.col("location"))
    return decode_records(messages, _SCHEMA, ["topic"]).select("topic", "device_id", "timestamp", lat.alias("lat"), lon.alias("lon"), "incident_id", "type", "status").checkpoint()


def link_incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of one type reported within 15 minutes and 1 km of each other, grouped into events."""
    return events.link_incidents(_placed_records(spark, tables_dir, EMERGENCY.topic), km=1.0, seconds=900.0)


def vehicles_near_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that were within 5 km and 10 minutes of an active incident report, as helpers or witnesses."""
    records = _placed_records(spark, tables_dir, VEHICLE.topic, EMERGENCY.topic)
    active = records.where((F.col("topic") == EMERGENCY.topic) & (F.col("status") == "Active"))
    return events.vehicles_near(records.where(F.col("topic") == VEHICLE.topic), active, km=5.0, seconds=600.0)


# Reference SQL (DuckDB) for the jobs above.

def _placed(topic: str) -> str:
    return f"""(SELECT *, {_element('location', 0)} AS lat, {_element('location', 1)} AS lon FROM {R.feed(topic)})"""


_DISTANCE = """2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""
_ON_EARTH = '"timestamp" IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180'

LINK_INCIDENT_REPORTS_SQL = f"""
WITH RECURSIVE reports AS (SELECT DISTINCT incident_id, type, "timestamp" AS t, lat, lon FROM {_placed('emergency_data')} WHERE incident_id IS NOT NULL AND {_ON_EARTH}),
links AS (SELECT DISTINCT a.incident_id AS x, b.incident_id AS y FROM reports a JOIN reports b
  ON a.type = b.type AND b.t BETWEEN a.t - INTERVAL 15 MINUTE AND a.t + INTERVAL 15 MINUTE WHERE {_DISTANCE} <= 1),
reached AS (SELECT DISTINCT incident_id AS x, incident_id AS y FROM {R.feed('emergency_data')} WHERE incident_id IS NOT NULL
  UNION SELECT r.x, l.y FROM reached r JOIN links l ON r.y = l.x)
SELECT x AS incident_id, min(y) AS event_id, count(*) AS incidents FROM reached GROUP BY x
"""

VEHICLES_NEAR_INCIDENTS_SQL = f"""
WITH a AS (SELECT DISTINCT incident_id, "timestamp" AS t, lat, lon FROM {_placed('emergency_data')} WHERE incident_id IS NOT NULL AND status = 'Active' AND {_ON_EARTH}),
b AS (SELECT DISTINCT device_id, "timestamp" AS t, lat, lon FROM {_placed('vehicle_data')} WHERE device_id IS NOT NULL AND {_ON_EARTH}),
pairs AS (SELECT incident_id, device_id, b.t AS seen, {_DISTANCE} AS km FROM a JOIN b ON b.t BETWEEN a.t - INTERVAL 10 MINUTE AND a.t + INTERVAL 10 MINUTE)
SELECT incident_id, device_id, CAST(round(min(km) * 1000) AS BIGINT) AS closest_m, min(seen) AS first_near, max(seen) AS last_near
FROM pairs WHERE km <= 5 GROUP BY ALL
"""
