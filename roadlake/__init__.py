"""roadlake: vehicle and roadside telemetry ingestion and analytics on Apache Spark.

Devices publish five JSON feeds (vehicle, GPS, traffic camera, weather, emergency)
through a message broker.  roadlake decodes those messages into typed, event-time
tables, lands them as checkpointed Parquet with Structured Streaming, encodes tables
back into keyed messages, reconciles what was sent with what arrived, and rebuilds
journeys from delta-encoded steps.  Everything is expressed with DataFrame and
Structured Streaming operations so Spark plans, partitions and recovers the work.
"""

from roadlake.feeds import EMERGENCY, FEEDS, GPS, TRAFFIC, VEHICLE, WEATHER, Feed

__all__ = ["Feed", "FEEDS", "VEHICLE", "GPS", "TRAFFIC", "WEATHER", "EMERGENCY"]
