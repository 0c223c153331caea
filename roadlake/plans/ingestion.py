"""Landing the feeds: per-feed streams, all feeds at once, restarts and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from roadlake.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER, Feed, feeds_from_registry
from roadlake.plans import reference as R
from roadlake.session import configure, fresh_folder
from roadlake.sources.tables import Tables
from roadlake.functions.time import utc_date
from roadlake.streaming.ingest import (
    await_all, decode_feed, feed_paths, ingest, landed_counts, read_feed, read_landed, run_feeds,
    wait_for_progress, write_feed,
)

AVAILABLE_NOW = {"availableNow": True}
# Files per micro-batch when landing a backlog: bounded batches keep a failure from
# repeating the whole history and keep each commit small.
BATCH_FILES = 1000


def land_feed(spark: SparkSession, tables_dir: str, feed: Feed, root: str | None = None) -> DataFrame:
    """Stream one feed's topic into its landed table under ``root`` and return the table
    read back.  Without ``root`` a fresh folder is used; with the ``root`` of an earlier
    run the stream resumes from its checkpoint and lands only what arrived since."""
    configure(spark)
    root = root or fresh_folder(spark, f"ingest_{feed.name}")
    transport = Tables(tables_dir).messages()
    query = ingest(spark, transport, root, feed, trigger=AVAILABLE_NOW, source_options=transport.batch_limit(BATCH_FILES))
    await_all([query])
    return read_landed(spark, feed_paths(root, feed), feed)


def ingest_vehicle_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land vehicle_data as a typed, checkpointed 10-column Parquet table."""
    return land_feed(spark, tables_dir, VEHICLE, root)


def ingest_gps_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land gps_data as a 7-column table; vehicle_type stays NULL where not sent."""
    return land_feed(spark, tables_dir, GPS, root)


def ingest_traffic_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land traffic_data: camera ids and full snapshot text, never decoded or cut."""
    return land_feed(spark, tables_dir, TRAFFIC, root)


def ingest_weather_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land weather_data as a 10-column table."""
    return land_feed(spark, tables_dir, WEATHER, root)


def ingest_emergency_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land emergency_data: incident reports, the text 'None' kept as a value."""
    return land_feed(spark, tables_dir, EMERGENCY, root)


def ingest_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every registered feed at once and report rows landed per feed."""
    configure(spark)
    tables = Tables(tables_dir)
    feeds = feeds_from_registry(tables.read(spark, "feed_registry"))
    root = fresh_folder(spark, "ingest_all")
    transport = tables.messages()
    paths = run_feeds(spark, transport, root, feeds, trigger=AVAILABLE_NOW,
                      source_options=transport.batch_limit(BATCH_FILES))
    parts = []
    for feed in feeds:
        counts = landed_counts(read_landed(spark, paths[feed.name], feed))
        parts.append(counts.select(F.lit(feed.name).alias("feed"), F.lit(feed.topic).alias("topic"),
                                   "landed_rows", "empty_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the vehicle feed through a stop and restarts on the same folder and checkpoint.

    The first run is stopped as soon as it has made progress (possibly inside a batch);
    each restart resumes from the last committed batch.  The table read back by its
    folder then holds every message exactly once.
    """
    configure(spark)
    root = fresh_folder(spark, "ingest_restart")
    transport = Tables(tables_dir).messages()
    limit = transport.batch_limit(BATCH_FILES)
    first = ingest(spark, transport, root, VEHICLE, trigger={"processingTime": "1 second"}, source_options=limit)
    wait_for_progress(first)
    first.stop()
    for _ in range(2):
        await_all([ingest(spark, transport, root, VEHICLE, trigger=AVAILABLE_NOW, source_options=limit)])
    return read_landed(spark, feed_paths(root, VEHICLE), VEHICLE)


def land_feed_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the vehicle feed partitioned by UTC event date, so readers prune by day.

    Rows without an event time get a NULL date and land in the default partition.
    """
    configure(spark)
    root = fresh_folder(spark, "land_by_day")
    stream = read_feed(spark, Tables(tables_dir).messages(), VEHICLE)
    dated = stream.withColumn("event_date", utc_date("timestamp"))
    paths = feed_paths(root, VEHICLE)
    await_all([write_feed(dated, paths, AVAILABLE_NOW, partition_by=["event_date"])])
    schema = StructType([*VEHICLE.schema.fields, StructField("event_date", DateType())])
    return spark.read.schema(schema).parquet(paths.data)


def backfill(spark: SparkSession, messages: DataFrame, feed, path: str) -> DataFrame:
    """Land archived messages of ``feed`` in one batch run at ``path``.

    The table is written in overwrite mode, so running the backfill again, or rerunning
    it after a failure, leaves the same table rather than twice the rows.
    """
    decode_feed(messages.filter(F.col("topic") == feed.topic), feed).write.mode("overwrite").parquet(path)
    return spark.read.schema(feed.schema).parquet(path)


def ingest_batch_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the weather topic in one batch run into the landed-table layout."""
    configure(spark)
    root = fresh_folder(spark, "backfill")
    return backfill(spark, Tables(tables_dir).messages().read(spark, WEATHER.topic), WEATHER,
                    feed_paths(root, WEATHER).data)


def feed_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the vehicle feed selecting its columns qualified by the stream's name
    (``vehicle.speed``), as a query joining several feeds would, and read it back."""
    configure(spark)
    root = fresh_folder(spark, "feed_alias")
    stream = read_feed(spark, Tables(tables_dir).messages(), VEHICLE)
    qualified = stream.select(*[F.col(f"{VEHICLE.name}.{c}") for c in VEHICLE.columns])
    paths = feed_paths(root, VEHICLE)
    await_all([write_feed(qualified, paths, AVAILABLE_NOW)])
    return read_landed(spark, paths, VEHICLE)


def event_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered feed: land it, then report the latest event time, the watermark it
    implies (latest event time minus the feed's lateness allowance), the rows landed and
    how many of them lie behind that watermark.  Ingestion keeps every row; the watermark
    only bounds the state of stateful queries downstream."""
    configure(spark)
    tables = Tables(tables_dir)
    feeds = feeds_from_registry(tables.read(spark, "feed_registry"))
    root = fresh_folder(spark, "event_watermark")
    paths = run_feeds(spark, tables.messages(), root, feeds, trigger=AVAILABLE_NOW)
    parts = []
    for feed in feeds:
        landed = read_landed(spark, paths[feed.name], feed)
        # The watermark is one scalar per feed: compute it first, then count against it.
        latest_us = landed.agg(F.max(F.unix_micros(F.col(feed.time_column)))).first()[0]
        latest = F.timestamp_micros(F.lit(latest_us).cast("bigint"))
        mark = latest - F.expr(f"INTERVAL {feed.watermark_delay}")
        behind = F.count(F.when(F.col(feed.time_column) < mark, 1))
        parts.append(landed.agg(F.count(F.lit(1)).alias("landed_rows"), behind.alias("rows_behind")).select(
            F.lit(feed.name).alias("feed"), F.lit(feed.topic).alias("topic"),
            F.lit(feed.watermark_delay).alias("watermark_delay"),
            latest.alias("max_event_time"), mark.alias("watermark"),
            "landed_rows", "rows_behind"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the jobs above.


def _landed_sql(topic: str) -> str:
    cols = ", ".join(f'"{n}"' for n, _ in R.FEED_FIELDS[topic])
    return f"SELECT {cols} FROM {R.feed(topic)}"


INGEST_VEHICLE_FEED_SQL = _landed_sql("vehicle_data")
INGEST_GPS_FEED_SQL = _landed_sql("gps_data")
INGEST_TRAFFIC_FEED_SQL = _landed_sql("traffic_data")
INGEST_WEATHER_FEED_SQL = _landed_sql("weather_data")
INGEST_EMERGENCY_FEED_SQL = _landed_sql("emergency_data")
INGEST_RESTART_RESUME_SQL = INGEST_VEHICLE_FEED_SQL
INGEST_BATCH_BACKFILL_SQL = INGEST_WEATHER_FEED_SQL
LAND_FEED_BY_DAY_SQL = f'SELECT *, CAST("timestamp" AS DATE) AS event_date FROM ({INGEST_VEHICLE_FEED_SQL})'


def _counts_sql(feed: str, topic: str) -> str:
    empty = " AND ".join(f'"{n}" IS NULL' for n, _ in R.FEED_FIELDS[topic])
    return (f"SELECT '{feed}' AS feed, '{topic}' AS topic, count(*) AS landed_rows, "
            f"count(*) FILTER (WHERE {empty}) AS empty_rows FROM {R.feed(topic)}")


def _watermark_sql(feed: str, topic: str) -> str:
    rows = R.feed(topic)
    return (f"SELECT '{feed}' AS feed, '{topic}' AS topic, '2 minutes' AS watermark_delay, "
            f"max(\"timestamp\") AS max_event_time, max(\"timestamp\") - INTERVAL 2 MINUTE AS watermark, "
            f"count(*) AS landed_rows, "
            f"count(*) FILTER (WHERE \"timestamp\" < (SELECT max(\"timestamp\") - INTERVAL 2 MINUTE FROM {rows})) "
            f"AS rows_behind FROM {rows}")


EVENT_WATERMARK_SQL = "\nUNION ALL\n".join(
    _watermark_sql(f, t) for f, t in [("emergency", "emergency_data"), ("gps", "gps_data"), ("traffic", "traffic_data"),
                                      ("vehicle", "vehicle_data"), ("weather", "weather_data")])

INGEST_ALL_FEEDS_SQL = "\nUNION ALL\n".join(
    _counts_sql(f, t) for f, t in [("emergency", "emergency_data"), ("gps", "gps_data"), ("traffic", "traffic_data"),
                                   ("vehicle", "vehicle_data"), ("weather", "weather_data")])
