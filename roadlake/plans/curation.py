"""The whole cleaning job: from raw messages to clean tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import feeds_from_registry
from roadlake.functions.decode import unpack_location
from roadlake.operators.curation import curate
from roadlake.plans import reference as R
from roadlake.plans.messages import _element
from roadlake.session import configure, fresh_folder
from roadlake.sources.tables import Tables


def curate_all_feeds(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clean tables of all registered feeds with one row per record, and unusable messages set
    aside with a reason, written under ``root``; returns every record with its position."""
    configure(spark)
    tables = Tables(tables_dir)
    feeds = feeds_from_registry(tables.read(spark, "feed_registry"))
    curated = curate(tables.messages().read(spark), feeds, root or fresh_folder(spark, "curate_all_feeds"))
    lat, lon = unpack_location(F.col("location"))
    return reduce(DataFrame.union, (curated.table(spark, feed).select(F.lit(feed.name).alias("feed"), "id", "device_id", "timestamp", lat.alias("lat"), lon.alias("lon"))
                                    for feed in feeds))


# Reference SQL (DuckDB) for the job above.
CURATE_ALL_FEEDS_SQL = f"""
SELECT feed, id, lower(trim(device_id, ' ')) AS device_id, "timestamp", {_element('location', 0)} AS lat, {_element('location', 1)} AS lon
FROM (SELECT r.feed, m.*, row_number() OVER (PARTITION BY r.feed, id ORDER BY broker, partition, "offset") AS i
  FROM {R.decoded(R.PREFIX_FIELDS, keep='topic, partition, "offset", "timestamp" AS broker')} m JOIN feed_registry r ON r.topic = m.topic
  WHERE id IS NOT NULL AND device_id IS NOT NULL AND m."timestamp" IS NOT NULL)
WHERE i = 1
"""
