"""Feed ingestion: broker topic -> typed, watermarked stream -> checkpointed Parquet.

Each feed runs as its own streaming query: read the topic from the earliest offset,
take the value as UTF-8 text, decode it against the feed's fixed schema, declare the
event-time watermark, and append to the feed's Parquet folder with the feed's own
checkpoint.  The watermark is declared so downstream stateful operators can use it;
ingestion itself has no stateful operator, so it drops nothing: late rows, redelivered
copies, rows without a time and all-NULL rows from bad payloads are all landed.

The plan is one narrow stage per micro-batch (scan, parse, project, write) with no
shuffle and no Python worker, so throughput scales with the number of topic partitions.

Layout under a root folder: ``<root>/data/<sink>`` holds the table and its commit log
(``_spark_metadata``), ``<root>/checkpoints/<sink>`` the query's offsets and commits.
The two form a pair: a new checkpoint over a sink that already has a commit log would
make the sink skip batch ids it thinks it has seen and silently lose rows, so
:func:`write_feed` refuses to start in that state.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.feeds import Feed
from roadlake.functions.decode import decode_records
from roadlake.sources.transport import Transport


@dataclass(frozen=True)
class FeedPaths:
    """Where one feed lands (``data``) and keeps its progress (``checkpoint``)."""

    data: str
    checkpoint: str


def feed_paths(root: str, feed: Feed) -> FeedPaths:
    """``<root>/data/<sink>`` and ``<root>/checkpoints/<sink>`` for ``feed``."""
    root = root.rstrip("/")
    return FeedPaths(f"{root}/data/{feed.sink}", f"{root}/checkpoints/{feed.sink}")


def with_event_time(df: DataFrame, column: str = "timestamp", delay: str = "2 minutes") -> DataFrame:
    """Declare ``column`` as event time, tracking its maximum minus ``delay`` as watermark."""
    return df.withWatermark(column, delay)


def decode_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode a feed's messages into its record columns, one row per message.

    The value is read as UTF-8 without repair: bytes that are not UTF-8 fail as JSON.
    """
    return decode_records(messages, feed.schema)


def read_feed(spark: SparkSession, transport: Transport, feed: Feed,
              options: dict | None = None) -> DataFrame:
    """A feed's typed, watermarked stream, aliased by the feed name (``vehicle.speed``)."""
    messages = transport.read_stream(spark, feed.topic, options)
    typed = decode_feed(messages, feed)
    return with_event_time(typed, feed.time_column, feed.watermark_delay).alias(feed.name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def check_pair(spark: SparkSession, paths: FeedPaths) -> None:
    """Refuse a sink that has a commit log but whose checkpoint is missing."""
    if _exists(spark, f"{paths.data}/_spark_metadata") and not _exists(spark, f"{paths.checkpoint}/offsets"):
        raise RuntimeError(
            f"{paths.data} already has a commit log but checkpoint {paths.checkpoint} is missing; "
            "starting with a new checkpoint would skip batches and lose rows")


def write_feed(df: DataFrame, paths: FeedPaths, trigger: dict | None = None,
               partition_by: list[str] | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet at ``paths.data`` with checkpoint ``paths.checkpoint``.

    Output mode is append, the only one a file sink accepts.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (``{"availableNow": True}``, ``{"processingTime":
    "10 seconds"}``); without one, micro-batches run back to back.
    """
    check_pair(df.sparkSession, paths)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.data))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def ingest(spark: SparkSession, transport: Transport, root: str, feed: Feed,
           trigger: dict | None = None, source_options: dict | None = None) -> StreamingQuery:
    """Start landing one feed under ``root``; returns the running query."""
    stream = read_feed(spark, transport, feed, source_options)
    return write_feed(stream, feed_paths(root, feed), trigger)


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has ended.  If one fails, stop the others and raise.

    ``awaitAnyTermination`` returns at the first finish, also a normal one, so each
    query is watched on its own until all have ended.
    """
    pending = list(queries)
    while pending:
        for q in list(pending):
            if not q.isActive:
                pending.remove(q)
                err = q.exception()
                if err is not None:
                    for other in queries:
                        if other.isActive:
                            other.stop()
                    raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
        if pending:
            try:
                pending[0].awaitTermination(poll_seconds)
            except Exception:
                # A failed query raises here; the next pass stops the others and re-raises.
                continue


def run_feeds(spark: SparkSession, transport: Transport, root: str, feeds: list[Feed],
              trigger: dict | None = None, source_options: dict | None = None) -> dict[str, FeedPaths]:
    """Land every feed at once, one query per feed in one session, until all have ended.

    A failure of any feed stops the rest and raises.  Returns each feed's paths.
    """
    queries = []
    try:
        for feed in feeds:
            stream = read_feed(spark, transport, feed, source_options)
            queries.append(write_feed(stream, feed_paths(root, feed), trigger, query_name=f"ingest_{feed.name}"))
    except Exception:
        for q in queries:
            q.stop()
        raise
    await_all(queries)
    return {f.name: feed_paths(root, f) for f in feeds}


def read_landed(spark: SparkSession, paths: FeedPaths, feed: Feed) -> DataFrame:
    """Read a landed table by its folder, so only files its commit log records count."""
    return spark.read.schema(feed.schema).parquet(paths.data)


def wait_for_progress(query: StreamingQuery, batches: int = 1) -> None:
    """Block until ``query`` has completed at least ``batches`` micro-batches or has ended,
    however long a batch takes."""
    while True:
        progress = query.recentProgress
        if len([p for p in progress if p.get("numInputRows", 0) >= 0]) >= batches or not query.isActive:
            return
        time.sleep(0.2)


def landed_counts(landed: DataFrame) -> DataFrame:
    """Rows landed and rows whose every column is NULL."""
    all_null = F.lit(True)
    for c in landed.columns:
        all_null = all_null & F.col(c).isNull()
    return landed.agg(F.count(F.lit(1)).alias("landed_rows"),
                      F.count(F.when(all_null, 1)).alias("empty_rows"))
