"""Streaming jobs that keep state: windowed counts, latest-state upserts, a
stream-stream join, alerts and first-copy de-duplication.

All of them read a topic as a stream, decode it with the feed's schema, and keep their
state in Spark's checkpointed state store, so a restarted query resumes where it
stopped.  Tables that are updated in place are merged per micro-batch into a
:class:`roadlake.streaming.tables.KeyedTable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadlake.feeds import Feed
from roadlake.functions.decode import decode_records
from roadlake.streaming.tables import KeyedTable, file_system


def decoded_stream(messages: DataFrame, feed: Feed, keep: list[str] | None = None) -> DataFrame:
    """A topic's stream decoded into records, with message columns ``keep`` in front."""
    return decode_records(messages, feed.schema, keep)


def merge_into(table: KeyedTable, columns: list[str]):
    """A ``foreachBatch`` function merging each micro-batch's rows into ``table``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*columns), batch_id)
    return merge


INCIDENT_STATE = "incident_id string, device_id string, type string, status string, first_seen timestamp, last_update timestamp, reports bigint"


def merge_latest_reports(reports_path: str, incidents_path: str, order: list[str]):
    """A ``foreachBatch`` function that merges reports into a table of distinct reports, and
    their incidents into a table with the latest report of each.

    The first keeps the copy greatest by ``order`` of each (incident_id, digest).  Both are split by
    the incident, so a batch reads and writes only the parts of the incidents in it.
    """
    split = "pmod(hash(incident_id), 32)"
    reports = KeyedTable(reports_path, ("incident_id", "digest"), split)
    incidents = KeyedTable(incidents_path, ("incident_id",), split)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, list(reports.keys)
        others = [c for c in batch.columns if c not in key and c not in order]
        copy = F.max(F.struct(*order, *others)).alias("copy")
        batch = batch.persist()
        known = reports.read(spark, batch_id, reports.parts_of(batch))
        touched = batch if known is None else batch.unionByName(known.join(batch.select(*key), key, "left_semi"))
        reports.merge(touched.groupBy(*key).agg(copy).select(*key, "copy.*"), batch_id)
        now = reports.read(spark, batch_id + 1, reports.parts_of(batch))
        if now is not None:
            own = now.join(batch.select("incident_id"), "incident_id", "left_semi").groupBy("incident_id")
            latest = own.agg(copy, F.min("timestamp").alias("first_seen"), F.count("*").alias("reports"))
            incidents.merge(latest.select("incident_id", "copy.device_id", "copy.type", "copy.status", "first_seen", F.col("copy.timestamp").alias("last_update"), "reports"), batch_id)
        batch.unpersist()
    return merge


def windowed_counts(records: DataFrame, length: str = "1 minute") -> DataFrame:
    """Records per topic and event-time window; rows without an event time are ignored.

    No watermark is set, so late rows still update their window.  Windows are aligned
    to whole UTC minutes, start inclusive, end exclusive.
    """
    rows = records.filter(F.col("timestamp").isNotNull())
    counts = rows.groupBy("topic", F.window("timestamp", length).alias("w")).agg(F.count(F.lit(1)).alias("records"))
    return counts.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "records")


def latest_per_key(records: DataFrame, key: str, order: list[str], payload: list[str],
                   first: str | None = None, count_as: str = "records") -> DataFrame:
    """Per ``key``: the row greatest by ``order`` (its ``payload`` columns), the earliest
    ``first`` value, and a row count.  A streaming aggregate; the state is one row per key.

    A late row never replaces a newer one, because the newest is a maximum.
    """
    latest = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(c) for c in payload])).alias("_latest")
    aggs = [latest, F.count(F.lit(1)).alias(count_as)]
    if first:
        aggs.append(F.min(first).alias("_first"))
    grouped = records.groupBy(key).agg(*aggs)
    cols = [key, *[F.col(f"_latest.{c}").alias(c) for c in payload]]
    if first:
        cols.append(F.col("_first").alias(f"first_{first}" if first != "timestamp" else "first_seen"))
    return grouped.select(*cols, count_as)


def append_first_copies(path: str, key: str, order: list[str]):
    """A ``foreachBatch`` function appending the first-read row of each ``key`` to ``path``.

    Within a micro-batch the row first in ``order`` wins; keys that earlier batches landed
    are left out.  Each batch writes its own folder, ``<path>/batch=<id>``, from its rows and
    the batches before it, so a replay after a failure writes the same rows in the same place.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        columns = [c for c in batch.columns if c != key and c not in order]
        first = batch.groupBy(key).agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_row")).select(key, "_row.*")
        landed = read_batches(batch.sparkSession, path, first.schema)
        new = first.join(landed.filter(F.col("batch") < batch_id).select(key), key, "left_anti")
        new.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return append


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows landed by all micro-batches with their ``batch``; an empty table before the first one."""
    columns = StructType([*schema.fields, StructField("batch", LongType())])
    fs, folder = file_system(spark, path)
    return spark.read.schema(columns).parquet(path) if fs.exists(folder) else spark.createDataFrame([], columns)
