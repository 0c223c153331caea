"""Turning raw messages of all feeds into clean tables, with an account of every message."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from roadlake.feeds import Feed
from roadlake.functions.decode import decode_json

#: What a record needs to be usable, and the reason given where it is missing.
REQUIRED = {"id": StringType(), "device_id": StringType(), "timestamp": TimestampType()}
_ORDER = ["broker_time", "partition", "offset"]


def canonical_device(device_id: Column) -> Column:
    """A device id without surrounding spaces, in lower case."""
    return F.lower(F.trim(device_id))


def shared_schema(feeds: list[Feed]) -> StructType:
    """One schema with the fields of all feeds, so that one parse serves each message.

    Raises where two feeds declare a field with different types.
    """
    types = dict(REQUIRED)
    for feed in feeds:
        for field in feed.schema.fields:
            if types.setdefault(field.name, field.dataType) != field.dataType:
                raise ValueError(f"feeds declare {field.name} as both {types[field.name].simpleString()} and {field.dataType.simpleString()}")
    return StructType([StructField(name, kind) for name, kind in types.items()])


@dataclass(frozen=True)
class Curated:
    """Clean tables under ``root``: ``tables/<sink>`` for each feed, and ``set_aside``."""

    root: str
    feeds: list[Feed]

    def table(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """The records of a feed with all its registered columns."""
        return spark.read.schema(feed.schema).parquet(f"{self.root}/tables/{feed.sink}")

    def set_aside(self, spark: SparkSession) -> DataFrame:
        """Messages without a usable record: feed, topic, partition, offset, key, value and reason."""
        return spark.read.parquet(f"{self.root}/set_aside")

    def account(self, spark: SparkSession) -> DataFrame:
        """Per feed (null for topics of none): messages read, and how many ended as records,
        as dropped repeats and set aside.  The last three add up to the first."""
        read = spark.read.parquet(f"{self.root}/decoded").groupBy("feed").agg(F.count("*").alias("messages"), F.count("reason").alias("set_aside"))
        written = [self.table(spark, f).agg(F.lit(f.name).alias("name"), F.count("*").alias("records")) for f in self.feeds]
        records = written[0]
        for more in written[1:]:
            records = records.union(more)
        kept = F.coalesce("records", F.lit(0))
        return read.join(records, read["feed"] == records["name"], "left").select(
            "feed", "messages", kept.alias("records"), (F.col("messages") - F.col("set_aside") - kept).alias("repeats"), "set_aside")


def curate(messages: DataFrame, feeds: list[Feed], root: str) -> Curated:
    """Write one clean table per feed, and the messages that have no usable record to their own.

    A record needs an id, a device_id and a timestamp.  Of a feed's messages with the same id, the one
    read first counts: earliest broker time, then lowest partition, then lowest offset.  Clean tables
    hold device ids in one spelling.  ``messages`` are parsed once; only the ids of repeated
    records are compared again, never whole payloads.  Topics have one feed each.
    """
    spark, schema = messages.sparkSession, shared_schema(feeds)
    topics = F.create_map(*(F.lit(x) for feed in feeds for x in (feed.topic, feed.name)))
    rows = messages.select(topics[F.col("topic")].alias("feed"), "topic", "partition", "offset", F.col("timestamp").alias("broker_time"), "key", "value",
                           F.col("value").cast("string").alias("_text"))
    decoded = decode_json(rows, schema, "_text", "record")
    reason = F.when(F.col("feed").isNull(), "unregistered_topic")
    for name in REQUIRED:
        reason = reason.when(F.col(f"record.{name}").isNull(), f"no_{name}")
    # The reason comes out of a generator, as decoded fields do: it is worked out once.
    decoded = decoded.select("*", F.inline(F.array(F.struct(reason.alias("reason"))))).drop("_text")
    aside = F.col("reason").isNotNull()
    decoded.withColumns({"key": F.when(aside, F.col("key")), "value": F.when(aside, F.col("value")), "record": F.when(~aside, F.col("record"))}) \
           .write.partitionBy("feed").parquet(f"{root}/decoded")
    decoded = spark.read.schema(decoded.schema).parquet(f"{root}/decoded")
    decoded.where("reason IS NOT NULL").select("feed", "topic", "partition", "offset", "key", "value", "reason").write.parquet(f"{root}/set_aside")
    usable = decoded.where("reason IS NULL")
    place = F.struct(*_ORDER)
    repeats = usable.groupBy("feed", F.col("record.id").alias("id")).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    for feed in feeds:
        own = usable.where(F.col("feed") == feed.name).select(place.alias("place"), "record.*")
        several = repeats.where(F.col("feed") == feed.name).select("id", "first")
        # A message exported twice has the same place, so one row is taken of each such record.
        again = own.join(several, "id").where("place = first").dropDuplicates(["id"]).drop("first")
        own.join(several, "id", "left_anti").unionByName(again).withColumn("device_id", canonical_device(F.col("device_id"))).select(*feed.columns).write.parquet(f"{root}/tables/{feed.sink}")
    return Curated(root, feeds)
