"""Message transports.

A transport selects a built-in Spark format and its options; every transport yields
the same seven columns Spark's Kafka source gives (``key, value, topic, partition,
offset, timestamp, timestampType``), in batch or as a stream, and accepts
``key, value, topic`` rows to publish.

* :class:`KafkaTransport` - a Kafka cluster (needs the spark-sql-kafka package).
* :class:`FileTransport`  - one Parquet folder per topic, ``<root>/topic=<topic>``;
  streams written there keep one commit log per topic.  ``partition`` and ``offset``
  are NULL.  A root is written either by batch jobs or by streams, not both.
* :class:`MessageTable`   - a Parquet table of messages already read from a broker,
  with a ``topic`` column; reading one topic filters on it (pushed into the scan).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadlake.functions.decode import MESSAGE_SCHEMA


def _conform(df: DataFrame) -> DataFrame:
    """Messages in the standard column order and types; missing metadata becomes NULL."""
    cols = []
    for f in MESSAGE_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Transport:
    """Interface shared by all transports."""

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        raise NotImplementedError

    def read_stream(self, spark: SparkSession, topic: str | None = None,
                    options: dict | None = None) -> DataFrame:
        raise NotImplementedError

    def publish(self, messages: DataFrame) -> None:
        """Write ``key, value, topic`` rows, each to its topic.  A failed write raises."""
        raise NotImplementedError

    def batch_limit(self, size: int) -> dict:
        """Source options bounding one micro-batch to about ``size`` units (files or offsets),
        so a long backlog is landed in many bounded batches rather than one."""
        return {"maxFilesPerTrigger": str(size)}

    def publish_stream(self, messages: DataFrame, checkpoint: str, topics: list[str],
                       trigger: dict | None = None) -> list:
        """Start streaming ``messages`` to their topics; returns the running queries."""
        raise NotImplementedError


@dataclass(frozen=True)
class KafkaTransport(Transport):
    """A Kafka cluster.  ``options`` are passed through as ``kafka.*`` settings."""

    bootstrap_servers: str
    options: dict = field(default_factory=dict)

    def _opts(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        opts.update({k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in self.options.items()})
        return opts

    def read(self, spark, topic=None):
        reader = spark.read.format("kafka").options(**self._opts())
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        return reader.option("startingOffsets", "earliest").load()

    def read_stream(self, spark, topic=None, options=None):
        reader = spark.readStream.format("kafka").options(**self._opts())
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        # Start at the earliest offset; a checkpoint, once present, overrides this.
        reader = reader.option("startingOffsets", "earliest").options(**(options or {}))
        return reader.load()

    def publish(self, messages):
        messages.select("key", "value", "topic").write.format("kafka").options(**self._opts()).save()

    def batch_limit(self, size: int) -> dict:
        return {"maxOffsetsPerTrigger": str(size)}

    def publish_stream(self, messages, checkpoint, topics, trigger=None):
        writer = (messages.select("key", "value", "topic").writeStream.format("kafka")
                  .options(**self._opts()).option("checkpointLocation", checkpoint))
        writer = writer.trigger(**trigger) if trigger else writer
        return [writer.start()]


@dataclass(frozen=True)
class FileTransport(Transport):
    """One Parquet folder of messages per topic under ``root``."""

    root: str

    def topic_path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/topic={topic}"

    def read(self, spark, topic=None):
        if topic is None:
            raise ValueError("a file transport is read one topic at a time")
        df = spark.read.schema(MESSAGE_SCHEMA).parquet(self.topic_path(topic))
        return _conform(df.withColumn("topic", F.lit(topic)))

    def read_stream(self, spark, topic=None, options=None):
        if topic is None:
            raise ValueError("a file transport is read one topic at a time")
        stream = (spark.readStream.schema(MESSAGE_SCHEMA).options(**(options or {}))
                  .parquet(self.topic_path(topic)))
        return _conform(stream.withColumn("topic", F.lit(topic)))

    def publish(self, messages):
        # One job writes every topic; the topic becomes the folder name.
        rows = _conform(messages)
        (rows.write.mode("append").partitionBy("topic")
         .parquet(self.root))

    def publish_stream(self, messages, checkpoint, topics, trigger=None):
        # One query per topic, so that each topic folder has its own commit log.
        queries = []
        for topic in topics:
            rows = _conform(messages.filter(F.col("topic") == topic))
            writer: DataStreamWriter = (
                rows.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{topic}")
                .option("path", self.topic_path(topic)))
            writer = writer.trigger(**trigger) if trigger else writer
            queries.append(writer.start())
        return queries


def stream_path(table: str) -> str:
    """A pattern that matches only ``table``, for use as a stream's path.

    A file stream lists what its path matches: the one file of a small table, or all part
    files where the table is a folder.  It refuses the plain path of a single file.
    """
    return f"{table[:-1]}[{table[-1]}]"


@dataclass(frozen=True)
class MessageTable(Transport):
    """A Parquet table of broker messages in ``folder`` (optionally the table ``file_glob`` in it)."""

    folder: str
    file_glob: str | None = None

    def _path(self) -> str:
        return f"{self.folder}/{self.file_glob}" if self.file_glob else self.folder

    def read(self, spark, topic=None):
        df = _conform(spark.read.schema(MESSAGE_SCHEMA).parquet(self._path()))
        return df.filter(F.col("topic") == topic) if topic else df

    def read_stream(self, spark, topic=None, options=None):
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**(options or {}))
        df = _conform(reader.parquet(stream_path(self._path()) if self.file_glob else self.folder))
        return df.filter(F.col("topic") == topic) if topic else df

    def publish(self, messages):
        _conform(messages).write.mode("append").parquet(self.folder)

    def publish_stream(self, messages, checkpoint, topics, trigger=None):
        writer = (_conform(messages).writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint).option("path", self.folder))
        writer = writer.trigger(**trigger) if trigger else writer
        return [writer.start()]


__all__ = ["Transport", "KafkaTransport", "FileTransport", "MessageTable", "read_topics"]


def read_topics(spark: SparkSession, transport: Transport, topics: list[str]) -> DataFrame:
    """The messages of several topics, read one topic at a time and combined."""
    parts = [transport.read(spark, t) for t in topics]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
