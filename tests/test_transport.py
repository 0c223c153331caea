"""Transports: Kafka option mapping, batch limits and the columns of file-based messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlake.functions.decode import MESSAGE_COLUMNS
from roadlake.sources.transport import FileTransport, KafkaTransport, read_topics


def test_kafka_options_are_prefixed_once():
    t = KafkaTransport("broker:9092", {"security.protocol": "SSL", "kafka.client.id": "x"})
    assert t._opts() == {"kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL",
                         "kafka.client.id": "x"}


def test_batch_limits_follow_the_source():
    assert KafkaTransport("b:1").batch_limit(500) == {"maxOffsetsPerTrigger": "500"}
    assert FileTransport("/x").batch_limit(20) == {"maxFilesPerTrigger": "20"}


def test_kafka_source_needs_its_connector(spark):
    # Without the connector package on the classpath Spark reports the missing source.
    with pytest.raises(Exception, match="kafka"):
        KafkaTransport("localhost:1").read(spark, "vehicle_data").schema


def test_file_transport_round_trip_keeps_message_columns(spark, scratch):
    rows = [(b"k1", b'{"id":"k1"}', "vehicle_data"), (b"k2", None, "gps_data"), (None, b"", "vehicle_data")]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string")
    transport = FileTransport(f"{scratch}/topics")
    transport.publish(messages)
    back = read_topics(spark, transport, ["vehicle_data", "gps_data"])
    assert back.columns == MESSAGE_COLUMNS
    got = sorted(((r.topic, r.key, r.value) for r in back.collect()), key=repr)
    assert got == sorted(((t, k, v) for k, v, t in rows), key=repr)
    assert back.filter(F.col("partition").isNotNull() | F.col("offset").isNotNull()).count() == 0
