"""Reconciling what senders published with what the broker holds.

Spark's Kafka sink has no per-record delivery callback, so delivery is checked after
the fact by joining the senders' publish log with the messages read back from the
broker.  Both sides are reduced to distinct keys before the join (map-side partial
aggregation), so retries, repeated log lines and redelivered copies never multiply
rows, and the join compares one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def received_keys(messages: DataFrame) -> DataFrame:
    """Distinct ``(topic, key, partition)`` of broker messages with a key, key as UTF-8 text."""
    return (messages.filter(F.col("key").isNotNull())
            .select("topic", F.col("key").cast("string").alias("key"), "partition").distinct())


def sent_keys(log: DataFrame) -> DataFrame:
    """Distinct ``(topic, key)`` pairs the senders logged."""
    return log.select("topic", "key").distinct()


def delivery_audit(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Count sent pairs delivered per topic and partition, and sent pairs never received.

    A pair redelivered within a partition counts once there; received messages that no
    sender logged are not counted.
    """
    matched = sent_keys(log).join(received_keys(messages), ["topic", "key"], "left")
    status = F.when(F.col("partition").isNull(), "missing").otherwise("delivered")
    return (matched.groupBy("topic", "partition", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("n")))


def missing_messages(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Each logged pair with no broker message of the same topic and key, to resend."""
    per_pair = log.groupBy("topic", "key").agg(F.min("sent_at").alias("first_sent_at"),
                                                F.max("attempt").alias("attempts"))
    got = messages.filter(F.col("key").isNotNull()).select("topic", F.col("key").cast("string").alias("key"))
    return per_pair.join(got, ["topic", "key"], "left_anti")


def unlogged_messages(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Broker messages without a key, or whose topic and key no sender logged."""
    keyed = messages.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"))
    null_key = keyed.filter(F.col("key").isNull()).select(
        "topic", "partition", "offset", F.lit("null_key").alias("reason"))
    not_sent = (keyed.filter(F.col("key").isNotNull())
                .join(sent_keys(log), ["topic", "key"], "left_anti")
                .select("topic", "partition", "offset", F.lit("not_sent").alias("reason")))
    return null_key.unionByName(not_sent)


def redelivery_report(messages: DataFrame) -> DataFrame:
    """``(topic, key)`` pairs the broker holds more than once: copies, distinct values, time span."""
    keyed = messages.filter(F.col("key").isNotNull()).select(
        "topic", F.col("key").cast("string").alias("key"), "value", "timestamp")
    per_pair = keyed.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("copies"),
        # Distinct payload bytes, compared exactly; a NULL value counts as one more value.
        (F.countDistinct(F.sha2("value", 256)) + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return per_pair.filter(F.col("copies") > 1).select(
        "topic", "key", "copies", F.col("distinct_values").cast("bigint").alias("distinct_values"),
        "first_seen", "last_seen")
