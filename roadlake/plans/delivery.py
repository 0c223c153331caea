"""Jobs reconciling the senders' publish log with the broker's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import audit
from roadlake.session import configure
from roadlake.sources.tables import Tables


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    tables = Tables(tables_dir)
    return tables.read(spark, "publish_log"), tables.messages().read(spark)


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent pairs delivered per topic and partition, and sent pairs missing."""
    log, messages = _inputs(spark, tables_dir)
    return audit.delivery_audit(log, messages)


def missing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged messages that never reached the broker, to resend."""
    log, messages = _inputs(spark, tables_dir)
    return audit.missing_messages(log, messages)


def unlogged_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker messages no sender logged, or without a key."""
    log, messages = _inputs(spark, tables_dir)
    return audit.unlogged_messages(messages, log)


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the broker holds more than once."""
    _, messages = _inputs(spark, tables_dir)
    return audit.redelivery_report(messages)


# Reference SQL (DuckDB) for the jobs above.
DELIVERY_AUDIT_SQL = """
WITH sent AS (SELECT DISTINCT topic, key FROM publish_log),
received AS (SELECT DISTINCT topic, decode(key) AS key, partition FROM feed_messages WHERE key IS NOT NULL)
SELECT s.topic, r.partition, CASE WHEN r.partition IS NULL THEN 'missing' ELSE 'delivered' END AS status,
       count(*) AS n
FROM sent s LEFT JOIN received r ON s.topic = r.topic AND s.key = r.key
GROUP BY ALL
"""

MISSING_MESSAGES_SQL = """
SELECT l.topic, l.key, min(l.sent_at AT TIME ZONE 'UTC') AS first_sent_at, max(l.attempt) AS attempts
FROM publish_log l
WHERE NOT EXISTS (SELECT 1 FROM feed_messages m
                  WHERE m.key IS NOT NULL AND m.topic = l.topic AND decode(m.key) = l.key)
GROUP BY l.topic, l.key
"""

UNLOGGED_MESSAGES_SQL = """
SELECT topic, partition, "offset", 'null_key' AS reason FROM feed_messages WHERE key IS NULL
UNION ALL
SELECT m.topic, m.partition, m."offset", 'not_sent' AS reason FROM feed_messages m
WHERE m.key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM publish_log l WHERE l.topic = m.topic AND l.key = decode(m.key))
"""

REDELIVERY_REPORT_SQL = """
SELECT topic, decode(key) AS key, count(*) AS copies,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min("timestamp" AT TIME ZONE 'UTC') AS first_seen, max("timestamp" AT TIME ZONE 'UTC') AS last_seen
FROM feed_messages WHERE key IS NOT NULL
GROUP BY topic, decode(key) HAVING count(*) > 1
"""
