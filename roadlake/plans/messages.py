"""Jobs over raw broker messages: reading, decoding and validating payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import VEHICLE
from roadlake.functions.decode import MESSAGE_COLUMNS, decode_records, text_payload, unpack_location
from roadlake.functions.time import utc_minute
from roadlake.operators import quality
from roadlake.feeds import PREFIX_SCHEMA
from roadlake.operators.records import all_records
from roadlake.plans import reference as R
from roadlake.session import configure, fresh_folder
from roadlake.sources.tables import Tables
from roadlake.streaming.ingest import await_all


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return Tables(tables_dir).messages().read(spark)


def topic_messages(spark: SparkSession, tables_dir: str, topic: str = VEHICLE.topic) -> DataFrame:
    """Stream one topic's raw messages, broker metadata included, from the earliest offset
    into a Parquet folder, and return the folder's rows."""
    configure(spark)
    root = fresh_folder(spark, "topic_messages")
    stream = Tables(tables_dir).messages().read_stream(spark, topic)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/data")
             .trigger(availableNow=True).start())
    await_all([query])
    return spark.read.parquet(f"{root}/data").select(*MESSAGE_COLUMNS)


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message value as UTF-8 text (invalid bytes replaced), key and metadata dropped."""
    return _messages(spark, tables_dir).select(text_payload(F.col("value")).alias("payload"))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the shared record prefix, keyed by topic, partition, offset."""
    return decode_records(_messages(spark, tables_dir), PREFIX_SCHEMA, ["topic", "partition", "offset"])


def location_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude read out of every message's decoded location text."""
    decoded = json_decode(spark, tables_dir)
    lat, lon = unpack_location(F.col("location"))
    return decoded.select("topic", "partition", "offset", lat.alias("lat"), lon.alias("lon"))


def malformed_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside messages whose value is not one JSON object, with the reason, in their own table."""
    bad = quality.malformed_messages(_messages(spark, tables_dir))
    path = f"{fresh_folder(spark, 'quarantine')}/malformed_messages"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def timestamp_form_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How senders write event times, per topic and form."""
    return quality.timestamp_forms(_messages(spark, tables_dir))


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload members that the topic's registered schema does not declare, per topic."""
    messages = _messages(spark, tables_dir)
    declared = quality.declared_fields(Tables(tables_dir).read(spark, "feed_registry"))
    return quality.unknown_fields(messages, declared)


def device_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids sent in several spellings differing only in case or surrounding spaces."""
    return quality.device_id_variants(all_records(_messages(spark, tables_dir)))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets read and how many in the range are absent."""
    return quality.offset_gaps(_messages(spark, tables_dir))


def message_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: message counts and payload sizes."""
    return quality.message_sizes(_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages more than two minutes behind the event time their topic had already shown."""
    decoded = all_records(_messages(spark, tables_dir), keep=["partition", "offset", "timestamp"])
    events = decoded.select("topic", "partition", "offset", F.col("msg_timestamp").alias("broker_time"),
                            F.col("timestamp").alias("event_time"))
    # The running maximum reads its input more than once; materialise the five small
    # decoded columns once instead of parsing every payload again.
    return quality.late_messages(events.checkpoint(), delay_s=120.0)


def watermark_window_drops(spark: SparkSession, tables_dir: str, delay_s: float = 120.0) -> DataFrame:
    """Records a streaming one-minute windowed count drops once the lateness allowance passed.

    Taking each topic's messages in broker order, the watermark a record meets is the
    latest event time of the topic's earlier records minus the allowance; a record older
    than that is dropped by a windowed aggregation instead of updating its window.
    This is the finest-grained bound (as if every message were its own micro-batch):
    larger micro-batches advance the watermark later and drop a subset of these.
    """
    late = late_message_report(spark, tables_dir)
    return late.select(
        "topic", "partition", "offset", "event_time", utc_minute("event_time").alias("window_start"),
        F.timestamp_micros(F.unix_micros("event_time") + F.round(F.col("lateness_s") * 1_000_000).cast("bigint")
                           - int(delay_s * 1_000_000)).alias("watermark"))


def sampled_messages(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample: each message kept independently with probability ``fraction``."""
    return _messages(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


# Reference SQL (DuckDB) for the jobs above.

_MSG_TEXT = "TRY(decode(value))"
# Message text where it is one JSON object, else NULL (so later JSON functions see only objects).
_OBJECTS = f"""(SELECT topic, CASE WHEN coalesce(json_valid(_t), false) AND json_type(_t) = 'OBJECT' THEN _t END AS _o
  FROM (SELECT topic, {_MSG_TEXT} AS _t FROM feed_messages))"""

JSON_DECODE_SQL = f"""
SELECT topic, partition, "offset", id, device_id, "timestamp", location
FROM {R.decoded(R.PREFIX_FIELDS, keep='topic, partition, "offset"')}
"""

PAYLOAD_TEXT_SQL = f"SELECT {_MSG_TEXT} AS payload FROM feed_messages"


def _element(text: str, i: int) -> str:
    return (f"CASE WHEN coalesce(json_valid({text}) AND json_type({text}) = 'ARRAY', false) "
            f"AND json_type({text}, '$[{i}]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({text}, '$[{i}]') AS DOUBLE) END")


LOCATION_UNPACK_SQL = f"""
SELECT topic, partition, "offset", {_element('location', 0)} AS lat, {_element('location', 1)} AS lon
FROM {R.decoded(R.PREFIX_FIELDS, keep='topic, partition, "offset"')}
"""

MALFORMED_MESSAGE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT topic, partition, "offset", TRY(decode(key)) AS key, {_MSG_TEXT} AS raw,
         CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
              WHEN NOT coalesce(json_valid({_MSG_TEXT}), false) THEN 'not_json'
              WHEN json_type({_MSG_TEXT}) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM feed_messages) WHERE reason IS NOT NULL
"""

_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"
_ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

TIMESTAMP_FORM_REPORT_SQL = f"""
SELECT topic, form, count(*) AS messages FROM (
  SELECT topic,
    CASE WHEN _o IS NULL THEN 'no_object'
         WHEN json_type(_o, '$.timestamp') IS NULL THEN 'absent'
         WHEN json_type(_o, '$.timestamp') = 'NULL' THEN 'null'
         WHEN json_type(_o, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'epoch_number'
         WHEN json_type(_o, '$.timestamp') = 'VARCHAR' THEN
           CASE WHEN regexp_matches(json_extract_string(_o, '$.timestamp'), '{_ISO_LOCAL}') THEN 'iso_local'
                WHEN regexp_matches(json_extract_string(_o, '$.timestamp'), '{_ISO_OFFSET}') THEN 'iso_offset'
                ELSE 'other_text' END
         ELSE 'other_text' END AS form
  FROM {_OBJECTS})
GROUP BY ALL
"""

UNKNOWN_FIELD_REPORT_SQL = f"""
WITH declared AS (
  SELECT DISTINCT topic, split_part(trim(c), ' ', 1) AS field
  FROM (SELECT topic, unnest(string_split(schema_ddl, ',')) AS c FROM feed_registry)),
names AS (SELECT topic, unnest(list_distinct(json_keys(_o))) AS field FROM {_OBJECTS} WHERE _o IS NOT NULL)
SELECT topic, field, count(*) AS messages FROM names n
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.topic = n.topic AND d.field = n.field)
GROUP BY ALL
"""

DEVICE_ID_VARIANTS_SQL = f"""
WITH s AS (
  SELECT lower(trim(device_id, ' ')) AS canonical, device_id AS variant, count(*) AS messages
  FROM {R.decoded(R.PREFIX_FIELDS)} WHERE device_id IS NOT NULL GROUP BY ALL)
SELECT * FROM s WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) > 1)
"""

OFFSET_GAP_REPORT_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS absent
FROM feed_messages GROUP BY ALL
"""

MESSAGE_SIZE_STATS_SQL = """
SELECT topic, partition, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(max(octet_length(value)), 0) AS INTEGER) AS max_bytes,
       CAST(coalesce(sum(octet_length(value)), 0) AS DOUBLE) / count(*) AS avg_bytes
FROM feed_messages GROUP BY ALL
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH d AS (
  SELECT topic, partition, "offset", broker_time AT TIME ZONE 'UTC' AS bt, "timestamp" AS et
  FROM {R.decoded(R.PREFIX_FIELDS, keep='topic, partition, "offset", "timestamp" AS broker_time')}),
w AS (
  SELECT *, max(et) OVER (PARTITION BY topic ORDER BY bt, partition, "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d)
SELECT topic, partition, "offset", et AS event_time, (epoch_us(seen) - epoch_us(et)) / 1e6 AS lateness_s
FROM w WHERE et IS NOT NULL AND (epoch_us(seen) - epoch_us(et)) / 1e6 > 120
"""

WATERMARK_WINDOW_DROPS_SQL = f"""
SELECT topic, partition, "offset", event_time, date_trunc('minute', event_time) AS window_start,
       make_timestamp(epoch_us(event_time) + CAST(round(lateness_s * 1e6) AS BIGINT) - 120000000) AS watermark
FROM ({LATE_MESSAGE_REPORT_SQL})
"""
