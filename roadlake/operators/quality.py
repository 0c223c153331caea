"""Data-quality checks on broker messages and on observation tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from roadlake.feeds import feeds_from_registry
from roadlake.functions.decode import ISO_LOCAL, ISO_OFFSET, is_number, json_object
from roadlake.functions.time import seconds_between
from roadlake.operators.curation import canonical_device
from roadlake.operators.running import Running, running


def payload_kind(value: Column) -> Column:
    """Classify a message value: 'null', 'empty', 'not_json', 'not_object' or 'object'.

    Text that is not valid UTF-8 or not complete JSON is 'not_json'; valid JSON whose top
    level is an array, string, number or literal is 'not_object'.
    """
    text = value.cast("string")
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    return (F.when(value.isNull(), "null")
            .when(F.octet_length(value) == 0, "empty")
            .when(~F.is_valid_utf8(text), "not_json")
            .when(json_object(text, StructType()).isNotNull(), "object")
            .when(F.try_variant_get(sealed, "$[1]", "string") == "end", "not_object")
            .otherwise("not_json"))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object, with the reason."""
    kind = payload_kind(F.col("value"))
    # The classification comes out of a generator so the filter below cannot be pushed
    # beneath it and classify (parse) each payload a second time.
    classified = messages.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                                 F.inline(F.array(F.struct(F.make_valid_utf8(F.col("value").cast("string")).alias("raw"),
                                                           kind.alias("reason")))))
    return classified.filter(F.col("reason") != "object")


def top_level_names(value: Column) -> Column:
    """Distinct member names of a JSON object value (NULL for anything else)."""
    text = value.cast("string")
    return F.when(json_object(text, StructType()).isNotNull(), F.array_distinct(F.map_keys(F.from_json(text, "map<string,string>"))))


def unknown_fields(messages: DataFrame, declared: DataFrame) -> DataFrame:
    """Count payload members a topic's declared schema does not name.

    ``declared`` has one row per ``(topic, field)`` declared; names compare exactly.
    A row holding a member twice counts once.  ``declared`` is tiny configuration; the
    anti-join lets adaptive execution broadcast it.
    """
    names = messages.select("topic", F.explode(top_level_names(F.col("value"))).alias("field"))
    unknown = names.join(declared, ["topic", "field"], "left_anti")
    return unknown.groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages"))


def declared_fields(registry: DataFrame) -> DataFrame:
    """``(topic, field)`` for each column of each registered ``schema_ddl``."""
    fields = {(feed.topic, name) for feed in feeds_from_registry(registry) for name in feed.columns}
    return registry.sparkSession.createDataFrame(sorted(fields), "topic string, field string")


def timestamp_forms(messages: DataFrame, member: str = "timestamp") -> DataFrame:
    """How senders write the event time, per topic: counts per form.

    Forms, as decoding tells them apart: 'iso_local' (ISO-8601 date-time, seconds and fraction optional, no offset), 'iso_offset'
    (with an offset or Z), 'epoch_number' (a JSON number), 'other_text' (any other
    string), 'null' (JSON null), 'absent' and 'no_object' (value not a JSON object).
    Each payload is parsed once: the member is read as a VARIANT, which keeps its JSON type.
    """
    probe = json_object(F.col("value").cast("string"), StructType([StructField(member, VariantType())]))
    parsed = messages.select("topic", F.inline(F.array(F.struct(probe.alias("p")))))
    field = F.col(f"p.{member}")
    kind = F.schema_of_variant(field)
    shown = F.try_variant_get(field, "$", "string")
    form = (F.when(F.col("p").isNull(), "no_object")
            .when(field.isNull(), "absent")
            .when(kind == "VOID", "null")
            .when(is_number(kind), "epoch_number")
            .when((kind == "STRING") & shown.rlike(ISO_LOCAL), "iso_local")
            .when((kind == "STRING") & shown.rlike(ISO_OFFSET), "iso_offset")
            .otherwise("other_text"))
    return parsed.groupBy("topic", form.alias("form")).agg(F.count(F.lit(1)).alias("messages"))


def device_id_variants(records: DataFrame) -> DataFrame:
    """Device ids sent in several spellings that differ only in case or surrounding spaces."""
    canonical = canonical_device(F.col("device_id"))
    spellings = (records.filter(F.col("device_id").isNotNull())
                 .groupBy(canonical.alias("canonical"), F.col("device_id").alias("variant"))
                 .agg(F.count(F.lit(1)).alias("messages")).checkpoint())
    several = spellings.groupBy("canonical").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return spellings.join(several.select("canonical"), "canonical", "left_semi")


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range read, messages, and offsets in the range absent."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages")).withColumn(
        "absent", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))


def message_sizes(messages: DataFrame) -> DataFrame:
    """Per topic partition: message counts and payload sizes in bytes."""
    size = F.octet_length("value")
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.max(size), F.lit(0)).cast("int").alias("max_bytes"),
    ).withColumn("avg_bytes", F.col("total_bytes") / F.col("messages"))


def late_messages(events: DataFrame, delay_s: float = 120.0) -> DataFrame:
    """Rows whose event time is more than ``delay_s`` behind what their topic already showed.

    ``events`` has ``topic, partition, offset, broker_time, event_time``.  Rows are taken
    in broker order (time, partition, offset) within a topic; the maximum event time of
    all earlier rows is a running maximum computed in balanced chunks, so a topic is not
    one task however large it is.  Rows with NULL event time are never late.
    """
    seen = running(events, ["topic"], ["broker_time", "partition", "offset"],
                   [Running("_seen", "max", F.col("event_time"))], exclusive=True)
    lateness = seconds_between(F.col("_seen"), F.col("event_time"))
    return (seen.filter(F.col("event_time").isNotNull() & (lateness > delay_s))
            .select("topic", "partition", "offset", "event_time", lateness.alias("lateness_s")))


def validate_observations(observations: DataFrame) -> DataFrame:
    """One row per ``(seq, reason)`` for each range rule an observation breaks.

    Rules: 'no_position' (lat or lon NULL), 'bad_position' (lat outside -90..90 or lon
    outside -180..180), 'bad_speed' (speed or gps_speed below 0 or NaN), 'bad_humidity'
    (outside 0..100), 'bad_aqi' (outside 0..500 or NaN).  Bounds are inclusive; other NULL
    readings break no rule.
    """
    def bad_number(c: str, lo: float | None, hi: float | None) -> Column:
        col = F.col(c)
        test = F.isnan(col)
        if lo is not None:
            test = test | (col < lo)
        if hi is not None:
            test = test | (col > hi)
        return F.coalesce(test, F.lit(False))

    rules = [
        ("no_position", F.col("lat").isNull() | F.col("lon").isNull()),
        ("bad_position", F.coalesce((F.col("lat") < -90) | (F.col("lat") > 90) | F.isnan("lat")
                                    | (F.col("lon") < -180) | (F.col("lon") > 180) | F.isnan("lon"), F.lit(False))),
        ("bad_speed", bad_number("speed", 0, None) | bad_number("gps_speed", 0, None)),
        ("bad_humidity", F.coalesce((F.col("humidity") < 0) | (F.col("humidity") > 100), F.lit(False))),
        ("bad_aqi", bad_number("air_quality_index", 0, 500)),
    ]
    reasons = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in rules]), lambda r: r.isNotNull())
    return observations.select("seq", "device_id", F.explode(reasons).alias("reason"))


def duplicate_ticks(observations: DataFrame) -> DataFrame:
    """Observation rows stored twice: the same device and time under different seq."""
    others = [c for c in observations.columns if c not in ("seq", "device_id", "timestamp")]
    # A digest of the readings is shuffled in place of the readings themselves.
    groups = observations.withColumn("_digest", F.sha2(F.to_json(F.struct(*others)), 256)).groupBy("device_id", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"),
        F.sort_array(F.collect_list("seq")).alias("_seqs"),
        (F.min("_digest") == F.max("_digest")).alias("identical"))
    return groups.filter(F.col("rows") > 1).select(
        "device_id", "timestamp", "rows", "first_seq",
        F.slice("_seqs", 2, F.size("_seqs")).alias("other_seqs"), "identical")

