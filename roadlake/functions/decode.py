"""Decoding broker messages into typed records.

The decoding rule is permissive and one-to-one: every message gives exactly one row.
A payload that is NULL, empty, not JSON, cut short or not a JSON object gives a row
whose decoded fields are all NULL.  Field names match exactly (case matters); unknown
members are ignored.  Per field:

* string    - a JSON string as is; numbers, booleans, arrays and objects as their JSON
              text without white space;
* double    - any JSON number, including NaN and Infinity; strings give NULL;
* int       - a JSON integer that fits in 32 bits; anything else gives NULL;
* timestamp - ISO-8601 text with optional fraction and offset (no offset means UTC),
              or a JSON integer of epoch seconds; anything else gives NULL.

A mistyped field becomes NULL while its siblings survive.  ``from_json`` does most of this
in PERMISSIVE mode; what it takes too generously (text after the object, ``"NaN"`` in
quotes, times such as ``T08:00``) is refused here, all in JVM expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
    VariantType,
)

# Columns of a broker message as Spark's Kafka source presents them.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()), StructField("value", BinaryType()), StructField("topic", StringType()),
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("timestamp", TimestampType()), StructField("timestampType", IntegerType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# ISO-8601 text: a date, a time without an offset, a time with one.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"
ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# Numbers that may be spelled in several ways.
REWRITTEN_NUMBER = r"^-?\d+(\.\d+([eE][+-]?\d+)?|[eE][+-]?\d+)$"

# Epoch seconds of the years 1 to 9999.
EPOCH_RANGE = (-62135596800, 253402300799)

_SEAL = "end of payload"


def text_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def payload_text(messages: DataFrame, column: str = "value", name: str = "payload") -> DataFrame:
    """Keep only the message value, as text: key and broker metadata are dropped."""
    return messages.select(text_payload(F.col(column)).alias(name))


def json_object(text: Column, schema: StructType) -> Column:
    """The JSON object that ``text`` consists of, as a struct; NULL for anything else.

    ``from_json`` stops reading where the first value ends.  So the text is parsed as the
    first of two array elements; the second, which holds a hash of the text, is only found
    if nothing but one object comes before it.
    """
    seal = F.xxhash64(text)
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":'), seal.cast("string"), F.lit("}]"))
    fields = StructType([*schema.fields, StructField(_SEAL, LongType())])
    parsed = F.from_json(F.when(F.is_valid_utf8(text), sealed), ArrayType(fields), DECODE_OPTIONS)
    whole = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (p[1][_SEAL] == seal), p[0]))
    return whole[0]


def _members(text: Column, schema: StructType) -> Column:
    """The members of the JSON object that ``text`` consists of; all NULL, or NULL, for other text.

    Where the first closing brace is the end of the text, as in nearly all payloads, nothing can
    follow the object, and a plain parse will do.
    """
    plain = F.is_valid_utf8(text) & text.startswith("{") & (F.instr(text, "}") == F.length(text))
    fields = StructType([*schema.fields, StructField(_SEAL, LongType())])
    return F.when(plain, F.from_json(text, fields, DECODE_OPTIONS)).otherwise(json_object(text, schema))


def is_number(kind: Column) -> Column:
    """Whether ``schema_of_variant`` names a JSON number."""
    return kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _in_number(text: Column, name: str) -> Column:
    """Whether member ``name`` of the JSON object ``text`` is a number.  This parses the text
    again, so it is asked only of the few values that may have been text in quotes."""
    member = F.from_json(text, StructType([StructField(name, VariantType())]), DECODE_OPTIONS)[name]
    return is_number(F.schema_of_variant(member))


def _as_written(value: Column, name: str, text: Column) -> Column:
    """A number as the payload spells it: the parser gives ``1.50`` as ``1.5``.  If a nested member
    has the same name and an equal number, its spelling may be taken."""
    member = F.lit(f'"{re.escape(name)}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)')
    same = F.filter(F.regexp_extract_all(text, member, F.lit(1)), lambda n: n.try_cast("double") == value.try_cast("double"))
    return F.when(_in_number(text, name), F.coalesce(F.get(same, F.lit(0)), value)).otherwise(value)


def _field(record: Column, field: StructField, text: Column) -> Column:
    """A member of the parsed ``record``, with what the parser takes too generously refused."""
    value = record[field.name]
    if isinstance(field.dataType, StringType):
        value = F.when(value.rlike(REWRITTEN_NUMBER), _as_written(value, field.name, text)).otherwise(value)
    elif isinstance(field.dataType, TimestampType):
        seconds = value.try_cast("bigint")
        # Spark reads no time without seconds, which may be left out.
        full = F.when(F.substring(value, 17, 1) == ":", value).otherwise(F.concat(F.substring(value, 1, 16), F.lit(":00"), F.substring(value, 17, 9)))
        value = (F.when(value.rlike(ISO_LOCAL), F.try_to_timestamp(F.concat(full, F.lit("Z"))))
                 .when(value.rlike(ISO_OFFSET), F.try_to_timestamp(full))
                 .when(value.rlike(ISO_DATE), F.try_to_timestamp(F.concat(value, F.lit("T00:00:00Z"))))
                 .when(value.rlike(r"^-?\d+$") & seconds.between(*EPOCH_RANGE) & _in_number(text, field.name),
                       F.timestamp_seconds(seconds)))
    elif isinstance(field.dataType, DoubleType):
        value = F.when(F.isnan(value) | (F.abs(value) == float("inf")),
                       F.when(_in_number(text, field.name), value)).otherwise(value)
    return value.alias(field.name)


def decode_json(df: DataFrame, schema: StructType, column: str = "payload",
                name: str = "record") -> DataFrame:
    """Parse ``column`` (JSON text) against ``schema`` into a struct column ``name``."""
    raw = StructType([StructField(f.name, StringType() if isinstance(f.dataType, TimestampType) else f.dataType)
                      for f in schema.fields])
    # The parsed object is produced by a generator (one row per message).  Later filters on
    # decoded fields cannot be pushed beneath it, so each payload is parsed exactly once
    # instead of once per filter.
    parsed = df.select("*", F.inline(F.array(F.struct(_members(F.col(column), raw).alias("_parsed")))))
    fields = [_field(F.col("_parsed"), f, F.col(column)) for f in schema.fields]
    return parsed.withColumn(name, F.struct(*fields)).drop("_parsed")


def flatten(df: DataFrame, column: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Lift the fields of struct ``column`` to top-level columns in schema order.

    ``keep`` names other columns to carry along in front (broker metadata, say).
    Catalyst collapses this projection with the parse, so each message is parsed once.
    """
    return df.select(*(keep or []), f"{column}.*")


def decode_records(messages: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Decode message values into records of ``schema``; one row per message.

    ``keep`` lists message columns (``topic``, ``partition``, ``offset``, ``timestamp``
    ...) carried in front of the record columns; a kept column that a record field
    shares a name with is renamed with a ``msg_`` prefix.
    """
    keep = keep or []
    names = set(schema.fieldNames())
    carried = [F.col(c).alias(f"msg_{c}" if c in names else c) for c in keep]
    rows = messages.select(*carried, F.col("value").cast("string").alias("_text"))
    return flatten(decode_json(rows, schema, "_text", "_record"), "_record", rows.columns[:-1])


def _number_at(parsed: Column, index: int) -> Column:
    element = F.try_variant_get(parsed, f"$[{index}]", "variant")
    kind = F.schema_of_variant(element)
    # Read the number through its text so the double is the exactly rounded one.
    return F.when(is_number(kind), F.try_variant_get(element, "$", "string").cast("double"))


def unpack_location(location: Column) -> tuple[Column, Column]:
    """Latitude and longitude from position text such as ``[10.5,106.25]``.

    The text is read as a JSON array: the first element is the latitude, the second the
    longitude, each NULL when missing or not a number.  NULL text, text that is not JSON
    and JSON that is not an array give two NULLs.  Well-formed numeric arrays take the
    fast path through ``from_json``; mixed arrays are read element by element.
    """
    numbers = F.from_json(location, "array<double>", {"mode": "PERMISSIVE"})
    parsed = F.try_parse_json(location)
    out = []
    for i in (0, 1):
        out.append(F.when(numbers.isNotNull(), F.get(numbers, i)).otherwise(_number_at(parsed, i)))
    return out[0], out[1]
