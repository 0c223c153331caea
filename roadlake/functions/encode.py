"""Encoding records as keyed broker messages, and stable record ids."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

# JSON options of the message encoding: times with six fraction digits and no offset
# (read as UTC), and NULL members written out as null rather than omitted.
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def record_id(tag: str, *parts: Column | str) -> Column:
    """A UUID-shaped id from the MD5 of ``'<tag>:<part>:<part>...'``.

    Ids depend only on the tag and the parts, never on the run or row order, so a retry
    or rerun gives the same ids.  A NULL part is left out together with its colon.
    The hex digest is written as 8-4-4-4-12 groups joined by hyphens.
    """
    text = F.concat_ws(":", F.lit(tag), *[F.col(p) if isinstance(p, str) else p for p in parts])
    h = F.md5(text)
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4),
                       h.substr(21, 12))


def pack_location(lat: Column | str, lon: Column | str) -> Column:
    """The position pair ``[lat, lon]``, latitude first; NULL when either is NULL."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.array(lat.cast("double"), lon.cast("double")))


def _number_text(column: Column, kind: DataType) -> Column:
    """JSON text of a double or an array of doubles.  NaN and infinities are bare number
    tokens, where ``to_json`` would write text in quotes."""
    if isinstance(kind, ArrayType):
        column = F.concat(F.lit("["), F.array_join(column.cast("array<string>"), ",", "null"), F.lit("]"))
    return F.coalesce(column.cast("string"), F.lit("null"))


def json_value(columns: list[Column], schema: StructType, raw_json: list[str] | None = None) -> Column:
    """One JSON object text with a member per column, by the message encoding rules;
    ``schema`` has their names and types, and those in ``raw_json`` may hold JSON text."""
    text, others = [], []
    for column, field in zip(columns, schema.fields):
        if field.name in (raw_json or []):
            text.append(F.concat(F.lit(json.dumps(field.name, ensure_ascii=False) + ":"), _json_or_text(column)))
        elif field.dataType in (DoubleType(), ArrayType(DoubleType()), ArrayType(DoubleType(), False)):
            text.append(F.concat(F.lit(json.dumps(field.name, ensure_ascii=False) + ":"), _number_text(column, field.dataType)))
        else:
            others.append(column.alias(field.name))
    if others:
        members = F.to_json(F.struct(*others), ENCODE_OPTIONS)
        text.append(F.substring(members, 2, 2**31 - 1))
    return F.concat(F.lit("{"), F.concat_ws(",", *text), F.lit("" if others else "}"))


def _json_or_text(text: Column) -> Column:
    """The JSON value from which decoding gives ``text`` back: the text itself where it is a JSON
    array or object as decoding writes it, else a string."""
    again = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "x string")["x"]
    quoted = F.to_json(F.struct(text.alias("x")), ENCODE_OPTIONS)
    return F.when(text.rlike(r"^[\[{]") & (again == text), text).otherwise(F.substring(quoted, F.lit(6), F.length(quoted) - 6))


def encode_messages(records: DataFrame, key: str = "id", raw_json: list[str] | None = None) -> DataFrame:
    """Encode a table as messages: ``key`` = the record id as UTF-8, ``value`` = UTF-8 JSON.

    Every record column becomes one member, NULLs written as null, times as
    ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, arrays as JSON arrays.  Columns named in
    ``raw_json`` may hold JSON text (a landed ``location``, say): an array or object is
    written as that JSON value, other text as a string.
    """
    value = json_value([F.col(name) for name in records.columns], records.schema, raw_json)
    return records.select(F.col(key).cast("binary").alias("key"), value.cast("binary").alias("value"))
