"""Column-level building blocks, all built from Spark's own expressions (no Python UDFs)."""

from roadlake.functions.decode import (
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    decode_json,
    decode_records,
    flatten,
    payload_text,
    text_payload,
    unpack_location,
)
from roadlake.functions.encode import encode_messages, json_value, pack_location, record_id
from roadlake.functions.geo import haversine_km
from roadlake.functions.time import seconds_between, utc_date, utc_hour, utc_minute

__all__ = [
    "MESSAGE_COLUMNS", "MESSAGE_SCHEMA", "decode_json", "decode_records", "flatten",
    "payload_text", "text_payload", "unpack_location", "encode_messages", "json_value",
    "pack_location", "record_id", "haversine_km", "seconds_between", "utc_date", "utc_hour",
    "utc_minute",
]
