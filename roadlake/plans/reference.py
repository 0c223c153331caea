"""DuckDB reference SQL fragments used to cross-check the Spark jobs.

Each job module keeps the reference SQL of its queries as top-level constants built
from these fragments; the tests run them in DuckDB over the same tables and compare.
The fragments restate the decoding rule independently of Spark's JSON reader.
"""

from __future__ import annotations

# Payload text of a message; NULL when the value is NULL or not UTF-8.
PAYLOAD = "TRY(decode(value))"


def _path(name: str) -> str:
    return f"'$.\"{name}\"'"


def field(name: str, kind: str, text: str = "_j") -> str:
    """SQL decoding member ``name`` of JSON object text ``text`` by the decoding rule."""
    p = _path(name)
    t = f"json_type({text}, {p})"
    if kind == "string":
        return (f"CASE {t} WHEN 'VARCHAR' THEN json_extract_string({text}, {p}) WHEN 'NULL' THEN NULL "
                f"ELSE CAST(json_extract({text}, {p}) AS VARCHAR) END")
    if kind == "double":
        return f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract({text}, {p}) AS DOUBLE) END"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({text}, {p}) AS INTEGER) END"
    if kind == "timestamp":
        s = f"json_extract_string({text}, {p})"
        with_offset = f"regexp_matches({s}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$')"
        return (f"CASE WHEN {t} = 'VARCHAR' THEN CASE WHEN {with_offset} "
                f"THEN TRY_CAST({s} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST({s} AS TIMESTAMP) END "
                f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract({text}, {p}) AS BIGINT) * 1000000) "
                f"END")
    raise ValueError(kind)


PREFIX_FIELDS = [("id", "string"), ("device_id", "string"), ("timestamp", "timestamp"), ("location", "string")]
FEED_FIELDS = {
    "vehicle_data": PREFIX_FIELDS + [("speed", "double"), ("direction", "string"), ("make", "string"),
                                     ("model", "string"), ("year", "int"), ("fuel_type", "string")],
    "gps_data": PREFIX_FIELDS + [("speed", "double"), ("direction", "string"), ("vehicle_type", "string")],
    "traffic_data": PREFIX_FIELDS + [("camera_id", "string"), ("snapshot", "string")],
    "weather_data": PREFIX_FIELDS + [("temperature", "double"), ("weather_condition", "string"),
                                     ("precipitation", "double"), ("wind_speed", "double"), ("humidity", "int"),
                                     ("air_quality_index", "double")],
    "emergency_data": PREFIX_FIELDS + [("incident_id", "string"), ("status", "string"), ("type", "string"),
                                       ("description", "string")],
}


def decoded(fields: list[tuple[str, str]], where: str = "TRUE", keep: str = "", distinct: str = "") -> str:
    """A subquery of decoded records.

    ``keep`` lists message columns carried in front (``topic, partition, ...``);
    ``distinct`` lists columns to de-duplicate the messages on first (``value``).
    """
    source = f"(SELECT DISTINCT {distinct} FROM feed_messages WHERE {where})" if distinct else \
        f"(SELECT * FROM feed_messages WHERE {where})"
    carried = f"{keep}, " if keep else ""
    cols = ", ".join(f"{field(n, k)} AS \"{n}\"" for n, k in fields)
    obj = f"CASE WHEN json_valid({PAYLOAD}) AND json_type({PAYLOAD}) = 'OBJECT' THEN {PAYLOAD} END"
    return f"(SELECT {carried}{cols} FROM (SELECT *, {obj} AS _j FROM {source}) _m)"


def feed(topic: str, distinct_values: bool = False, keep: str = "") -> str:
    """Decoded records of one topic; with ``distinct_values`` messages identical in value count once."""
    if distinct_values:
        return decoded(FEED_FIELDS[topic], f"topic = '{topic}'", distinct="value")
    return decoded(FEED_FIELDS[topic], f"topic = '{topic}'", keep=keep)


def utc(column: str) -> str:
    """A stored instant as a UTC timestamp without zone."""
    return f"({column} AT TIME ZONE 'UTC')"
