"""Decoding, encoding, ids and positions on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from roadlake.feeds import VEHICLE, schema
from roadlake.functions.decode import decode_json, decode_records, unpack_location
from roadlake.functions.encode import encode_messages, pack_location, record_id
from roadlake.operators.quality import declared_fields, payload_kind, unknown_fields
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampType

CASE_SCHEMA = schema([("id", StringType()), ("timestamp", TimestampType()), ("location", StringType()),
                      ("speed", DoubleType()), ("year", IntegerType())])

# Payloads made up for the test, covering each decoding rule.
PAYLOADS = [
    ('{"id":"a","timestamp":"2025-05-01T08:00:45.123456","location":[10.5, 106.25],"speed":22.5,"year":2025}',
     ("a", dt.datetime(2025, 5, 1, 8, 0, 45, 123456), "[10.5,106.25]", 22.5, 2025)),
    ('{"id":"b","timestamp":"2025-05-01T08:00:45"}', ("b", dt.datetime(2025, 5, 1, 8, 0, 45), None, None, None)),
    ('{"id":"c","extra":1,"speed":20}', ("c", None, None, 20.0, None)),
    ('{"id":"d","speed":"fast","year":2025}', ("d", None, None, None, 2025)),
    ('{"id":"e","speed":1.5,"year":2025.5}', ("e", None, None, 1.5, None)),
    ('{"id":"f","timestamp":"yesterday","speed":1.5}', ("f", None, None, 1.5, None)),
    ('{"id":"g","timestamp":"2025-05-01T08:00:45+07:00"}', ("g", dt.datetime(2025, 5, 1, 1, 0, 45), None, None, None)),
    ('{"id":"h","timestamp":1746086445}', ("h", dt.datetime(2025, 5, 1, 8, 0, 45), None, None, None)),
    ('{"ID":"i","speed":1.5}', (None, None, None, 1.5, None)),
    ('{"id":"l","speed":"22.5"}', ("l", None, None, None, None)),
    ('{"id":7,"year":3000000000}', ("7", None, None, None, None)),
    ('{"id":"n","location":{"lat": 10.5}}', ("n", None, '{"lat":10.5}', None, None)),
    ('{"id":"j","speed":', (None, None, None, None, None)),
    ("not json", (None, None, None, None, None)),
    ("{}", (None, None, None, None, None)),
    ('[{"id":"k"}]', (None, None, None, None, None)),
    ("", (None, None, None, None, None)),
    ('{"id":"a"} junk', (None, None, None, None, None)),
    ('{"id":"a"}{"id":"b"}', (None, None, None, None, None)),
    ('{"id":"a"},{"id":"b"}', (None, None, None, None, None)),
    ("{'id':'a'}", (None, None, None, None, None)),
    (' {"id":"o","speed":"NaN"}\n', ("o", None, None, None, None)),
    ('{"id":"p","speed":"-Infinity","timestamp":"2025"}', ("p", None, None, None, None)),
    ('{"id":"q","speed":-Infinity,"timestamp":"T08:00"}', ("q", None, None, -math.inf, None)),
    ('{"id":"r","timestamp":"1746086445"}', ("r", None, None, None, None)),
    ('{"id":"s","timestamp":99999999999999999}', ("s", None, None, None, None)),
    ('{"id":"t","timestamp":"2025-05-01"}', ("t", dt.datetime(2025, 5, 1), None, None, None)),
    ('{"id":"u","timestamp":"2025-05-01T08:00"}', ("u", dt.datetime(2025, 5, 1, 8), None, None, None)),
    ('{"id":"v","timestamp":"2025-05-01T08:00+07:00"}', ("v", dt.datetime(2025, 5, 1, 1), None, None, None)),
    ('{"id":"w","timestamp":"2025-05-01T08:00:30-01"}', ("w", dt.datetime(2025, 5, 1, 9, 0, 30), None, None, None)),
    ('{"id":"x","timestamp":"2025-05-01T08:00Z"}', ("x", dt.datetime(2025, 5, 1, 8), None, None, None)),
    ('{"id":1.50,"location":"2.50"}', ("1.50", None, "2.50", None, None)),
    ('{"location":{"id":2.5},"id" : 15.0e-1}', ("15.0e-1", None, '{"id":2.5}', None, None)),
    ('{"id":"a","speed":2,junk}', (None, None, None, None, None)),
    ('{"id":"a","speed":2 3}', (None, None, None, None, None)),
    ('{"id":"}","speed":2} x}', (None, None, None, None, None)),
    ('{"id":"}","speed":2}', ("}", None, None, 2.0, None)),
    (None, (None, None, None, None, None)),
]


def test_decoding_rule(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "n int, payload string")
    rows = decode_json(df, CASE_SCHEMA).select("n", "record.*").orderBy("n").collect()
    assert len(rows) == len(PAYLOADS)
    for row, (_, want) in zip(rows, PAYLOADS):
        assert tuple(row)[1:] == want, (row, want)


def test_nan_speed_is_kept(spark):
    df = spark.createDataFrame([('{"id":"m","speed":NaN}',)], "payload string")
    row = decode_json(df, CASE_SCHEMA).select("record.*").first()
    assert row.id == "m" and math.isnan(row.speed)


def test_unpack_location(spark):
    texts = ["[10.5,106.25]", "[1.0]", "x", None, '{"lat":10.5}', '["a",2.5]', "[]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, location string")
    lat, lon = unpack_location(F.col("location"))
    got = [(r.lat, r.lon) for r in df.select("n", lat.alias("lat"), lon.alias("lon")).orderBy("n").collect()]
    assert got == [(10.5, 106.25), (1.0, None), (None, None), (None, None), (None, None), (None, 2.5), (None, None)]


def test_record_id_is_stable_and_skips_nulls(spark):
    df = spark.createDataFrame([("dv-1", 5), (None, 6)], "device_id string, seq bigint")
    rows = df.select(record_id("vehicle", "device_id", "seq").alias("id")).collect()
    import hashlib

    def uuid_of(text):
        h = hashlib.md5(text.encode()).hexdigest()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"

    assert rows[0].id == uuid_of("vehicle:dv-1:5")
    assert rows[1].id == uuid_of("vehicle:6")


def test_pack_location(spark):
    df = spark.createDataFrame([(1.5, 2.0), (None, 2.0)], "lat double, lon double")
    rows = df.select(pack_location("lat", "lon").alias("l"), F.to_json(pack_location("lat", "lon")).alias("t")).collect()
    assert rows[0].l == [1.5, 2.0] and rows[0].t == "[1.5,2.0]"
    assert rows[1].l is None and rows[1].t is None


def test_encode_then_decode_round_trip(spark):
    # Readings made up for the test, with NULLs, NaN, Unicode and a whole-second time.
    data = [
        ("r1", "dv-1", dt.datetime(2026, 3, 2, 1, 2, 3, 450000), [48.5, 9.25], 12.5, "N", "Mk", "M1", 2020, "Diesel"),
        ("r2", "dv-2 ", dt.datetime(2026, 3, 2, 1, 2, 4), None, float("nan"), None, "Ünï", None, None, "LPG"),
        ("r3", None, None, [0.1, -179.999999], None, "quote\"d", None, "tab\tx", -1, None),
    ]
    records = spark.createDataFrame(data, "id string, device_id string, timestamp timestamp, location array<double>, "
                                          "speed double, direction string, make string, model string, year int, "
                                          "fuel_type string")
    messages = encode_messages(records)
    first = json.loads(messages.orderBy("key").first().value.decode())
    assert first["timestamp"] == "2026-03-02T01:02:03.450000" and first["location"] == [48.5, 9.25]
    assert set(first) == set(VEHICLE.columns)
    decoded = decode_json(messages.select(F.col("value").cast("string").alias("payload")), VEHICLE.schema)
    back = {r.id: r for r in decoded.select("record.*").collect()}
    assert back["r1"].location == "[48.5,9.25]" and back["r1"].timestamp == dt.datetime(2026, 3, 2, 1, 2, 3, 450000)
    assert math.isnan(back["r2"].speed) and back["r2"].make == "Ünï" and back["r2"].location is None
    assert back["r3"].direction == 'quote"d' and back["r3"].year == -1 and back["r3"].device_id is None


def test_nan_is_a_number_and_locations_keep_their_text(spark):
    # Positions made up for the test.
    places = ["[10.5,106.25]", '{"lat":10.5}', "depot 5", "[1,2] x", "5", "null", '"quoted"', "", None]
    records = spark.createDataFrame([(str(i), p, math.nan) for i, p in enumerate(places)], "id string, location string, speed double")
    messages = encode_messages(records, raw_json=["location"])
    values = [json.loads(r.value.decode(), parse_constant=lambda c: c) for r in messages.orderBy("key").collect()]
    assert values[0] == {"id": "0", "location": [10.5, 106.25], "speed": "NaN"} and b'"speed":NaN' in messages.first().value
    back = decode_records(messages, records.schema).orderBy("id").collect()
    assert [r.location for r in back] == places and all(math.isnan(r.speed) for r in back)


def test_payload_kinds(spark):
    cases = [(None, "null"), (b"", "empty"), (b"not json", "not_json"), (b'{"a":1', "not_json"),
             (b"[1,2]", "not_object"), (b'"text"', "not_object"), (b"17", "not_object"), (b"{}", "object"),
             (b'{"a":NaN}', "object"), (b"\xff\xfe{}", "not_json"), (b'{"a":1} junk', "not_json"),
             (b'{"a":1}{"a":2}', "not_json"), (b"{'a':1}", "not_json"), (b"null", "not_object")]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "n int, value binary")
    got = [r.k for r in df.select("n", payload_kind(F.col("value")).alias("k")).orderBy("n").collect()]
    assert got == [k for _, k in cases]


def test_utc_helpers_ignore_the_session_time_zone(spark):
    from roadlake.functions.time import minutes_between, utc_date, utc_hour, utc_minute
    from roadlake.operators.stats import utc_hour_of_day

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP '2026-03-02 02:30:15.5 UTC' AS t, TIMESTAMP '2026-03-02 01:00:00 UTC' AS s")
        row = df.select(utc_date("t").alias("d"), F.unix_micros(utc_hour("t")).alias("h"),
                        F.unix_micros(utc_minute("t")).alias("m"), utc_hour_of_day("t").alias("hod"),
                        minutes_between("t", "s").alias("mins")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    start = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.d == dt.date(2026, 3, 2) and row.hod == 2
    assert row.h == start + 2 * 3_600_000_000 and row.m == start + (2 * 60 + 30) * 60_000_000
    assert abs(row.mins - 90.2583333) < 1e-6


def test_landed_positions_come_back_as_they_are(spark):
    texts = ["[1.5,20.0]", "[ 1, 2 ]", '{"lon":1,"lat":2}', "[1.50,2e0]", "[1", 'say "hi" \\', "[1],\"y\":2", "", None, "7"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, location string")
    sent = encode_messages(rows, raw_json=["location"])
    assert '"location":[1.5,20.0]' in bytes(sent.where("key = X'30'").first().value).decode()
    fields = schema([("id", StringType()), ("location", StringType())])
    assert {r.id: r.location for r in decode_records(sent, fields).collect()} == {str(i): t for i, t in enumerate(texts)}


def test_unknown_fields_of_single_objects_only(spark):
    values = [b'{"id":1,"zzz":1}', b'{"zzz":1} junk', b'{"zzz":"\xff"}', b'[{"zzz":1}]', None]
    messages = spark.createDataFrame([("t", v) for v in values], "topic string, value binary")
    registry = spark.createDataFrame([("f", "t", "id STRING, size DECIMAL(9,6), `of a` STRUCT<x: INT, y: INT>", "id", "1 minute", "t")],
                                     "feed string, topic string, schema_ddl string, time_column string, watermark_delay string, sink_name string")
    declared = declared_fields(registry)
    assert {r.field for r in declared.collect()} == {"id", "size", "of a"}
    assert [tuple(r) for r in unknown_fields(messages, declared).collect()] == [("t", "zzz", 1)]
