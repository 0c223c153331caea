"""Property tests: decoding never drops or adds rows, and encoding round-trips."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlake.feeds import VEHICLE
from roadlake.functions.decode import decode_records
from roadlake.functions.encode import encode_messages

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

payloads = st.one_of(
    st.none(), st.binary(max_size=60),
    st.text(max_size=40).map(lambda t: t.encode("utf-8")),
    st.dictionaries(st.sampled_from(["id", "device_id", "timestamp", "speed", "year", "location", "x"]),
                    st.one_of(st.none(), st.integers(-2**40, 2**40), st.floats(allow_nan=False), st.text(max_size=8),
                              st.lists(st.floats(allow_nan=False, allow_infinity=False), max_size=3)),
                    max_size=5).map(lambda d: json.dumps(d).encode()),
)


@SETTINGS
@given(st.lists(payloads, min_size=1, max_size=25))
def test_any_bytes_give_exactly_one_row_each(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, value binary")
    out = decode_records(df, VEHICLE.schema, ["n"])
    assert sorted(r.n for r in out.select("n").collect()) == list(range(len(values)))


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
records = st.lists(st.tuples(
    st.one_of(st.none(), st.text(max_size=6)),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1))),
    st.one_of(st.none(), st.tuples(finite, finite)),
    st.one_of(st.none(), st.floats(allow_infinity=False)),
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
), min_size=1, max_size=20)


@SETTINGS
@given(records)
def test_encoded_records_decode_back(spark, rows):
    data = [(f"r{i}", dev, ts, list(loc) if loc else None, speed, None, "mk", None, year, None)
            for i, (dev, ts, loc, speed, year) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, device_id string, timestamp timestamp, location array<double>, "
                                     "speed double, direction string, make string, model string, year int, "
                                     "fuel_type string")
    back = decode_records(encode_messages(df), VEHICLE.schema).collect()
    assert len(back) == len(data)
    by_id = {r.id: r for r in back}
    for rid, dev, ts, loc, speed, _, make, _, year, _ in data:
        r = by_id[rid]
        assert r.device_id == dev and r.timestamp == ts and r.year == year and r.make == make
        assert (r.speed is None and speed is None) or (math.isnan(speed) and math.isnan(r.speed)) or r.speed == speed
        if loc is None:
            assert r.location is None
        else:
            got = spark.createDataFrame([(r.location,)], "l string").select(F.from_json("l", "array<double>")).first()[0]
            assert got == loc
