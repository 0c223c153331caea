"""Tracks, hours in use and trips against plain loops over made-up records."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from roadlake.operators import trips

START = dt.datetime(2026, 3, 2, 20, tzinfo=dt.timezone.utc)
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)
SCHEMA = "device_id string, timestamp timestamp, lat double, lon double"


@pytest.fixture(scope="module")
def records():
    """Devices with pauses around ten minutes, times on whole minutes, ties and missing values."""
    rng, rows = random.Random(2), [("rare", START, 3.0, 3.0), ("rare", START + 3 * DAY, 3.0, 3.0), (None, START, 1.0, 1.0), ("a", None, 1.0, 1.0), ("alone", START, 5.0, 5.0), ("nowhere", START, None, 2.0)]
    for device in ("a", "b", "c ", "busy"):
        t = START
        for _ in range(1500 if device == "busy" else 120):
            t += dt.timedelta(seconds=rng.choice([0, 30, 60, 45.5, 600, 600.000001, 599, 60 * rng.randrange(60), 3600 * rng.randrange(9) * (rng.random() < 0.3)]))
            if rng.random() < 0.2:
                t = t.replace(second=0, microsecond=0) + MINUTE
            rows.append((device, t, rng.choice([50 + rng.random(), 50.5, None]) if rng.random() < 0.5 else 50.25, 9 + rng.random()))
    return rows


def _utc(t):
    return t.astimezone(dt.timezone.utc)


def _sessions(rows):
    """The records of each session of each device, in the order of time."""
    known = sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[:2])
    found = []
    for r in known:
        if not found or found[-1][-1][0] != r[0] or r[1] - found[-1][-1][1] > 10 * MINUTE:
            found.append([])
        found[-1].append(r)
    return found


def test_minute_tracks(spark, records):
    points = {}
    for device, t, lat, lon in records:
        if None not in (device, t, lat, lon):
            points.setdefault(device, {}).setdefault(t, []).append((lat, lon))
    want = {}
    for device, at in points.items():
        mean = {t: tuple(sum(c) / len(c) for c in zip(*at[t])) for t in sorted(at)}
        times = list(mean)
        for t in times:
            if t == t.replace(second=0, microsecond=0):
                want[device, t] = mean[t]
        for a, b in zip(times, times[1:]):
            m = a.replace(second=0, microsecond=0) + MINUTE
            while b - a <= 10 * MINUTE and m < b:
                want[device, m] = tuple(x + (y - x) * ((m - a) / (b - a)) for x, y in zip(mean[a], mean[b]))
                m += MINUTE
    got = trips.minute_tracks(spark.createDataFrame(records, SCHEMA).repartition(5)).collect()
    assert len(got) == len(want) > 1000
    assert all(math.isclose(r.lat, want[r.device_id, _utc(r.minute)][0]) and math.isclose(r.lon, want[r.device_id, _utc(r.minute)][1]) for r in got)


def test_utilisation(spark, records):
    active, span = {}, {}
    for own in _sessions(records):
        device, t, end = own[0][0], own[0][1], own[-1][1] + 10 * MINUTE
        while t < end:
            day = t.replace(hour=0, minute=0, second=0, microsecond=0)
            until = min(end, day + DAY)
            active[device, day.date()] = active.get((device, day.date()), 0) + (until - t) / MINUTE
            span.setdefault(device, []).append(day.date())
            t = until
    want = {(d, day): active.get((d, day), 0.0) for d, days in span.items() for day in (min(days) + i * DAY for i in range((max(days) - min(days)).days + 1))}
    got = trips.utilisation_daily(spark.createDataFrame(records, SCHEMA)).collect()
    assert {(r.device_id, r.day): round(r.active_minutes, 6) for r in got} == {k: round(v, 6) for k, v in want.items()}
    assert len(got) == len(want) and all(r.active_minutes + r.idle_minutes == 1440 for r in got) and 0.0 in want.values()


def test_trip_flows(spark, records):
    want = {}
    for own in _sessions(records):
        if located := [(t, lat, lon) for _, t, lat, lon in own if None not in (lat, lon)]:
            cells = tuple(math.floor(x * 10) for place in (min(located), max(located)) for x in place[1:])
            want.setdefault(cells, []).append((own[0][0], (own[-1][1] - own[0][1]) / MINUTE))
    got = trips.trip_flows(spark.createDataFrame(records, SCHEMA)).collect()
    assert {tuple(r)[:4]: (r.trips, r.devices, round(r.avg_minutes, 6)) for r in got} == \
        {k: (len(v), len({d for d, _ in v}), round(sum(m for _, m in v) / len(v), 6)) for k, v in want.items()}
    assert len(want) > 20


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [f(empty).count() for f in (trips.minute_tracks, trips.utilisation_daily, trips.trip_flows)] == [0, 0, 0]
