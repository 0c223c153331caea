"""Incident links and vehicles near incidents against brute force on made-up positions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from roadlake.operators import events
from roadlake.operators.components import components
from roadlake.operators.nearby import near_join

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _places(rng, n, spread):
    """Positions around the meridian, both poles, the equator and a town; some do not exist."""
    out = []
    for _ in range(n):
        lat, lon = rng.choice([(10.0, 180.0), (90.0, 0.0), (-90.0, 10.0), (0.0, 0.0), (48.8, 9.2), (-89.99, 170.0)])
        lat, lon = lat + rng.gauss(0, spread), lon + rng.gauss(0, spread) * rng.choice([1, 1, 40 if abs(lat) > 80 else 1])
        lat = min(max(lat, -90.0), 90.0)
        out.append((lat, (lon + 180) % 360 - 180 if rng.random() < 0.97 else rng.choice([180.0, -180.0, 500.0, None])))
    return out


def _time(rng, minutes):
    return None if rng.random() < 0.02 else START + dt.timedelta(seconds=rng.randrange(minutes * 60))


def _exists(t, lat, lon):
    return t is not None and lon is not None and -180 <= lon <= 180


def _near(a, b, most_km, most_s):
    return abs((a[0] - b[0]).total_seconds()) <= most_s and km(a[1:], b[1:]) <= most_km


@pytest.mark.parametrize("reach", [1.0, 60.0])
def test_near_join_equals_all_pairs(spark, reach):
    rng = random.Random(int(reach))
    rows = [(i, START + dt.timedelta(seconds=rng.randrange(7200)), lat, lon) for i, (lat, lon) in enumerate(_places(rng, 900, reach / 90)) if _exists(START, lat, lon)]
    df = spark.createDataFrame(rows, "n long, timestamp timestamp, lat double, lon double")
    got = [(r.x, r.y) for r in near_join(df.where("n % 3 = 0"), df, reach, 600).selectExpr("a.n AS x", "b.n AS y").collect()]
    want = {(a[0], b[0]) for a in rows if a[0] % 3 == 0 for b in rows if _near(a[1:], b[1:], reach, 600)}
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 1000


def test_vehicles_near_incidents_equals_brute_force(spark):
    rng = random.Random(3)
    vehicles = [(rng.choice(["a", "b", "c", " c", None]), _time(rng, 90), *p) for p in _places(rng, 1200, 0.05)]
    reports = [(rng.choice(["i1", "i2", "i3", None]), _time(rng, 90), *p) for p in _places(rng, 150, 0.05)]
    pairs = {}
    for device, *v in vehicles:
        for incident, *r in reports:
            if device is not None and incident is not None and _exists(*v) and _exists(*r) and _near(r, v, 5, 600):
                pairs.setdefault((incident, device), []).append((km(r[1:], v[1:]), v[0]))
    got = events.vehicles_near(spark.createDataFrame(vehicles + vehicles[:50], "device_id string, timestamp timestamp, lat double, lon double"),
                               spark.createDataFrame(reports, "incident_id string, timestamp timestamp, lat double, lon double"))
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert {(r.incident_id, r.device_id): (r.closest_m, utc(r.first_near), utc(r.last_near)) for r in got.collect()} == \
        {k: (round(min(p)[0] * 1000), min(t for _, t in p), max(t for _, t in p)) for k, p in pairs.items()}
    assert len(pairs) >= 9


def _linked(reports):
    """(event, size) of each incident by comparing all reports."""
    event = {r[0]: r[0] for r in reports if r[0] is not None}

    def root(i):
        while event[i] != i:
            i = event[i]
        return i

    placed = [r for r in reports if r[0] is not None and r[1] is not None and _exists(*r[2:])]
    for i, a in enumerate(placed):
        for b in placed[:i]:
            if a[1] == b[1] and root(a[0]) != root(b[0]) and _near(a[2:], b[2:], 1, 900):
                low, high = sorted((root(a[0]), root(b[0])))
                event[high] = low
    size = {}
    for i in event:
        size[root(i)] = size.get(root(i), 0) + 1
    return {i: (root(i), size[root(i)]) for i in event}


REPORTS = "incident_id string, type string, timestamp timestamp, lat double, lon double"


def _events(df):
    return {r.incident_id: (r.event_id, r.incidents) for r in df.collect()}


@pytest.mark.parametrize("spread", [0.002, 0.01, 0.03])
def test_links_equal_all_pairs(spark, spread):
    rng = random.Random(int(spread * 1000))
    reports = [(rng.choice([f"i{rng.randrange(700)}"] * 30 + [None]), rng.choice(["Fire", "Fire", "None", None]), _time(rng, 240), *p) for p in _places(rng, 1500, spread)]
    want = _linked(reports)
    assert _events(events.link_incidents(spark.createDataFrame(reports + reports[:99], REPORTS))) == want
    assert len({e for e, _ in want.values()}) > 20 and max(n for _, n in want.values()) > 3


def test_long_chain_and_busy_place(spark):
    """400 incidents in a row, each near only the next, and 20,000 reports around two crossings
    that only their nearest corners link."""
    chain = [(f"c{i * 7 % 400:03d}", "Fire", START + dt.timedelta(minutes=i), 20.0 + i * 0.0089, 5.0) for i in range(400)]
    rng = random.Random(8)
    busy = [(f"b{i:05d}", "Fire", START + dt.timedelta(seconds=rng.randrange(900)), 50 + rng.random() * 0.003 + i % 2 * 0.01, 5 + rng.random() * 0.003) for i in range(20_000)]
    got = _events(events.link_incidents(spark.createDataFrame(chain + busy, REPORTS)))
    assert all(got[c[0]] == ("c000", 400) for c in chain) and all(got[b[0]] == ("b00000", 20_000) for b in busy)


def test_components_of_any_type(spark):
    links = [("b", "a"), ("c", "b"), ("x", "x"), ("z", "y")]
    got = components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {tuple(r) for r in got} == {("a", "a"), ("b", "a"), ("c", "a"), ("y", "y"), ("z", "y")}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
