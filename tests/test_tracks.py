"""Track stitching separates units that share one device id."""

from __future__ import annotations

import datetime as dt
import random

from roadlake.operators.tracks import _links_in_cells, stitch_tracks
from tests.test_events import km


def test_two_units_under_one_id_become_two_tracks(spark):
    base = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = []
    seq = 0
    # Made up for the test: two units 300 km apart report every 40 s under one shared id,
    # and an ordinary device drives on its own.
    for i in range(30):
        t = base + dt.timedelta(seconds=40 * i)
        rows.append((seq, "shared", t, 48.0 + 0.01 * i, 9.0)); seq += 1
        rows.append((seq, "shared", t + dt.timedelta(seconds=3), 51.0 - 0.01 * i, 7.0)); seq += 1
        rows.append((seq, "solo", t, 50.0 + 0.005 * i, 8.0)); seq += 1
    rows.append((seq, "shared", None, None, None))
    df = spark.createDataFrame(rows, "seq bigint, device_id string, timestamp timestamp, lat double, lon double")
    out = stitch_tracks(df, "shared", max_kmh=250.0, max_gap_s=120)
    got = {r.seq: r.track_id for r in out.collect()}
    assert set(got) == {r[0] for r in rows if r[1] == "shared"}
    unit_a = {got[r[0]] for r in rows if r[1] == "shared" and r[4] == 9.0}
    unit_b = {got[r[0]] for r in rows if r[1] == "shared" and r[4] == 7.0}
    assert len(unit_a) == 1 and len(unit_b) == 1 and unit_a != unit_b
    assert len(set(got.values())) == 3


def _speeds(rows):
    """Speed in km/h and gap in hours of each step within a track."""
    tracks = {}
    for r in sorted(rows, key=lambda r: r.timestamp):
        tracks.setdefault(r.track_id, []).append(r)
    for own in tracks.values():
        for a, b in zip(own, own[1:]):
            if hours := (b.timestamp - a.timestamp).total_seconds() / 3600:
                yield km((a.lat, a.lon), (b.lat, b.lon)) / hours, hours


def test_every_step_is_possible(spark):
    """Made-up readings all over a country, hours apart, some stored twice."""
    rng, base = random.Random(6), dt.datetime(2026, 3, 2)
    rows = [(i, "shared", base + dt.timedelta(seconds=rng.randrange(5 * 86_400)), 47 + 5 * rng.random(), 4 + 8 * rng.random()) for i in range(600)]
    rows += [(i + 1000, *r[1:]) for i, r in enumerate(rows[:20])]
    df = spark.createDataFrame(rows, "seq long, device_id string, timestamp timestamp, lat double, lon double")
    out = stitch_tracks(df, "shared").collect()
    assert sorted(r.seq for r in out) == sorted(r[0] for r in rows)
    assert all(speed <= 250 * 1.001 and hours <= 6 for speed, hours in _speeds(out))
    track = {r.seq: r.track_id for r in out}
    assert all(track[i] == track[i + 1000] for i in range(20))
    assert len(set(track.values())) < 200


def test_crowded_depot(spark):
    """Made up: 200 units parked in one yard report every 10 minutes; pairing all would give 200 million pairs."""
    rows = spark.range(20_000).selectExpr("id AS seq", "'shared' AS device_id", "timestamp_seconds(1772438400 + id div 200 * 600 + id % 200) AS timestamp",
                                          "48.0 + (id % 200) * 1e-6 AS lat", "9.0D AS lon", "true AS starts", "true AS ends")
    links = _links_in_cells(rows, 0.25, 0.0, 250.0, 21_600)
    assert links.select("seq").distinct().count() == links.select("parent").distinct().count() == links.count() > 10_000
