"""Journeys, delivery reconciliation and the as-of join on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from roadlake.operators import audit, journeys
from roadlake.operators.asof import asof_join

D = Decimal


def _journey(spark):
    deltas = spark.createDataFrame(
        [(1, "a", 30, D("1"), D("1")), (2, "a", 60, D("1"), D("0.5")), (3, "a", 45, D("0"), D("0.5")),
         (4, "a", 30, D("-1"), D("0")), (5, "b", 40, D("0.5"), D("0.5")), (6, "c", None, None, D("1")),
         (7, "c", 10, D("1"), None), (8, "orphan", 5, D("1"), D("1"))],
        "seq bigint, device_id string, gap_s int, dlat decimal(9,6), dlon decimal(9,6)")
    start = dt.datetime(2025, 5, 1, 8, 0, 0)
    plans = spark.createDataFrame([(d, start, 0.0, 0.0, 2.0, 2.0) for d in ["a", "b", "c"]],
                                  "device_id string, start_at timestamp, origin_lat double, origin_lon double, "
                                  "dest_lat double, dest_lon double")
    return deltas, plans


def test_arrival_cut_is_strict_on_both_axes(spark):
    deltas, plans = _journey(spark)
    kept = journeys.rebuild_journeys(deltas, plans).orderBy("seq").collect()
    assert [r.seq for r in kept] == [1, 2, 5, 6, 7]
    a2 = kept[1]
    assert a2.timestamp == dt.datetime(2025, 5, 1, 8, 1, 30) and (a2.lat, a2.lon) == (2.0, 1.5)
    c6, c7 = kept[3], kept[4]
    # NULL gaps and displacements add nothing; a value stays NULL until one arrives.
    assert c6.timestamp is None and c6.lat is None and c6.lon == 1.0 and c6.location is None
    assert c7.timestamp == dt.datetime(2025, 5, 1, 8, 0, 10) and (c7.lat, c7.lon) == (1.0, 1.0)


def test_arrival_times_and_summary(spark):
    deltas, plans = _journey(spark)
    arrivals = {r.device_id: r for r in journeys.arrival_times(deltas, plans).collect()}
    assert arrivals["a"].arrived and arrivals["a"].arrival_seq == 3 and arrivals["a"].steps_before == 2
    assert arrivals["a"].arrival_time == dt.datetime(2025, 5, 1, 8, 2, 15)
    assert not arrivals["b"].arrived and arrivals["b"].arrival_seq is None and arrivals["b"].steps_before == 1
    summary = {r.device_id: r for r in journeys.journey_summary(deltas, plans).collect()}
    assert summary["a"].steps == 4 and summary["a"].total_gap_s == 165 and (summary["a"].final_lat, summary["a"].final_lon) == (1.0, 2.0)
    assert "orphan" not in summary


def test_step_speeds_use_the_origin_for_the_first_step(spark):
    deltas, plans = _journey(spark)
    steps = {r.seq: r for r in journeys.step_speeds(deltas, plans).collect()}
    assert abs(steps[1].km - 157.2) < 0.1 and abs(steps[1].kmh - steps[1].km / 30 * 3600) < 1e-9
    assert steps[6].km is None and steps[6].kmh is None


def test_plan_check(spark):
    deltas, plans = _journey(spark)
    extra = plans.unionByName(plans.filter("device_id = 'a'").withColumn("device_id", F.lit("idle")))
    got = sorted(tuple(r) for r in journeys.journey_plan_check(deltas, extra).collect())
    assert got == [("idle", "no_steps", 0), ("orphan", "no_plan", 1)]


def test_delivery_audit_counts_each_sent_pair_once(spark):
    log = spark.createDataFrame([("t", "k1"), ("t", "k1"), ("t", "k2"), ("t", "k3"), ("u", "k1")], "topic string, key string")
    received = spark.createDataFrame(
        [(b"k1", "t", 0), (b"k1", "t", 0), (b"k2", "t", 1), (b"zz", "t", 1), (None, "t", 2), (b"k1", "u", 2)],
        "key binary, topic string, partition int")
    got = sorted((tuple(r) for r in audit.delivery_audit(log, received).collect()), key=repr)
    want = [("t", 0, "delivered", 1), ("t", 1, "delivered", 1), ("t", None, "missing", 1), ("u", 2, "delivered", 1)]
    assert got == sorted(want, key=repr)


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 2)
    left = [(f"v{i}", rnd.choice(["d1", "d2", "hot"]), base + dt.timedelta(seconds=rnd.randrange(0, 7200)))
            for i in range(300)]
    right = [(f"w{i:03d}", rnd.choice(["d1", "d2", "hot"]), base + dt.timedelta(seconds=rnd.randrange(0, 7200)),
              float(i)) for i in range(300)]
    right += [("w999", right[0][1], right[0][2], -1.0)]
    ldf = spark.createDataFrame(left, "vid string, device_id string, timestamp timestamp")
    rdf = spark.createDataFrame(right, "wid string, device_id string, timestamp timestamp, temp double")
    got = {r.vid: (r.wid, r._right_time) for r in
           asof_join(ldf, rdf, "device_id", "timestamp", 600, ["wid", "temp"], "wid").collect()}
    for vid, dev, t in left:
        cands = [(wt, wid) for wid, wd, wt, _ in right if wd == dev and t - dt.timedelta(minutes=10) <= wt <= t]
        want = None
        if cands:
            best_t = max(c[0] for c in cands)
            want = (min(w for wt, w in cands if wt == best_t), best_t)
        assert got[vid] == (want if want else (None, None)), vid


def _sessions_brute_force(rows, gap_s):
    out = {}
    by_device = {}
    for dev, t in rows:
        by_device.setdefault(dev, []).append(t)
    for dev, times in by_device.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if (t - last).total_seconds() > gap_s:
                out[(dev, start)] = (last + dt.timedelta(seconds=gap_s), n)
                start, n = t, 0
            last = t
            n += 1
        out[(dev, start)] = (last + dt.timedelta(seconds=gap_s), n)
    return out


def test_device_sessions_match_brute_force_with_a_hot_device(spark):
    from roadlake.operators.stats import device_sessions

    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(1500):
        dev = "hot" if rnd.random() < 0.4 else f"d{rnd.randrange(12)}"
        rows.append((dev, base + dt.timedelta(seconds=rnd.randrange(0, 86400))))
    # An exactly ten-minute gap stays inside one session; one second more starts another.
    rows += [("edge", base), ("edge", base + dt.timedelta(minutes=10)), ("edge", base + dt.timedelta(minutes=20, seconds=1))]
    df = spark.createDataFrame(rows, "device_id string, timestamp timestamp")
    got = {(r.device_id, r.session_start): (r.session_end, r.records)
           for r in device_sessions(df, 600, chunks=16).collect()}
    assert got == _sessions_brute_force(rows, 600)
    assert sum(1 for k in got if k[0] == "edge") == 2
