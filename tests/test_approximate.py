"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roadlake.feeds import VEHICLE
from roadlake.functions.time import utc_hour
from roadlake.operators.records import all_records, feed_records
from roadlake.operators.stats import broker_delays
from roadlake.plans import analytics, messages
from roadlake.sources.tables import Tables


def _rank_ok(values: list[float], picked: float, q: float, tolerance: float) -> bool:
    """``picked`` is a value whose ascending rank is within tolerance * n of ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(tolerance * n)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == picked]
    return any(abs(r - target) <= slack for r in ranks)


def test_distinct_devices_per_hour_within_five_percent(spark, tables_dir):
    est = {(r.topic, r.hour): r.devices_est for r in analytics.approx_distinct_devices_hourly(spark, tables_dir).collect()}
    rows = all_records(Tables(tables_dir).messages().read(spark)).filter(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    exact = {(r.topic, r.hour): r.n for r in rows.groupBy("topic", utc_hour("timestamp").alias("hour")).agg(
        F.countDistinct("device_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= math.ceil(0.05 * exact[k]) for k in exact)


def test_speed_quantiles_within_rank_tolerance(spark, tables_dir):
    got = {r.device_id: r for r in analytics.approx_speed_quantiles(spark, tables_dir).collect()}
    vehicle = feed_records(Tables(tables_dir).messages().read(spark), VEHICLE, distinct_values=True)
    speeds = {}
    for r in vehicle.filter(F.col("device_id").isNotNull() & F.col("speed").isNotNull() & ~F.isnan("speed")).collect():
        speeds.setdefault(r.device_id, []).append(r.speed)
    assert got.keys() == speeds.keys()
    for dev, values in speeds.items():
        assert got[dev].n == len(values)
        assert _rank_ok(values, got[dev].p50, 0.5, 0.01) and _rank_ok(values, got[dev].p90, 0.9, 0.01), dev


def test_latency_quantiles_within_rank_tolerance(spark, tables_dir):
    got = {(r.topic, r.day): r for r in analytics.approx_latency_quantiles(spark, tables_dir).collect()}
    delays = broker_delays(all_records(Tables(tables_dir).messages().read(spark), keep=["timestamp"]))
    by_key = {}
    for r in delays.select("topic", F.to_date("broker_time").alias("day"), "delay_s").collect():
        by_key.setdefault((r.topic, r.day), []).append(r.delay_s)
    assert got.keys() == by_key.keys()
    for key, values in by_key.items():
        row = got[key]
        assert row.messages == len(values)
        for name, q in (("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99)):
            assert _rank_ok(values, row[name], q, 0.001), (key, name)


def test_sample_is_unchanged_rows_within_bounds(spark, tables_dir):
    sample = messages.sampled_messages(spark, tables_dir)
    table = Tables(tables_dir).messages().read(spark)
    assert sample.join(table, ["topic", "partition", "offset"], "left_anti").count() == 0
    assert sample.count() == sample.select("topic", "partition", "offset").distinct().count()
    counts = {r.topic: r["count"] for r in table.groupBy("topic").count().collect()}
    kept = {r.topic: r["count"] for r in sample.groupBy("topic").count().collect()}
    for topic, n in counts.items():
        np_ = 0.01 * n
        assert abs(kept.get(topic, 0) - np_) <= 4 * math.sqrt(np_) + 1, topic


def test_heavy_hitters_hold_every_heavy_device(spark, tables_dir):
    got = {r.device_id: r.records_est for r in analytics.heavy_hitter_devices(spark, tables_dir).collect()}
    rows = all_records(Tables(tables_dir).messages().read(spark)).filter(F.col("device_id").isNotNull())
    total = rows.count()
    exact = {r.device_id: r["count"] for r in rows.groupBy("device_id").count().collect()}
    assert {d for d, n in exact.items() if n >= 0.01 * total} <= got.keys()
    assert all(exact[d] >= 0.009 * total and abs(got[d] - exact[d]) <= 0.001 * total for d in got)
