"""Chunked running aggregates equal a plain per-key window, also with one hot key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlake.operators.running import Running, running


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(3000):
        # About a third of the rows belong to one hot key.
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randrange(40)}"
        value = None if rnd.random() < 0.1 else rnd.randrange(-50, 50)
        rows.append((key, seq, value))
    return rows


def test_running_sum_and_max_match_window(spark):
    df = spark.createDataFrame(_rows(), "k string, seq bigint, v int")
    got = running(df, ["k"], ["seq"], [Running("s", "sum", F.col("v")), Running("m", "max", F.col("v"))], chunks=16)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("k", "seq", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"))
    assert sorted(got.select("k", "seq", "s", "m").collect()) == sorted(want.collect())


def test_exclusive_running_max_matches_window(spark):
    df = spark.createDataFrame(_rows(11), "k string, seq bigint, v int")
    got = running(df, ["k"], ["seq"], [Running("m", "max", F.col("v"))], exclusive=True, chunks=8)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "seq", F.max("v").over(w).alias("m"))
    assert sorted(got.select("k", "seq", "m").collect()) == sorted(want.collect())


def test_hot_key_is_split_across_chunks(spark):
    from roadlake.operators.running import chunk_bounds, chunk_of

    df = spark.createDataFrame(_rows(), "k string, seq bigint, v int")
    bounds = chunk_bounds(df, "seq", 8)
    chunks = df.filter(F.col("k") == "hot").select(chunk_of(df, "seq", bounds).alias("c")).distinct().count()
    assert chunks == 8


def test_late_messages_match_brute_force(spark):
    import datetime as dt

    from roadlake.operators.quality import late_messages

    rnd = random.Random(9)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(2000):
        topic = "hot" if rnd.random() < 0.6 else rnd.choice(["t1", "t2"])
        broker = base + dt.timedelta(seconds=i)
        event = None if rnd.random() < 0.05 else broker - dt.timedelta(seconds=rnd.choice([1, 2, 5, 200, 4000]))
        rows.append((topic, rnd.randrange(3), i, broker, event))
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, broker_time timestamp, "
                                     "event_time timestamp")
    got = {(r.topic, r.offset): round(r.lateness_s, 6) for r in late_messages(df, 120.0).collect()}
    want = {}
    seen = {}
    for topic, _, offset, _, event in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        top = seen.get(topic)
        if event is not None and top is not None and (top - event).total_seconds() > 120:
            want[(topic, offset)] = round((top - event).total_seconds(), 6)
        if event is not None and (top is None or event > top):
            seen[topic] = event
    assert got == want and len(want) > 50
