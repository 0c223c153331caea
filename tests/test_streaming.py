"""Feed ingestion streams: late data, watermarks, restarts and failures."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from roadlake.feeds import GPS, VEHICLE
from roadlake.plans import streams
from roadlake.sources.transport import FileTransport, MessageTable
from roadlake.streaming.ingest import (
    await_all, feed_paths, ingest, read_feed, read_landed, run_feeds,
)
from tests.messages import record, write_file

# Messages made up for the test: four files, the third holding late, repeated and timeless records.
BATCHES = [
    [record("a", "2025-05-01T08:00:10"), record("b", "2025-05-01T08:10:00")],
    [record("c", "2025-05-01T08:10:30")],
    [record("late", "2025-05-01T08:00:20"), record("a", "2025-05-01T08:00:10"), record("ok", "2025-05-01T08:09:00"),
     record("nul", None)],
    [record("z", "2025-05-01T08:20:00")],
]
ONE_FILE = {"maxFilesPerTrigger": "1"}


def _stage(folder: str, batches=BATCHES) -> None:
    start = time.time() - 1000
    for i, rows in enumerate(batches):
        write_file(folder, f"batch-{i}.parquet", rows, mtime=start + 10 * i)


def test_ingestion_lands_every_row_and_declares_watermark(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    _stage(inbox)
    transport = MessageTable(inbox)
    landing = ingest(spark, transport, f"{scratch}/root", VEHICLE, {"availableNow": True}, ONE_FILE)
    await_all([landing])
    # The watermark each batch runs under: the latest event time seen before it, minus 2 minutes.
    marks = [p["eventTime"].get("watermark") for p in landing.recentProgress if p["numInputRows"] > 0]
    assert marks == ["1970-01-01T00:00:00.000Z", "2025-05-01T08:08:00.000Z", "2025-05-01T08:08:30.000Z",
                     "2025-05-01T08:08:30.000Z"]
    landed = read_landed(spark, feed_paths(f"{scratch}/root", VEHICLE), VEHICLE)
    assert landed.count() == 8
    assert landed.filter(F.col("timestamp").isNull()).count() == 1

    # A windowed count on the same stream drops rows behind the watermark.
    stream = read_feed(spark, transport, VEHICLE, ONE_FILE)
    counts = stream.groupBy(F.window("timestamp", "1 minute").alias("w")).count()
    q = (counts.writeStream.outputMode("append").format("memory").queryName("late_counts")
         .option("checkpointLocation", f"{scratch}/counts-ckpt").trigger(availableNow=True).start())
    await_all([q])
    got = {r["w"]["start"].strftime("%H:%M"): r["count"] for r in spark.sql("SELECT * FROM late_counts").collect()}
    assert got == {"08:00": 1, "08:09": 1, "08:10": 2}


def test_restart_resumes_without_loss_or_repeats(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    _stage(inbox)
    transport = MessageTable(inbox)
    root = f"{scratch}/root"
    paths = feed_paths(root, VEHICLE)

    def run():
        await_all([ingest(spark, transport, root, VEHICLE, {"availableNow": True})])

    run()
    assert read_landed(spark, paths, VEHICLE).count() == 8
    run()
    assert read_landed(spark, paths, VEHICLE).count() == 8
    write_file(inbox, "batch-4.parquet", [record("new", "2025-05-01T08:30:00")])
    run()
    assert read_landed(spark, paths, VEHICLE).count() == 9

    # A crash after the sink committed but before the checkpoint did: the batch is
    # replayed and the sink's log keeps it from landing twice.
    commits = sorted(int(n) for n in os.listdir(f"{paths.checkpoint}/commits") if n.isdigit())
    last = f"{paths.checkpoint}/commits/{commits[-1]}"
    os.rename(last, f"{scratch}/commit-aside")
    checksum = f"{paths.checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(checksum):
        os.rename(checksum, f"{scratch}/commit-aside.crc")
    run()
    assert read_landed(spark, paths, VEHICLE).count() == 9

    # A part file no commit records is not part of the table read by folder.
    part = next(f for f in os.listdir(paths.data) if f.endswith(".parquet"))
    shutil.copy(os.path.join(paths.data, part), os.path.join(paths.data, "part-orphan.snappy.parquet"))
    assert read_landed(spark, paths, VEHICLE).count() == 9


def test_new_checkpoint_over_existing_sink_is_refused(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    _stage(inbox)
    transport = MessageTable(inbox)
    root = f"{scratch}/root"
    await_all([ingest(spark, transport, root, VEHICLE, {"availableNow": True})])
    other = f"{scratch}/other"
    os.makedirs(f"{other}/data", exist_ok=True)
    os.symlink(feed_paths(root, VEHICLE).data, f"{other}/data/{VEHICLE.sink}")
    with pytest.raises(RuntimeError, match="commit log"):
        ingest(spark, transport, other, VEHICLE, {"availableNow": True})


def test_a_failing_feed_stops_the_others_and_raises(spark, scratch):
    transport = FileTransport(f"{scratch}/topics")
    write_file(transport.topic_path(GPS.topic), "good.parquet", [record("g1", "2025-05-01T08:00:00", GPS.topic)])
    os.makedirs(transport.topic_path(VEHICLE.topic), exist_ok=True)
    with open(os.path.join(transport.topic_path(VEHICLE.topic), "broken.parquet"), "wb") as f:
        f.write(b"this is not a parquet file")
    with pytest.raises(RuntimeError, match="failed"):
        run_feeds(spark, transport, f"{scratch}/root", [VEHICLE, GPS], {"availableNow": True})
    assert not any(q.isActive for q in spark.streams.active)


def test_alerts_at_any_lateness_and_once_for_copies(spark, scratch):
    # Weather records made up for the test; the second file comes long after the first.
    def weather(rid, time, **fields):
        return record(rid, time, "weather_data", **fields)

    air = weather("air", "2025-05-01T08:00:00", air_quality_index=300.0, wind_speed=120)
    folder = f"{scratch}/tables/feed_messages.parquet"
    write_file(folder, "part-0.parquet", [
        air, weather("calm", "2025-05-01T08:00:00", air_quality_index=299.9, wind_speed=99.9),
        weather("nan", "2025-05-01T08:00:00", air_quality_index=float("nan"), wind_speed=float("nan")),
        weather("text", "2025-05-01T08:00:00", air_quality_index="400"), weather("none", None)])
    job = lambda: {(r.id, r.reason) for r in _once(streams.air_quality_alerts(spark, f"{scratch}/tables", root=f"{scratch}/root"))}
    assert job() == {("air", "air")}
    write_file(folder, "part-1.parquet", [
        air, weather("late", "2025-04-01T08:00:00", air_quality_index=500), weather("new", "2025-06-01T08:00:00", wind_speed=100),
        weather("untimed", None, air_quality_index=float("nan"), wind_speed=100.5)])
    assert job() == {("air", "air"), ("late", "air"), ("new", "wind"), ("untimed", "wind")}


def test_first_copies_over_several_batches(spark, scratch):
    # Messages made up for the test: copies in the same and in later files, and values that are NULL.
    a, b, c = (record(i, "2025-05-01T08:00:00", speed=s) for i, s in (("a", 1.0), ("b", 2.0), ("c", 3.0)))
    changed = record("a", "2025-05-01T08:00:00", speed=9.0)
    null, junk = a | {"value": None}, a | {"value": b"junk"}
    folder = f"{scratch}/tables/feed_messages.parquet"
    run = lambda: sorted((r.id or "", r.speed or 0.0) for r in streams.redelivery_dedupe(spark, f"{scratch}/tables", root=f"{scratch}/root").collect())
    write_file(folder, "part-0.parquet", [a, changed, a, *[null] * 50])
    assert run() == [("", 0.0), ("a", 1.0)]
    write_file(folder, "part-1.parquet", [changed, b, b, *[null] * 50, junk, junk])
    write_file(folder, "part-2.parquet", [c, b, junk])
    assert run() == [("", 0.0), ("", 0.0), ("a", 1.0), ("b", 2.0), ("c", 3.0)]


def test_no_input_gives_an_empty_table(spark, scratch):
    write_file(f"{scratch}/tables/feed_messages.parquet", "part-0.parquet", [])
    for job in (streams.redelivery_dedupe, streams.device_latest_state):
        assert job(spark, f"{scratch}/tables").count() == 0


def _once(df):
    rows = df.collect()
    assert len(rows) == len(set(rows))
    return rows
