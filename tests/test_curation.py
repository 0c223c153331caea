"""Every message ends as a record, a dropped repeat or a set-aside row."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from roadlake.feeds import FEEDS, Feed
from roadlake.functions.decode import MESSAGE_SCHEMA
from roadlake.operators.curation import curate, shared_schema
from roadlake.sources.tables import Tables

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _message(offset, body, topic="vehicle_data", minutes=0, partition=0):
    value = body if body is None or isinstance(body, bytes) else json.dumps(body).encode()
    return (b"k", value, topic, partition, offset, START + dt.timedelta(minutes=minutes), 0)


def test_every_message_is_accounted_for(spark, scratch):
    """Made-up messages: repeats with other content, copies of one offset, and every way to be unusable."""
    good = lambda i, **more: {"id": i, "device_id": " DV-1", "timestamp": "2026-03-02T08:00:00", **more}
    rows = [_message(5, good("a", speed=2.0), minutes=3), _message(9, good("a", speed=1.0), minutes=1, partition=1), _message(7, good("a", speed=3.0), minutes=1, partition=1),
            _message(8, good("a"), minutes=9), _message(10, good("b")), _message(10, good("b")), _message(1, good("a", camera_id="c"), "traffic_data"),
            _message(20, {"device_id": "d", "timestamp": "2026-03-02T08:00:00"}), _message(21, {"id": "x", "timestamp": "2026-03-02T08:00:00"}),
            _message(22, {"id": "x", "device_id": "d", "timestamp": "yesterday"}), _message(23, b"\xff{"), _message(24, None), _message(1, good("a"), "other")]
    feeds = [FEEDS["vehicle"], FEEDS["traffic"], FEEDS["gps"]]
    curated = curate(spark.createDataFrame(rows, MESSAGE_SCHEMA), feeds, f"{scratch}/curated")
    vehicle = curated.table(spark, feeds[0])
    assert vehicle.columns == feeds[0].columns
    assert {(r.id, r.device_id, r.speed) for r in vehicle.collect()} == {("a", "dv-1", 3.0), ("b", "dv-1", None)} and vehicle.count() == 2
    assert [(r.id, r.camera_id) for r in curated.table(spark, feeds[1]).collect()] == [("a", "c")]
    assert curated.table(spark, feeds[2]).count() == 0
    aside = curated.set_aside(spark)
    assert sorted((r.topic, r.offset, r.reason) for r in aside.collect()) == [
        ("other", 1, "unregistered_topic"), ("vehicle_data", 20, "no_id"), ("vehicle_data", 21, "no_device_id"), ("vehicle_data", 22, "no_timestamp"),
        ("vehicle_data", 23, "no_id"), ("vehicle_data", 24, "no_id")]
    assert {bytes(r.value) for r in aside.where("offset = 23").collect()} == {b"\xff{"}
    account = {r.feed: tuple(r)[1:] for r in curated.account(spark).collect()}
    assert account == {"vehicle": (11, 2, 4, 5), "traffic": (1, 1, 0, 0), None: (1, 0, 0, 1)}


def test_whole_tables_add_up(spark, odd_dir, scratch):
    messages = Tables(odd_dir).messages().read(spark)
    account = curate(messages, list(FEEDS.values()), f"{scratch}/curated").account(spark).collect()
    assert sum(r.messages for r in account) == messages.count()
    assert all(r.messages == r.records + r.repeats + r.set_aside and r.repeats >= 0 for r in account)


def test_feeds_have_to_agree_on_types():
    with pytest.raises(ValueError, match="speed"):
        shared_schema([Feed.from_ddl("a", "a", "speed DOUBLE"), Feed.from_ddl("b", "b", "speed STRING")])
