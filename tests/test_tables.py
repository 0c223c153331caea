"""Keyed snapshot tables: merges replace by key and replays are idempotent."""

from __future__ import annotations

import datetime as dt

from roadlake.streaming.state import merge_latest_reports
from roadlake.streaming.tables import KeyedTable


def _rows(table, spark):
    return sorted(tuple(r) for r in table.read(spark).collect())


def test_merge_replaces_by_key_and_replay_gives_the_same_snapshot(spark, scratch):
    table = KeyedTable(f"{scratch}/devices", ("device_id",))
    assert table.read(spark) is None
    first = spark.createDataFrame([("a", 1), ("b", 2)], "device_id string, n int")
    second = spark.createDataFrame([("b", 20), ("c", 30)], "device_id string, n int")
    table.merge(first, 0)
    table.merge(second, 1)
    assert _rows(table, spark) == [("a", 1), ("b", 20), ("c", 30)]
    # A micro-batch replayed after a failure rebuilds its snapshot from the one before it.
    table.merge(second, 1)
    assert _rows(table, spark) == [("a", 1), ("b", 20), ("c", 30)]
    assert table.versions(spark) == [0, 1]
    assert sorted(tuple(r) for r in table.read(spark, before=1).collect()) == [("a", 1), ("b", 2)]


def test_untouched_parts_keep_their_files(spark, scratch):
    table = KeyedTable(f"{scratch}/devices", ("device_id",), parts=8)
    table.merge(spark.range(200).selectExpr("cast(id AS string) AS device_id", "0 AS n"), 0)
    before = table.folders(spark)
    table.merge(spark.createDataFrame([("7", 1), ("new", 2)], "device_id string, n int"), 1)
    after = table.folders(spark)
    assert len(before) == 8 and 1 <= len([p for p in after if after[p] != before.get(p)]) <= 2
    assert len(_rows(table, spark)) == 201 and ("7", 1) in _rows(table, spark)
    table.merge(spark.createDataFrame([], "device_id string, n int"), 2)
    assert table.folders(spark) == after and table.versions(spark) == [0, 1, 2]


def test_redelivered_report_can_be_the_latest(spark, scratch):
    """Made-up reports A, B and A again, all of one event time: the copy read last decides, in one batch or several."""
    columns = "incident_id string, digest string, timestamp timestamp, msg_timestamp timestamp, partition int, offset long, device_id string, type string, status string"
    at = lambda minute: dt.datetime(2026, 3, 2, 8, minute, tzinfo=dt.timezone.utc)
    rows = [("i", "A", at(0), at(1), 0, 1, "d1", "Fire", "Active"), ("i", "B", at(0), at(2), 0, 2, "d2", "Fire", "Resolved"), ("i", "A", at(0), at(3), 0, 3, "d1", "Fire", "Active"),
            ("j", "C", at(5), at(6), 0, 4, "d3", None, None)]
    for name, batches in {"one": [rows], "several": [rows[:2], rows[2:], rows[:1]]}.items():
        merge = merge_latest_reports(f"{scratch}/{name}/reports", f"{scratch}/{name}/incidents", ["timestamp", "msg_timestamp", "partition", "offset"])
        for i, batch in enumerate(batches):
            merge(spark.createDataFrame(batch, columns), i)
        merge(spark.createDataFrame(batches[-1], columns), len(batches) - 1)
        found = {r.incident_id: (r.device_id, r.status, r.reports) for r in KeyedTable(f"{scratch}/{name}/incidents", ("incident_id",)).read(spark).collect()}
        assert found == {"i": ("d1", "Active", 2), "j": ("d3", None, 1)}
