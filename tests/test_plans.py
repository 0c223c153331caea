"""Plan shape: ingestion is one narrow stage; scans prune columns and push filters."""

from __future__ import annotations

import re

from roadlake.feeds import VEHICLE
from roadlake.operators.records import feed_records
from roadlake.sources.tables import Tables
from roadlake.streaming.ingest import read_feed


def _plan(df, mode: str = "formatted") -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def _parses(plan: str) -> int:
    """How often payloads are parsed whole; members are only read again where a number is not finite."""
    return plan.count("from_json(ArrayType(")


def test_ingestion_has_no_shuffle_and_no_python(spark, tables_dir):
    stream = read_feed(spark, Tables(tables_dir).messages(), VEHICLE)
    plan = _plan(stream, "extended")
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    physical = plan.split("== Physical Plan ==")[1]
    assert _parses(physical) == 1


def test_feed_scan_pushes_topic_filter_and_reads_two_columns(spark, tables_dir):
    df = feed_records(Tables(tables_dir).messages().read(spark), VEHICLE).select("device_id", "speed")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,vehicle_data)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_filtered_jobs_parse_each_payload_once(spark, tables_dir):
    from roadlake.plans import analytics, messages

    # Jobs that read decoded rows several times materialise them first; their final plan
    # then reads the checkpoint and parses nothing.
    for df in (analytics.speed_stats_per_device_day(spark, tables_dir), messages.late_message_report(spark, tables_dir),
               messages.malformed_message_quarantine(spark, tables_dir), messages.timestamp_form_report(spark, tables_dir),
               analytics.ingest_latency_stats(spark, tables_dir), analytics.speed_profile_by_hour(spark, tables_dir)):
        physical = _plan(df, "extended").split("== Physical Plan ==")[1]
        assert _parses(physical) <= 1


def test_payloads_are_not_shuffled_to_remove_copies(spark, tables_dir):
    from roadlake.plans import analytics, delivery

    for job in (analytics.top_devices_by_records, analytics.camera_activity, analytics.fleet_mix_daily, delivery.redelivery_report):
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _plan(job(spark, tables_dir)))
        assert shuffled and not [columns for columns in shuffled if re.search(r"(\[|, )(value|_text)#", columns)]
