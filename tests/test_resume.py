"""Stateful streaming jobs resume from their checkpoint when run again on the same root."""

from __future__ import annotations

from roadlake.plans import streams
from tests.compare import spark_rows


def test_upsert_jobs_resume_without_changing_their_tables(spark, tables_dir, scratch):
    for job in (streams.incident_status_upsert, streams.device_latest_state, streams.windowed_feed_counts):
        root = f"{scratch}/{job.__name__}"
        first = spark_rows(job(spark, tables_dir, root=root))
        again = spark_rows(job(spark, tables_dir, root=root))
        assert first == again and len(first) > 0, job.__name__


def test_append_jobs_resume_without_repeating_rows(spark, tables_dir, scratch):
    root = f"{scratch}/dedupe"
    first = streams.redelivery_dedupe(spark, tables_dir, root=root).count()
    assert streams.redelivery_dedupe(spark, tables_dir, root=root).count() == first


def test_feed_landing_resumes_on_the_same_root(spark, tables_dir, scratch):
    from roadlake.plans import ingestion

    root = f"{scratch}/landing"
    first = spark_rows(ingestion.ingest_weather_feed(spark, tables_dir, root=root))
    assert spark_rows(ingestion.ingest_weather_feed(spark, tables_dir, root=root)) == first
