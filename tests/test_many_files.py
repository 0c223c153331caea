"""Streaming jobs over tables stored as folders of part files, as large tables are."""

import pytest

from roadlake.plans import ingestion, producer, streams
from tests.compare import spark_rows

TABLES = ["feed_messages", "observations", "feed_registry"]


@pytest.fixture(scope="module")
def folders(spark, tables_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for table in TABLES:
        spark.read.parquet(f"{tables_dir}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("job", [ingestion.ingest_vehicle_feed, ingestion.ingest_all_feeds, producer.publish_observations_stream, streams.windowed_feed_counts])
def test_same_rows_as_from_one_file(spark, tables_dir, folders, job):
    rows = spark_rows(job(spark, folders))
    assert rows and rows == spark_rows(job(spark, tables_dir))
