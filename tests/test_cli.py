"""The command-line entry point lands the chosen feeds under the given root."""

from __future__ import annotations

import pytest

from roadlake.cli import main
from roadlake.feeds import GPS, VEHICLE
from roadlake.streaming.ingest import read_landed


def test_cli_lands_selected_feeds(spark, tables_dir, scratch):
    paths = main(["--root", f"{scratch}/lake", "--messages", tables_dir, "--messages-glob", "feed_messages.parquet",
                  "--registry", f"{tables_dir}/feed_registry.parquet", "--feeds", "vehicle", "gps",
                  "--available-now", "--batch-limit", "10"], spark)
    assert set(paths) == {"vehicle", "gps"}
    assert paths["vehicle"].data == f"{scratch}/lake/data/vehicle_data"
    messages = spark.read.parquet(f"{tables_dir}/feed_messages.parquet")
    for feed in (VEHICLE, GPS):
        assert read_landed(spark, paths[feed.name], feed).count() == messages.filter(f"topic = '{feed.topic}'").count()


def test_cli_rejects_unknown_feeds(spark, tables_dir, scratch):
    with pytest.raises(SystemExit):
        main(["--root", f"{scratch}/lake", "--messages", tables_dir, "--feeds", "radar", "--available-now"], spark)
