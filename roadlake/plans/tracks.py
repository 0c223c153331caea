"""Jobs that separate the units hidden behind a shared device id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators.tracks import stitch_tracks
from roadlake.session import configure
from roadlake.sources.tables import Tables


def hot_id_track_stitching(spark: SparkSession, tables_dir: str, shared_id: str = "dv-default",
                           max_kmh: float = 250.0) -> DataFrame:
    """Split observation rows sent under the id of unprovisioned units into plausible unit tracks,
    with each track's size."""
    configure(spark)
    tracks = stitch_tracks(Tables(tables_dir).read(spark, "observations"), shared_id, max_kmh)
    sizes = tracks.groupBy("track_id").agg(F.count(F.lit(1)).alias("track_rows"))
    return tracks.join(sizes, "track_id").select("seq", "device_id", "timestamp", "lat", "lon", "track_id",
                                                 "track_rows")
