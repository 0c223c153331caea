"""Splitting rows sent under a shared device id into plausible unit tracks.

Unprovisioned units send a factory-default id, so one id mixes the readings of many
vehicles at overlapping times and unrelated places.  Tracks are put together from what a
vehicle can do: no link between two readings is faster than ``max_kmh`` or longer than
``max_gap_s``.

1. **Links**: nearby readings are linked first.  A pass lays a grid over the map and looks, in each
   cell, at the readings that lack a predecessor or a successor, in the order of time.  Each
   picks the nearest of the few readings before it that it can have come from, and each of
   those keeps its nearest claimant.  Every size of cell is laid out twice, half a cell apart, then
   the cells grow.  However crowded a place is, a reading has only ``CANDIDATES`` to choose from.
2. **Tracks**: every chain of links is a track, named after its smallest ``seq``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.geo import haversine_km
from roadlake.functions.time import seconds_between
from roadlake.operators.components import components
from roadlake.operators.nearby import on_earth

KM_PER_DEGREE = 111.2
#: How many earlier readings in its cell a reading may choose its predecessor from.
CANDIDATES = 8
#: Cells start at this many kilometres and grow by this factor.
FIRST_CELL_KM, GROWTH = 0.25, 16


def _links_in_cells(nodes: DataFrame, cell_km: float, shift: float, max_kmh: float, max_gap_s: int) -> DataFrame:
    """``(seq, parent)`` of readings linked within the cells of one grid.

    ``nodes`` lack a predecessor (``starts``) or a successor (``ends``).
    """
    size = cell_km / KM_PER_DEGREE
    band = F.floor(F.col("lat") / size + shift)
    width = size / F.greatest(F.cos(F.radians(F.least(F.abs((band - shift) * size), F.lit(89.0)))), F.lit(0.01))
    # Time is cut too, so that a place that is always busy is not one task.
    cells = [band.alias("y"), F.floor(F.col("lon") / width + shift).alias("x"), F.floor(F.unix_micros("timestamp") / (4e6 * max_gap_s) + shift).alias("t")]
    before = Window.partitionBy("device_id", "y", "x", "t").orderBy("timestamp", "seq").rowsBetween(-CANDIDATES, -1)
    open_end = F.when(F.col("ends"), F.struct("seq", "timestamp", "lat", "lon"))
    pairs = nodes.select("*", *cells).withColumn("p", F.collect_list(open_end).over(before)).where("starts").select("seq", "timestamp", "lat", "lon", F.explode("p").alias("p"))
    gap = seconds_between("timestamp", "p.timestamp")
    km = haversine_km(F.col("p.lat"), F.col("p.lon"), F.col("lat"), F.col("lon"))
    pairs = pairs.select("seq", F.col("p.seq").alias("parent"), F.struct(km.alias("km"), gap.alias("gap")).alias("cost")) \
                 .where((F.col("cost.gap") > 0) & (F.col("cost.gap") <= max_gap_s) & (F.col("cost.km") * 3600 <= max_kmh * F.col("cost.gap")))
    chosen = pairs.groupBy("seq").agg(F.min(F.struct("cost", "parent")).alias("best"))
    return chosen.groupBy("best.parent").agg(F.min(F.struct("best.cost", "seq"))["seq"].alias("seq")).select("seq", "parent")


def stitch_tracks(observations: DataFrame, shared_id: str = "dv-default", max_kmh: float = 250.0,
                  max_gap_s: int = 6 * 3600) -> DataFrame:
    """All rows sent under ``shared_id``, each with the ``track_id`` of its plausible unit track.

    A reading stored twice is one reading.  Readings without a time or position cannot be placed
    and form tracks of their own.
    """
    rows = observations.filter(F.col("device_id") == shared_id).select("seq", "device_id", "timestamp", "lat", "lon")
    located = on_earth(rows)
    point = ["device_id", "timestamp", "lat", "lon"]
    points = located.groupBy(*point).agg(F.min("seq").alias("seq"), F.collect_list("seq").alias("copies")).checkpoint()
    nodes = points.drop("copies").withColumns({"starts": F.lit(True), "ends": F.lit(True)})
    found, cell_km = [], FIRST_CELL_KM
    while cell_km < GROWTH * max_kmh * max_gap_s / 3600:
        for shift in (0.0, 0.5):
            links = _links_in_cells(nodes, cell_km, shift, max_kmh, max_gap_s).checkpoint()
            found.append(links)
            nodes = nodes.join(links.select("seq", F.lit(True).alias("has_parent")), "seq", "left") \
                         .join(links.select(F.col("parent").alias("seq"), F.lit(True).alias("has_child")), "seq", "left") \
                         .withColumns({"starts": F.col("starts") & F.col("has_parent").isNull(), "ends": F.col("ends") & F.col("has_child").isNull()}) \
                         .drop("has_parent", "has_child").where("starts OR ends").checkpoint()
        cell_km *= GROWTH
    chains = components(reduce(DataFrame.union, found).toDF("a", "b")).toDF("seq", "track")
    tracks = points.join(chains, "seq", "left").select(F.explode("copies").alias("seq"), F.coalesce("track", "seq").alias("track"))
    track_id = F.concat_ws("#", F.col("device_id"), F.coalesce("track", "seq").cast("string"))
    return rows.join(tracks, "seq", "left").select("seq", "device_id", "timestamp", "lat", "lon", track_id.alias("track_id"))
