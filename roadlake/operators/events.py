"""What happened around reported incidents: reports of one event, and vehicles close by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import haversine_km
from roadlake.operators.components import components
from roadlake.operators.nearby import cell, near_join, on_earth


def _summed(reports: DataFrame) -> DataFrame:
    """Reports summed up by type, parent and tile: one incident, the middle in place and time,
    the distance ``radius`` from there to the farthest report, and the first and last time."""
    mid = lambda c: ((F.min(c) + F.max(c)) / 2).alias(c)
    t = F.unix_micros("timestamp")
    tiles = reports.groupBy("type", "parent", "tile").agg(
        F.min("incident_id").alias("incident"), mid("lat"), mid("lon"), *(f(c).alias(f"{name}_{c}") for c in ("lat", "lon") for name, f in (("min", F.min), ("max", F.max))),
        F.min(t).alias("first"), F.max(t).alias("last"))
    corners = [haversine_km(F.col("lat"), F.col("lon"), F.col(f"{y}_lat"), F.col(f"{x}_lon")) for y in ("min", "max") for x in ("min", "max")]
    point = (F.col("min_lat") == F.col("max_lat")) & (F.col("min_lon") == F.col("max_lon"))
    return tiles.select("type", "parent", "tile", "incident", "lat", "lon", "first", "last", F.when(point, 0.0).otherwise(F.greatest(*corners) + 1e-6).alias("radius"),
                        F.timestamp_micros(F.expr("(first + last) div 2")).alias("timestamp"))


def _settled(pairs: DataFrame, km: float, micros: int) -> DataFrame:
    """Pairs of tiles (a, b) of which some reports may be close enough, and whether all are."""
    apart = F.greatest(F.col("a.first") - F.col("b.last"), F.col("b.first") - F.col("a.last"), F.lit(0))
    most = F.greatest(F.col("a.last") - F.col("b.first"), F.col("b.last") - F.col("a.first"))
    distance = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    slack = F.col("a.radius") + F.col("b.radius")
    return pairs.where((apart <= micros) & (distance - slack <= km)).select(
        F.col("a.type").alias("type"), F.col("a.tile").alias("tile_a"), F.col("b.tile").alias("tile_b"), F.col("a.incident").alias("a"), F.col("b.incident").alias("b"),
        ((most <= micros) & (distance + slack <= km)).alias("sure")).checkpoint()


def link_incidents(reports: DataFrame, km: float = 1.0, seconds: float = 900.0) -> DataFrame:
    """Group incidents reported close together into events.

    ``reports`` has incident_id, type, timestamp, lat and lon.  Two incidents are linked if
    a report of each has the same type and they lie at most ``km`` and ``seconds`` apart; links
    chain.  Returns incident_id, event_id (the smallest incident_id of the event) and incidents (how
    many it has).  Reports without a type, time or position link nothing.

    A busy place does not pair its reports.  They are summed up in tiles so small that all reports
    of a tile, and of two adjacent ones, are linked.  Two tiles about as far apart as the limit are
    looked at in smaller tiles, and at last report by report, while nothing else links them.
    """
    ids = reports.where("incident_id IS NOT NULL").select("incident_id").distinct()
    micros = round(seconds * 1e6)
    placed = on_earth(reports.where("incident_id IS NOT NULL AND type IS NOT NULL")) \
        .select("incident_id", "type", "timestamp", "lat", F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon")).alias("lon")).distinct()
    placed = placed.withColumns({"large": cell(km / 3, seconds / 2), "small": cell(km / 24, seconds / 16), "own": F.struct("timestamp", "lat", "lon")}).checkpoint()
    tiles = _summed(placed.withColumns({"parent": F.lit(0), "tile": F.col("large")})).checkpoint()
    pairs = _settled(near_join(tiles, tiles, 2 * km, 2 * seconds, ["type"]).where("a.tile < b.tile"), km, micros)
    links = placed.join(tiles.select("type", F.col("tile").alias("large"), F.col("incident").alias("b")), ["type", "large"]).select(F.col("incident_id").alias("a"), "b")
    events = components(links.union(pairs.where("sure").select("a", "b"))).checkpoint()
    for parent, tile in (("large", "small"), ("small", "own")):
        event_of = lambda node: events.select(F.col("node").alias(node), F.col("component").alias(f"event_{node}"))
        event = lambda node: F.coalesce(f"event_{node}", node)
        unsure = pairs.where("NOT sure").join(event_of("a"), "a", "left").join(event_of("b"), "b", "left").where(event("a") != event("b")) \
                      .select("type", "tile_a", "tile_b").checkpoint()
        if unsure.isEmpty():
            break
        parts = _summed(placed.withColumns({"parent": F.col(parent), "tile": F.col(tile)}))
        side = lambda s: parts.select("type", F.col("parent").alias(f"tile_{s}"), F.struct(*parts.columns).alias(s))
        pairs = _settled(unsure.join(side("a"), ["type", "tile_a"]).join(side("b"), ["type", "tile_b"]), km, micros)
        events = components(events.toDF("a", "b").union(pairs.where("sure").select("a", "b"))).checkpoint()
    grouped = ids.join(events.withColumnRenamed("node", "incident_id"), "incident_id", "left").select("incident_id", F.coalesce("component", "incident_id").alias("event_id"))
    return grouped.join(grouped.groupBy("event_id").agg(F.count("*").alias("incidents")), "event_id").select("incident_id", "event_id", "incidents")


def vehicles_near(vehicles: DataFrame, reports: DataFrame, km: float = 5.0, seconds: float = 600.0) -> DataFrame:
    """The devices of ``vehicles`` that were close to each incident of ``reports`` at the time.

    A vehicle record (device_id, timestamp, lat, lon) is near a report (incident_id, timestamp,
    lat, lon) at most ``km`` and ``seconds`` away from it.  Returns incident_id, device_id, closest_m,
    first_near and last_near: the least distance in metres and the times of the first and last
    such record.  Rows without an id, time or position are left out.
    """
    here = on_earth(vehicles.where("device_id IS NOT NULL")).select("device_id", "timestamp", "lat", "lon").distinct()
    there = on_earth(reports.where("incident_id IS NOT NULL")).select("incident_id", "timestamp", "lat", "lon").distinct()
    seen: Column = F.col("b.timestamp")
    return near_join(there, here, km, seconds).groupBy("a.incident_id", "b.device_id").agg(
        F.round(F.min("km") * 1000).cast("bigint").alias("closest_m"), F.min(seen).alias("first_near"), F.max(seen).alias("last_near"))
