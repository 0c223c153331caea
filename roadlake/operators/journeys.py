"""Journeys rebuilt from delta-encoded steps.

A device's journey is stored as steps ``(seq, device_id, gap_s, dlat, dlon)``: seconds
and degrees moved since the previous step.  A plan gives each device its start time,
origin and destination.  The running sums that turn deltas back into absolute times
and positions are prefix aggregates over ``seq`` within a device, computed with
:func:`roadlake.operators.running.running` so a device with a huge number of steps is
split across tasks instead of landing in one.

Displacements are decimals and are summed exactly as decimals; positions are returned
as doubles in plain degrees (no wrap-around).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.encode import pack_location
from roadlake.functions.geo import haversine_km
from roadlake.operators.running import Running, running

MICROS = 1_000_000


def planned_steps(deltas: DataFrame, plans: DataFrame) -> DataFrame:
    """Steps of devices that have a plan (device ids compared exactly), with the plan columns.

    Plans hold one row per device, so the join adds columns without multiplying rows;
    adaptive execution broadcasts the plan side when it is small and splits a hot device
    on the step side.
    """
    return deltas.join(plans, "device_id", "inner")


def with_running_clock(steps: DataFrame, start: str = "start_at", gap: str = "gap_s") -> DataFrame:
    """Add ``timestamp`` = start + the sum of gaps so far (this row included), exact to the µs.

    NULL gaps add nothing; the time is NULL while every gap so far is NULL.
    """
    out = running(steps, ["device_id"], ["seq"], [Running("_gap_sum", "sum", F.col(gap).cast("bigint"))])
    return out.withColumn(
        "timestamp", F.timestamp_micros(F.unix_micros(F.col(start)) + F.col("_gap_sum") * MICROS)
    ).drop("_gap_sum")


def with_running_position(steps: DataFrame, origin_lat: str = "origin_lat", origin_lon: str = "origin_lon",
                          dlat: str = "dlat", dlon: str = "dlon") -> DataFrame:
    """Add ``lat``/``lon`` = origin + the exact decimal sum of displacements so far.

    The first row is already one step from the origin.  A coordinate is NULL while every
    displacement so far on its axis is NULL.
    """
    out = running(steps, ["device_id"], ["seq"], [
        Running("_dlat_sum", "sum", F.col(dlat)), Running("_dlon_sum", "sum", F.col(dlon))])
    return (out.withColumn("lat", F.col(origin_lat) + F.col("_dlat_sum").cast("double"))
            .withColumn("lon", F.col(origin_lon) + F.col("_dlon_sum").cast("double"))
            .drop("_dlat_sum", "_dlon_sum"))


def with_clock_and_position(steps: DataFrame) -> DataFrame:
    """Running clock and position in one pass, plus the previous position of each step.

    ``prev_lat``/``prev_lon`` are the device's position before this step: the plan's
    origin for the first step, otherwise the previous step's position.  The previous
    position is the running sum without this step, so it comes from the same pass: no
    second scan and no self-join.
    """
    def has(c: str) -> Column:
        return F.col(c).isNotNull().cast("bigint")

    out = running(steps, ["device_id"], ["seq"], [
        Running("_gap_sum", "sum", F.col("gap_s").cast("bigint")),
        Running("_dlat_sum", "sum", F.col("dlat")), Running("_dlon_sum", "sum", F.col("dlon")),
        Running("_dlat_n", "sum", has("dlat")), Running("_dlon_n", "sum", has("dlon")),
        Running("_step", "sum", F.lit(1).cast("bigint"))])

    def before(origin: str, total: str, delta: str, count: str) -> Column:
        # Sum over earlier steps: NULL while no earlier step had a displacement on this axis.
        earlier = F.col(count) - has(delta)
        summed = F.col(total) - F.coalesce(F.col(delta), F.lit(0))
        return (F.when(F.col("_step") == 1, F.col(origin))
                .when(earlier > 0, F.col(origin) + summed.cast("double")))

    return (out.withColumn("timestamp", F.timestamp_micros(F.unix_micros("start_at") + F.col("_gap_sum") * MICROS))
            .withColumn("lat", F.col("origin_lat") + F.col("_dlat_sum").cast("double"))
            .withColumn("lon", F.col("origin_lon") + F.col("_dlon_sum").cast("double"))
            .withColumn("prev_lat", before("origin_lat", "_dlat_sum", "dlat", "_dlat_n"))
            .withColumn("prev_lon", before("origin_lon", "_dlon_sum", "dlon", "_dlon_n"))
            .drop("_gap_sum", "_dlat_sum", "_dlon_sum", "_dlat_n", "_dlon_n", "_step"))


def north_east_arrival(lat: str = "lat", lon: str = "lon", dest_lat: str = "dest_lat",
                       dest_lon: str = "dest_lon") -> Column:
    """The arrival test: at or beyond the destination on both axes (NULL never arrives)."""
    return F.coalesce((F.col(lat) >= F.col(dest_lat)) & (F.col(lon) >= F.col(dest_lon)), F.lit(False))


def first_arrivals(positioned: DataFrame, arrived: Column | None = None) -> DataFrame:
    """Per device, the ``seq`` of its first arriving row (devices that never arrive absent)."""
    arrived = north_east_arrival() if arrived is None else arrived
    return (positioned.filter(arrived).groupBy("device_id")
            .agg(F.min("seq").alias("arrival_seq")))


def until_arrival(positioned: DataFrame, arrived: Column | None = None) -> DataFrame:
    """Keep each device's rows before its first arriving row; drop that row and all later ones.

    ``arrived`` is the arrival predicate (default :func:`north_east_arrival`, which suits
    journeys heading north-east; pass another for other headings).  The first arrival
    per device is a partial aggregate, joined back on the device: no per-device window.
    """
    # The positions feed both the first-arrival aggregate and the cut; materialise them
    # once in the shared checkpoint folder instead of rebuilding them twice.
    positioned = positioned.checkpoint()
    first = first_arrivals(positioned, arrived)
    joined = positioned.join(first, "device_id", "left")
    return joined.filter(F.col("arrival_seq").isNull() | (F.col("seq") < F.col("arrival_seq"))).drop("arrival_seq")


def rebuild_journeys(deltas: DataFrame, plans: DataFrame, arrived: Column | None = None) -> DataFrame:
    """The whole journey job: times and positions rebuilt, each journey cut at arrival."""
    positioned = with_clock_and_position(planned_steps(deltas, plans))
    kept = until_arrival(positioned, arrived)
    return kept.select("seq", "device_id", "timestamp", "lat", "lon",
                       pack_location("lat", "lon").alias("location"))


def arrival_times(deltas: DataFrame, plans: DataFrame) -> DataFrame:
    """Per planned device with steps: whether, at which seq and when it first arrives,
    and how many steps come before."""
    positioned = with_clock_and_position(planned_steps(deltas, plans)).checkpoint()
    arrived = north_east_arrival()
    first = positioned.filter(arrived).groupBy("device_id").agg(
        F.min_by(F.struct("seq", "timestamp"), "seq").alias("first"))
    per_device = positioned.join(first, "device_id", "left").groupBy("device_id").agg(
        F.first("first", ignorenulls=True).alias("first"),
        F.count(F.when(F.col("first").isNull() | (F.col("seq") < F.col("first.seq")), 1)).alias("steps_before"))
    return per_device.select(
        "device_id", F.col("first").isNotNull().alias("arrived"),
        F.col("first.seq").alias("arrival_seq"), F.col("first.timestamp").alias("arrival_time"),
        F.col("steps_before").cast("bigint").alias("steps_before"))


def journey_summary(deltas: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per planned journey over all its steps (not cut at arrival)."""
    positioned = with_clock_and_position(planned_steps(deltas, plans))
    arrived = north_east_arrival()
    return positioned.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum(F.col("gap_s").cast("bigint")).alias("total_gap_s"),
        F.max_by(F.struct("timestamp", "lat", "lon"), "seq").alias("last"),
        F.max(arrived.cast("int")).alias("_arrived"),
    ).select("device_id", "steps", "total_gap_s",
             F.col("last.timestamp").alias("end_time"), F.col("last.lat").alias("final_lat"),
             F.col("last.lon").alias("final_lon"), (F.col("_arrived") == 1).alias("arrived"))


def step_speeds(deltas: DataFrame, plans: DataFrame) -> DataFrame:
    """Distance and speed implied by each rebuilt step."""
    legs = with_clock_and_position(planned_steps(deltas, plans))
    km = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return legs.select("seq", "device_id", km.alias("km"), "gap_s").select(
        "seq", "device_id", "km",
        F.when(F.col("gap_s") != 0, F.col("km") / F.col("gap_s") * 3600).alias("kmh"))


def journey_distance(deltas: DataFrame, plans: DataFrame) -> DataFrame:
    """Great-circle length of each rebuilt journey up to arrival."""
    legs = until_arrival(with_clock_and_position(planned_steps(deltas, plans)))
    km = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return legs.groupBy("device_id").agg(
        F.count(km).alias("legs"), F.coalesce(F.sum(km), F.lit(0.0)).alias("km"))


def clock_anomalies(deltas: DataFrame, too_long_s: int = 600) -> DataFrame:
    """Steps whose gap is missing, zero or negative, or longer than ``too_long_s`` seconds."""
    reason = (F.when(F.col("gap_s").isNull(), "missing")
              .when(F.col("gap_s") <= 0, "zero_or_negative")
              .when(F.col("gap_s") > too_long_s, "too_long"))
    return deltas.select("seq", "device_id", "gap_s", reason.alias("reason")).filter(F.col("reason").isNotNull())


def journey_plan_check(deltas: DataFrame, plans: DataFrame) -> DataFrame:
    """Devices with steps but no plan, and plans with no steps."""
    steps = deltas.groupBy("device_id").agg(F.count(F.lit(1)).alias("steps"))
    no_plan = steps.join(plans.select("device_id"), "device_id", "left_anti").select(
        "device_id", F.lit("no_plan").alias("problem"), "steps")
    no_steps = plans.select("device_id").join(deltas.select("device_id"), "device_id", "left_anti").select(
        "device_id", F.lit("no_steps").alias("problem"), F.lit(0).cast("bigint").alias("steps"))
    return no_plan.unionByName(no_steps)

