"""What vehicles did over time: regular tracks, hours in use, and trips between areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.operators.stats import device_sessions, sessions

_MINUTE, _DAY = 60_000_000, 86_400_000_000


def _whole(micros: Column, unit: int) -> Column:
    """How many whole units ``micros`` holds, exact also before 1970."""
    return ((micros - F.pmod(micros, F.lit(unit))) / unit).cast("bigint")


def minute_tracks(records: DataFrame, gap_s: int = 600) -> DataFrame:
    """One position per device and whole UTC minute, between points at most ``gap_s`` apart.

    ``records`` has device_id, timestamp, lat and lon; rows that lack one are left out.  Records
    of a device at one time form a point at their mean position.  Between two points the position
    changes evenly with time; longer gaps stay empty.  A point on a whole minute counts by itself.

    Each device's time is cut into slices, so a device with very many records is spread over
    tasks.  A slice also sees the points just after it, one of which may follow its last point.
    """
    known = records.where("device_id IS NOT NULL AND timestamp IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
    points = known.groupBy("device_id", F.unix_micros("timestamp").alias("t")).agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    gap = gap_s * 1_000_000
    length = 6 * gap
    own = _whole(F.col("t"), length)
    slices = F.when(F.col("t") - own * length <= gap, F.array(own, own - 1)).otherwise(F.array(own))
    seen = points.withColumn("own", own).withColumn("slice", F.explode(slices))
    following = F.lead(F.struct("t", "lat", "lon")).over(Window.partitionBy("device_id", "slice").orderBy("t"))
    steps = seen.withColumn("next", following).where("own = slice").withColumn("next", F.when(F.col("next.t") - F.col("t") <= gap, F.col("next")))
    # A point stands for the whole minutes from its own time to just before the next point.
    first = _whole(F.col("t") + _MINUTE - 1, _MINUTE)
    last = F.coalesce(_whole(F.col("next.t") - 1, _MINUTE), _whole(F.col("t"), _MINUTE))
    minutes = steps.withColumns({"first": first, "last": last}).where("first <= last").withColumn("m", F.explode(F.sequence("first", "last")))
    share = F.coalesce((F.col("m") * _MINUTE - F.col("t")) / (F.col("next.t") - F.col("t")), F.lit(0.0))
    between = lambda c: (F.col(c) + F.coalesce(F.col(f"next.{c}") - F.col(c), F.lit(0.0)) * share).alias(c)
    return minutes.select("device_id", F.timestamp_micros(F.col("m") * _MINUTE).alias("minute"), between("lat"), between("lon"))


def utilisation_daily(vehicle: DataFrame, gap_s: int = 600) -> DataFrame:
    """Minutes in active sessions and minutes idle per device and UTC day.

    Sessions are those of :func:`roadlake.operators.stats.device_sessions`; one across midnight is
    split between its days.  Every day from a device's first session to its last is there.
    """
    spans = device_sessions(vehicle, gap_s).select("device_id", F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end")) \
        .withColumns({"first": _whole(F.col("start"), _DAY), "last": _whole(F.col("end") - 1, _DAY)}).checkpoint()
    pieces = spans.withColumn("day", F.explode(F.sequence("first", "last")))
    active = F.least("end", (F.col("day") + 1) * _DAY) - F.greatest("start", F.col("day") * _DAY)
    every = spans.groupBy("device_id").agg(F.explode(F.sequence(F.min("first"), F.max("last"))).alias("day")).withColumn("active", F.lit(0))
    days = pieces.select("device_id", "day", active.alias("active")).union(every).groupBy("device_id", "day").agg(F.sum("active").alias("active"))
    minutes = F.col("active") / float(_MINUTE)
    return days.select("device_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), minutes.alias("active_minutes"), (1440 - minutes).alias("idle_minutes"))


def _cell(degrees: Column) -> Column:
    return F.floor(degrees * 10).cast("bigint")


def trip_flows(vehicle: DataFrame, gap_s: int = 600) -> DataFrame:
    """Trips between cells of 0.1 degrees: how many, by how many devices, and their mean duration.

    ``vehicle`` has device_id, timestamp, lat and lon.  A trip is an activity session.  It starts at its
    earliest record with a position (of several at one time, the lowest) and ends at the latest (the
    highest); trips without any are left out.  Its duration runs from its first to its last record.
    """
    located = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("timestamp", "lat", "lon"))
    trips = sessions(vehicle, gap_s, least={"origin": located}, most={"destination": located}).where("origin IS NOT NULL")
    cells = {"from_y": "origin.lat", "from_x": "origin.lon", "to_y": "destination.lat", "to_x": "destination.lon"}
    minutes = (F.unix_micros("last_time") - F.unix_micros("first_time")) / float(_MINUTE)
    return trips.groupBy(*(_cell(F.col(c)).alias(name) for name, c in cells.items())).agg(
        F.count("*").alias("trips"), F.countDistinct("device_id").alias("devices"), F.avg(minutes).alias("avg_minutes"))
