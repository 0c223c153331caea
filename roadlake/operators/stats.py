"""Analytics over decoded feed records.

Aggregations are algebraic wherever the question allows (count, sum, min, max, avg,
HyperLogLog, quantile sketches), so Spark combines partial results map-side and a hot
device or topic never gathers its rows in one task.  Per-row results that need a
group statistic (outliers, lifecycles) aggregate first and join the small per-group
table back instead of sorting each group through a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.decode import unpack_location
from roadlake.functions.time import minutes_between, seconds_between, utc_date, utc_hour
from roadlake.operators.running import MAX_CHUNKS, Running, chunk_bounds, chunk_of, running


def valid(c: str | Column) -> Column:
    """The reading where it is neither NULL nor NaN, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def speed_stats_per_device_day(vehicle: DataFrame) -> DataFrame:
    """Daily speed statistics per device; NaN and NULL speeds are left out of min/avg/max."""
    rows = vehicle.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    speed = valid("speed")
    return rows.groupBy("device_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.min(speed).alias("min_speed"),
        F.avg(speed).alias("avg_speed"), F.max(speed).alias("max_speed"))


def speed_gap(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """GPS speed against the vehicle's own speed at the same device and tick."""
    v = vehicle.select("device_id", "timestamp", valid("speed").alias("v_speed")).filter(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("v_speed").isNotNull())
    g = gps.select("device_id", "timestamp", valid("speed").alias("g_speed")).filter(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("g_speed").isNotNull())
    gap = F.abs(F.col("g_speed") - F.col("v_speed"))
    return v.join(g, ["device_id", "timestamp"]).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(gap).alias("mean_abs_gap"), F.max(gap).alias("max_abs_gap"))


def incident_counts_rollup(emergency: DataFrame) -> DataFrame:
    """Reports and distinct incidents per (type, status), per type, and in total."""
    rolled = emergency.rollup("type", "status").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("reports"),
        F.countDistinct("incident_id").alias("incidents"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "type", "status", "reports", "incidents")


def incident_lifecycle(emergency: DataFrame) -> DataFrame:
    """Per incident: first active report, first resolution at or after it, minutes open,
    and whether it was reported active again after that resolution."""
    # Read twice (opening times, then the join back): materialise the three columns once.
    rows = emergency.filter(F.col("incident_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "incident_id", "timestamp", "status").checkpoint()
    active = F.col("status") == "Active"
    opened = rows.groupBy("incident_id").agg(F.min(F.when(active, F.col("timestamp"))).alias("opened"))
    resolved_at = F.when((F.col("status") == "Resolved") & (F.col("timestamp") >= F.col("opened")), F.col("timestamp"))
    per = rows.join(opened, "incident_id").groupBy("incident_id").agg(
        F.first("opened").alias("opened"), F.min(resolved_at).alias("resolved"),
        F.max(F.when(active, F.col("timestamp"))).alias("_last_active"))
    return per.select(
        "incident_id", "opened", "resolved",
        minutes_between("resolved", "opened").alias("open_minutes"),
        F.coalesce(F.col("_last_active") > F.col("resolved"), F.lit(False)).alias("reopened"))


def air_quality_grid_hourly(weather: DataFrame) -> DataFrame:
    """Hourly air quality on a 0.1-degree grid."""
    lat, lon = unpack_location(F.col("location"))
    cells = weather.filter(F.col("timestamp").isNotNull()).select(
        utc_hour("timestamp").alias("hour"), lat.alias("lat"), lon.alias("lon"), "air_quality_index").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return cells.groupBy("hour", F.floor(F.col("lat") * 10).cast("bigint").alias("cell_y"),
                         F.floor(F.col("lon") * 10).cast("bigint").alias("cell_x")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(valid("air_quality_index")).alias("avg_aqi"))


def top_devices(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most records; ties by device id in binary order.

    Counting is a partial aggregate; the top ``k`` is a bounded take-ordered per partition.
    """
    counts = records.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.desc("records"), F.asc("device_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc("device_id")))
    return top.select(rank.cast("int").alias("rank"), "device_id", "records")


def nearest_rank_percentiles(df: DataFrame, group: list[str], value: str,
                             quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles: the value at position ceil(q * n) in ascending order.

    Values are ranked with a running count in balanced range chunks, and the few rows at
    the wanted ranks are picked out; no group is ever gathered into one task.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*group, value)
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running(rows, group, [value], [Running("_rank", "sum", F.lit(1))])
    picked = ranked.join(counts, group)
    aggs = [F.max(F.when(F.col("_rank") == F.ceil(F.col("_n") * q), F.col(value))).alias(name)
            for name, q in quantiles.items()]
    wanted = F.lit(False)
    for q in quantiles.values():
        wanted = wanted | (F.col("_rank") == F.ceil(F.col("_n") * q))
    return picked.filter(wanted).groupBy(*group).agg(*aggs)


def broker_delays(records: DataFrame) -> DataFrame:
    """Broker append time minus event time, in seconds, for rows with an event time."""
    return records.filter(F.col("timestamp").isNotNull()).select(
        "topic", F.col("msg_timestamp").alias("broker_time"),
        seconds_between("msg_timestamp", "timestamp").alias("delay_s"))


def latency_stats(delays: DataFrame) -> DataFrame:
    """Per topic: messages, min, exact nearest-rank p50 and p99, and max of the delay."""
    basic = delays.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), F.min("delay_s").alias("min_s"),
                                        F.max("delay_s").alias("max_s"))
    pct = nearest_rank_percentiles(delays, ["topic"], "delay_s", {"p50_s": 0.5, "p99_s": 0.99})
    return basic.join(pct, "topic").select("topic", "messages", "min_s", "p50_s", "p99_s", "max_s")


def approx_latency_quantiles(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic and broker day: exact message count and sketch-based delay percentiles.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges sketches
    map-side, so it runs over the full history in one pass; rank error <= n / accuracy.
    """
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy)
    return delays.groupBy("topic", utc_date("broker_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "topic", "day", "messages", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"),
        F.col("_q")[2].alias("p99_s"))


def approx_speed_quantiles(vehicle: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per device: speeds counted exactly, median and 90th percentile from a quantile sketch."""
    rows = vehicle.filter(F.col("device_id").isNotNull()).select("device_id", valid("speed").alias("speed")).filter(
        F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "device_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_devices_hourly(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per topic and UTC hour (HyperLogLog++, mergeable map-side)."""
    rows = records.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("topic", utc_hour("timestamp").alias("hour")).agg(
        F.approx_count_distinct("device_id", rsd).alias("devices_est"))


def heavy_hitters(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all records, with their record counts.

    Counts are exact partial aggregates, materialised once; the total is their sum, one
    scalar.
    """
    counts = (records.filter(F.col("device_id").isNotNull()).groupBy("device_id")
              .agg(F.count(F.lit(1)).alias("records_est")).checkpoint())
    total = counts.agg(F.sum("records_est")).first()[0] or 0
    return counts.filter(F.col("records_est") >= F.lit(share * total))


def camera_activity(traffic: DataFrame) -> DataFrame:
    """Per camera: records, distinct devices, first and last seen, snapshot sizes in characters."""
    size = F.length("snapshot")
    return traffic.filter(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("device_id").alias("devices"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.avg(size).alias("avg_snapshot_chars"), F.max(size).cast("int").alias("max_snapshot_chars"))


def speed_outliers(vehicle: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Vehicle speed readings more than ``z_limit`` population standard deviations from the
    device's mean.  Per-device moments are a partial aggregate joined back to the readings."""
    rows = vehicle.filter(F.col("device_id").isNotNull()).select(
        "id", "device_id", "timestamp", valid("speed").alias("speed")).filter(F.col("speed").isNotNull()).checkpoint()
    moments = rows.groupBy("device_id").agg(F.avg("speed").alias("mean_speed"),
                                            F.stddev_pop("speed").alias("stddev_speed"))
    z = (F.col("speed") - F.col("mean_speed")) / F.col("stddev_speed")
    return (rows.join(moments, "device_id").filter(F.col("stddev_speed") > 0)
            .filter(F.abs(F.col("speed") - F.col("mean_speed")) > z_limit * F.col("stddev_speed"))
            .select("id", "device_id", "timestamp", "speed", "mean_speed", "stddev_speed", z.alias("z")))


def fleet_mix_daily(vehicle: DataFrame) -> DataFrame:
    """Records and distinct devices per UTC day, make and fuel type (NULL is a group)."""
    return vehicle.filter(F.col("timestamp").isNotNull()).groupBy(
        utc_date("timestamp").alias("day"), "make", "fuel_type").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("device_id").alias("devices"))


def device_inventory(records: DataFrame, vehicle_topic: str = "vehicle_data") -> DataFrame:
    """Per device: first and last seen over all feeds, feeds used, latest vehicle attributes.

    ``records`` carries every feed's rows with ``topic, device_id, timestamp, id`` and the
    vehicle attributes ``make, model, year`` (NULL on other feeds).  The latest vehicle
    record is the one with the greatest time, ties to the smallest id.
    """
    rows = records.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    is_vehicle = F.col("topic") == vehicle_topic
    order = F.struct((-F.unix_micros("timestamp")).alias("t"), F.col("id").isNull().alias("n"), F.col("id").alias("i"))
    agg = rows.groupBy("device_id").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.countDistinct("topic").cast("int").alias("feeds"),
        F.min_by(F.struct("make", "model", "year"), F.when(is_vehicle, order)).alias("_latest"))
    return agg.select("device_id", "first_seen", "last_seen", "feeds", F.col("_latest.make").alias("make"),
                      F.col("_latest.model").alias("model"), F.col("_latest.year").alias("year"))


def sessions(vehicle: DataFrame, gap_s: int, chunks: int | None = None, least: dict[str, Column] | None = None, most: dict[str, Column] | None = None) -> DataFrame:
    """Sessions per device with their first and last record (time and location).

    Sessions are found in two levels so a busy device is never sorted in one task:
    first inside contiguous time chunks (bounds from one quantile sketch), then the far
    smaller table of chunk-local sessions is merged per device across chunk boundaries.
    Records at the same time are ordered by record id.  Only ``device_id`` and
    ``timestamp`` are required; ``id`` and ``location`` are used when present.  ``least`` and
    ``most`` add the smallest and greatest value of other expressions in each session.
    """
    least, most = least or {}, most or {}
    extremes = [*((F.min, name) for name in least), *((F.max, name) for name in most)]
    optional = [(F.col(c) if c in vehicle.columns else F.lit(None).cast("string")).alias(c) for c in ("id", "location")]
    rows = vehicle.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "device_id", "timestamp", *optional, *(c.alias(name) for name, c in {**least, **most}.items())).checkpoint()
    n = min(chunks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_CHUNKS)
    bounds = chunk_bounds(rows, "timestamp", n)
    rows = rows.withColumn("_chunk", chunk_of(rows, "timestamp", bounds))
    in_chunk = Window.partitionBy("device_id", "_chunk").orderBy("timestamp")
    gap = seconds_between(F.col("timestamp"), F.lag("timestamp").over(in_chunk))
    starts = rows.withColumn("_new", F.when(gap.isNull() | (gap > gap_s), 1).otherwise(0))
    starts = starts.withColumn("_sid", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    order = F.struct("timestamp", F.col("id").isNull(), "id")
    local = starts.groupBy("device_id", "_chunk", "_sid").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.min_by("location", order).alias("_first_loc"), F.max_by("location", order).alias("_last_loc"), *(f(name).alias(name) for f, name in extremes))
    by_device = Window.partitionBy("device_id").orderBy("_first")
    joins = seconds_between(F.col("_first"), F.lag("_last").over(by_device))
    merged = local.withColumn("_new", F.when(joins.isNull() | (joins > gap_s), 1).otherwise(0))
    merged = merged.withColumn("_gid", F.sum("_new").over(by_device.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy("device_id", "_gid").agg(
        F.min("_first").alias("first_time"), F.max("_last").alias("last_time"),
        F.sum("_n").cast("bigint").alias("records"),
        F.min_by("_first_loc", "_first").alias("first_location"), F.max_by("_last_loc", "_last").alias("last_location"),
        *(f(name).alias(name) for f, name in extremes))


def device_sessions(vehicle: DataFrame, gap_s: int = 600, chunks: int | None = None) -> DataFrame:
    """Activity sessions per device: a new session starts where the time since the
    device's previous record exceeds ``gap_s``; a session ends ``gap_s`` after its last
    record.  Computed in two levels (time chunks, then per device) by :func:`sessions`.
    """
    found = sessions(vehicle, gap_s, chunks)
    return found.select("device_id", F.col("first_time").alias("session_start"),
                           F.timestamp_micros(F.unix_micros("last_time") + gap_s * 1_000_000).alias("session_end"),
                           "records")


def device_idle_periods(vehicle: DataFrame, gap_s: int = 600, idle_s: int = 3600,
                        chunks: int | None = None) -> DataFrame:
    """Per device, the silences between activity sessions longer than ``idle_s``: from the
    last record of one session to the first record of the next, with where the device
    stopped and where it started again.  Only the session table (far smaller than the
    records) is ordered per device."""
    found = sessions(vehicle, gap_s, chunks)
    by_device = Window.partitionBy("device_id").orderBy("first_time")
    paired = found.select(
        "device_id", F.lag("last_time").over(by_device).alias("idle_from"), F.col("first_time").alias("idle_until"),
        F.lag("last_location").over(by_device).alias("stopped_at"), F.col("first_location").alias("restarted_at"))
    idle = seconds_between("idle_until", "idle_from")
    return paired.filter(F.col("idle_from").isNotNull() & (idle > idle_s)).select(
        "device_id", "idle_from", "idle_until", minutes_between("idle_until", "idle_from").alias("idle_minutes"),
        "stopped_at", "restarted_at")


def sliding_weather_stats(weather: DataFrame, length: str = "10 minutes", every: str = "5 minutes") -> DataFrame:
    """Weather statistics per condition in windows of ``length`` starting every ``every``."""
    rows = weather.filter(F.col("timestamp").isNotNull())
    w = rows.groupBy(F.window("timestamp", length, every).alias("w"), "weather_condition").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"),
        F.max("air_quality_index").alias("max_aqi"))
    return w.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "weather_condition", "readings", "avg_temperature", "max_aqi")


# Columns each feed contributes to a reassembled tick: output name -> record column.
TICK_COLUMNS = {
    "vehicle": {"vehicle_location": "location", "speed": "speed"},
    "gps": {"gps_speed": "speed", "vehicle_type": "vehicle_type"},
    "traffic": {"camera_id": "camera_id"},
    "weather": {"temperature": "temperature", "weather_condition": "weather_condition",
                "air_quality_index": "air_quality_index"},
    "emergency": {"incident_id": "incident_id", "type": "type", "status": "status"},
}


def tick_reassembly(records: DataFrame, topics: dict[str, str]) -> DataFrame:
    """One wide row per (device, tick) from the five feeds' records.

    ``records`` holds every feed's decoded rows in one table with their ``topic`` (one
    scan, one parse per message); ``topics`` maps feed name to topic.  Rows are grouped
    once by (device, tick); each feed's columns come from its record with the smallest
    id at that tick (``min_by`` is a partial aggregate, no join per feed).  A record
    without an id is used only when the feed has no other record at the tick.
    """
    rows = records.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    order = F.struct(F.col("id").isNull().alias("n"), F.col("id").alias("i"))
    ticks = rows.groupBy("device_id", "timestamp").agg(*[
        F.min_by(F.struct(*[F.col(src).alias(name) for name, src in cols.items()]),
                 F.when(F.col("topic") == topics[feed], order)).alias(f"_{feed}")
        for feed, cols in TICK_COLUMNS.items()])
    lat, lon = unpack_location(F.col("_vehicle.vehicle_location"))
    picked = [F.col(f"_{feed}.{name}").alias(name) for feed, cols in TICK_COLUMNS.items()
              for name in cols if name != "vehicle_location"]
    return ticks.select("device_id", "timestamp", lat.alias("lat"), lon.alias("lon"), *picked)


def device_feed_coverage(records: DataFrame, topics: dict[str, str]) -> DataFrame:
    """Per device and UTC day: ticks, ticks with all feeds, and ticks per feed.

    ``records`` has ``topic, device_id, timestamp``; ``topics`` maps feed name to topic.
    """
    rows = records.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    flags = [F.max((F.col("topic") == t).cast("int")).alias(f) for f, t in topics.items()]
    ticks = rows.groupBy("device_id", "timestamp").agg(*flags)
    complete = F.lit(True)
    for f in topics:
        complete = complete & (F.col(f) == 1)
    return ticks.groupBy("device_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count(F.when(complete, 1)).alias("complete"),
        *[F.sum(f).cast("bigint").alias(f) for f in topics])


def utc_hour_of_day(ts: str) -> Column:
    """The UTC hour of day (0 to 23) of a timestamp, whatever the session zone."""
    return F.floor(F.pmod(F.unix_micros(F.col(ts)), F.lit(86_400_000_000)) / 3_600_000_000).cast("int")


def speed_profile_by_hour(vehicle: DataFrame) -> DataFrame:
    """Per device and UTC hour of day: readings with a speed, mean speed and exact
    nearest-rank median and 90th percentile (NULL and NaN speeds left out), to spot
    congestion patterns across days.  The readings are materialised once (checkpoint),
    since the counts and the ranks both read them."""
    rows = vehicle.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "device_id", utc_hour_of_day("timestamp").alias("hour_of_day"), valid("speed").alias("speed")).filter(
        F.col("speed").isNotNull()).checkpoint()
    basic = rows.groupBy("device_id", "hour_of_day").agg(F.count(F.lit(1)).alias("readings"),
                                                         F.avg("speed").alias("avg_speed"))
    pct = nearest_rank_percentiles(rows, ["device_id", "hour_of_day"], "speed", {"p50_speed": 0.5, "p90_speed": 0.9})
    return basic.join(pct, ["device_id", "hour_of_day"]).select(
        "device_id", "hour_of_day", "readings", "avg_speed", "p50_speed", "p90_speed")


def incident_hotspots(emergency: DataFrame) -> DataFrame:
    """Incident reports per UTC day and 0.1-degree cell: reports, distinct incidents and
    the share of all reports that say the incident is still active (a report without a
    status does not)."""
    lat, lon = unpack_location(F.col("location"))
    rows = emergency.filter(F.col("timestamp").isNotNull()).select(
        utc_date("timestamp").alias("day"), lat.alias("lat"), lon.alias("lon"), "incident_id", "status").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return rows.groupBy("day", F.floor(F.col("lat") * 10).cast("bigint").alias("cell_y"),
                        F.floor(F.col("lon") * 10).cast("bigint").alias("cell_x")).agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("incident_id").alias("incidents"),
        F.avg(F.coalesce(F.col("status") == "Active", F.lit(False)).cast("double")).alias("active_share"))


def incident_response_times(emergency: DataFrame) -> DataFrame:
    """Per incident type and UTC day of opening: incidents opened, how many were resolved,
    and the exact nearest-rank median and 90th percentile of minutes open.

    An incident's type is the type of its earliest report (ties: smallest record id);
    opening and resolution follow :func:`incident_lifecycle`.
    """
    rows = emergency.filter(F.col("incident_id").isNotNull() & F.col("timestamp").isNotNull())
    order = F.struct(F.unix_micros("timestamp").alias("t"), F.col("id").isNull().alias("n"), F.col("id").alias("i"))
    kinds = rows.groupBy("incident_id").agg(F.min_by("type", order).alias("type"))
    life = incident_lifecycle(emergency).filter(F.col("opened").isNotNull()).join(kinds, "incident_id")
    # Counted and ranked separately: materialise the per-incident rows once.
    life = life.withColumn("day", utc_date("opened")).checkpoint()
    counts = life.groupBy("type", "day").agg(F.count(F.lit(1)).alias("opened"),
                                             F.count("resolved").alias("resolved"))
    pct = nearest_rank_percentiles(life, ["type", "day"], "open_minutes",
                                   {"p50_minutes": 0.5, "p90_minutes": 0.9})
    return counts.join(pct, ["type", "day"], "left").select(
        "type", "day", "opened", "resolved", "p50_minutes", "p90_minutes")
