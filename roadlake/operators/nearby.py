"""Joining rows that lie close together in place and time.

The sphere is cut into bands of latitude, each band into cells about as wide as they are high, and
time into steps.  Cells are numbered around each band, so they meet at the 180-degree
meridian, and bands near the poles have few.  Every row of the larger table lies in one cell;
a row of the smaller one looks into the few cells that its circle can reach.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import EARTH_RADIUS_KM, haversine_km

_KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180


def on_earth(rows: DataFrame) -> DataFrame:
    """Rows with a ``timestamp`` and a position that exists: ``lat`` in -90..90, ``lon`` in -180..180."""
    return rows.where("timestamp IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")


def _cells_around(band: str, height: float) -> str:
    """How many cells a band has: at its widest they are at most as wide as they are high."""
    return f"cast(ceil(greatest(1, 360 * cos(radians(greatest(0, {band} * {height} - 90, 90 - ({band} + 1) * {height}))) / {height})) AS bigint)"


def cell(km: float, seconds: float) -> Column:
    """The cell (band, x, step) of a row with lat, lon and timestamp.

    Cells are ``km`` high, at most ``km`` wide and ``seconds`` long, so two rows in one cell are
    less than ``seconds`` and at most twice ``km`` apart.
    """
    height = km / _KM_PER_DEGREE
    band = f"cast(floor((lat + 90) / {height}) AS bigint)"
    n = _cells_around(band, height)
    return F.expr(f"struct({band} AS band, pmod(cast(floor((lon + 180) / 360 * {n}) AS bigint), {n}) AS x, "
                  f"cast(floor(unix_micros(timestamp) / {seconds * 1e6}) AS bigint) AS step)")


def _cells_in_reach(km: float, seconds: float, size_km: float, size_s: float) -> Column:
    """All cells of the given size that can hold rows at most ``km`` and ``seconds`` away."""
    height, reach = size_km / _KM_PER_DEGREE, km / _KM_PER_DEGREE * (1 + 1e-9) + 1e-9
    bands = f"sequence(cast(floor((greatest(lat - {reach}, -90) + 90) / {height}) AS bigint), cast(floor((least(lat + {reach}, 90) + 90) / {height}) AS bigint))"
    # How far a circle extends in longitude; one around a pole takes in all of them.
    extent = f"if(abs(lat) + {reach} >= 90, 180, degrees(asin(least(1, sin(radians({reach})) / cos(radians(lat))))) + 1e-9)"
    n = _cells_around("b", height)
    first, last = (f"cast(floor((lon {sign} {extent} + 180) / 360 * {n}) AS bigint)" for sign in "-+")
    around = f"transform(sequence({first}, least({last}, {first} + {n} - 1)), x -> struct(b AS band, pmod(x, {n}) AS x))"
    steps = f"sequence(cast(floor((unix_micros(timestamp) - {seconds * 1e6}) / {size_s * 1e6}) AS bigint), cast(floor((unix_micros(timestamp) + {seconds * 1e6}) / {size_s * 1e6}) AS bigint))"
    return F.expr(f"flatten(transform(flatten(transform({bands}, b -> {around})), c -> transform({steps}, s -> struct(c.band AS band, c.x AS x, s AS step))))")


def near_join(few: DataFrame, many: DataFrame, km: float, seconds: float, on: list[str] | None = None) -> DataFrame:
    """Pairs of rows at most ``km`` (great circle) and ``seconds`` apart, with their distance ``km``.

    Both tables have ``timestamp``, ``lat`` and ``lon`` on earth; columns named in ``on`` have to be equal
    and not NULL.  The result has structs ``a`` (from ``few``) and ``b`` (from ``many``).  ``few`` is
    copied into up to a few cells per row, ``many`` is not.
    """
    on = on or []
    size_km, size_s = 2 * km, 2 * seconds
    a = few.select(*on, F.explode(_cells_in_reach(km, seconds, size_km, size_s)).alias("cell"), F.struct(*few.columns).alias("a"))
    b = many.select(*on, cell(size_km, size_s).alias("cell"), F.struct(*many.columns).alias("b"))
    apart = F.abs(F.unix_micros("a.timestamp") - F.unix_micros("b.timestamp"))
    distance = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    return a.join(b, [*on, "cell"]).where((apart <= round(seconds * 1e6)) & (distance <= km)).select("a", "b", distance.alias("km"))
