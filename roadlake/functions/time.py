"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def _truncate(ts: Column, step: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    return _truncate(_col(ts), _MICROS_PER_HOUR)


def utc_minute(ts: Column | str) -> Column:
    """A timestamp truncated to the start of its UTC minute."""
    return _truncate(_col(ts), _MICROS_PER_MINUTE)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in minutes, from the microsecond difference in one division."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(60_000_000.0)
