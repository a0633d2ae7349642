"""Instants, local wall-clock time and calendar parts.

Stored instants are UTC ``TIMESTAMP`` values.  Listeners live at a fixed
offset (UTC+7 by default, no daylight saving); local time is a
``TIMESTAMP_NTZ`` wall clock, and every calendar and period rule uses it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 7

# Accepted shape of a played_at text: date, 'T', time, an optional fraction of
# one to six digits, then 'Z' or a +HH:MM / -HH:MM offset.
PLAYED_AT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_played_at(text: Column | str) -> Column:
    """ISO-8601 text to a UTC instant; NULL for any other shape or an
    impossible date or time (``2025-06-31``, hour 25, epoch digits, ...)."""
    t = _col(text)
    return F.when(t.rlike(PLAYED_AT_PATTERN), t.try_cast("timestamp"))


def _wall_clock(ts: Column | str, offset_hours: int) -> Column:
    """Wall clock of an instant at a fixed offset, from its microseconds alone,
    so that the session zone and its clock changes have no part in it."""
    seconds = (F.unix_micros(_col(ts).cast("timestamp")) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(int(offset_hours)), F.lit(0), seconds))


def to_local_time(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """UTC instant to the wall clock at a fixed offset, as ``TIMESTAMP_NTZ``.
    """
    return _wall_clock(ts, offset_hours)


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return _wall_clock(ts, 0)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(utc_wall_clock(ts))


def played_date(local_ts: Column | str) -> Column:
    """Calendar date of a local wall-clock time."""
    return F.to_date(_col(local_ts))


def calendar_parts(local_ts: Column | str) -> dict[str, Column]:
    """Hour 0-23, day of month, month, and weekday with Sunday 0 .. Saturday 6."""
    c = _col(local_ts)
    return {
        "played_hour": F.hour(c).cast("int"),
        "played_day": F.dayofmonth(c).cast("int"),
        "played_month": F.month(c).cast("int"),
        "played_dayofweek": (F.dayofweek(c) - 1).cast("int"),
    }


def day_type(dayofweek: Column | str) -> Column:
    """'Weekend' for weekday 0 (Sunday) or 6 (Saturday), else 'Weekday'."""
    return F.when(_col(dayofweek).isin(0, 6), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def epoch_millis(ts: Column | str) -> Column:
    """Instant to whole milliseconds since the epoch, truncated."""
    return F.unix_millis(_col(ts))


def from_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds back to an instant."""
    return F.timestamp_millis(_col(ms))


def local_date_bounds_utc(first: dt.date, last: dt.date,
                          offset_hours: int = LOCAL_OFFSET_HOURS) -> tuple[dt.datetime, dt.datetime]:
    """UTC half-open range ``[lo, hi)`` of the local dates ``first..last``.

    Filtering stored instants with these literals, instead of filtering a
    shifted expression, lets the predicate reach the parquet scan.
    """
    shift = dt.timedelta(hours=offset_hours)
    lo = dt.datetime.combine(first, dt.time(0), tzinfo=dt.timezone.utc) - shift
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc) - shift
    return lo, hi
