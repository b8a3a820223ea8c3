"""Time helpers for the bus tables' zone-less timestamps.

Landed times are UTC wall-clock values stored as ``TIMESTAMP_NTZ``.  All
arithmetic here stays in that type, so results never depend on the session
time zone: microsecond differences from the epoch, NTZ literals, and day and
hour truncation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def _text(value: dt.datetime | str) -> str:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    return str(value)


def utc_micros(value: dt.datetime | str) -> int:
    """Microseconds since the epoch of a naive-UTC or aware datetime, or an ISO string."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (constant-folded, so comparisons push into the scan)."""
    return F.to_timestamp_ntz(F.lit(_text(value)))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of an NTZ timestamp, read as UTC wall-clock time.

    Built from the date and the time-of-day fields, which do not depend on
    the session time zone (``timestamp_diff`` does, around daylight-saving
    changes, even for zone-less input).
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(t) * 60 + F.minute(t)).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    return days * F.lit(MICROS_PER_DAY) + minutes * F.lit(60_000_000) + (seconds * 1_000_000).cast("long")


def from_micros(us: Column) -> Column:
    """NTZ timestamp from microseconds since the epoch (zone-free arithmetic on NTZ)."""
    return F.timestamp_add("MICROSECOND", us, _epoch())


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its hour (as TIMESTAMP_NTZ)."""
    return from_micros(F.floor(micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds as a double (microsecond precision kept)."""
    return (micros(later) - micros(earlier)) / F.lit(1000.0)


def whole_millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, rounded down."""
    return F.floor((micros(later) - micros(earlier)) / F.lit(MICROS_PER_MS)).cast("long")
