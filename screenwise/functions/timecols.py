"""Time-zone-independent time arithmetic on Spark columns.

All timestamps are instants; the exchange's local time is a fixed offset from
UTC. Working on epoch microseconds keeps results independent of the session
time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenwise.config import LOCAL_OFFSET_SECONDS

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_15M = 900_000_000
_OFFSET_MICROS = LOCAL_OFFSET_SECONDS * 1_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_date(ts) -> Column:
    """Exchange-local calendar date of an instant."""
    micros = F.unix_micros(_c(ts)) + F.lit(_OFFSET_MICROS)
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def local_midnight(date) -> Column:
    """The instant at which a local calendar date starts."""
    micros = F.unix_date(_c(date)).cast("long") * MICROS_PER_DAY - F.lit(_OFFSET_MICROS)
    return F.timestamp_micros(micros)


def local_day_end(date) -> Column:
    """The last microsecond of a local calendar date."""
    micros = (F.unix_date(_c(date)).cast("long") + 1) * MICROS_PER_DAY - F.lit(_OFFSET_MICROS) - 1
    return F.timestamp_micros(micros)


def floor_15m(ts) -> Column:
    """Start of the 15-minute bucket of an instant (UTC and local floors agree)."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_15M).cast("long") * MICROS_PER_15M)


def minus_months_utc(ts, months: int) -> Column:
    """Instant ``months`` calendar months earlier, on the UTC calendar.

    A day of month that does not exist in the target month maps to its last day.
    """
    micros = F.unix_micros(_c(ts))
    day = F.floor(micros / MICROS_PER_DAY).cast("int")
    time_of_day = micros - day.cast("long") * MICROS_PER_DAY
    shifted = F.add_months(F.date_from_unix_date(day), -months)
    return F.timestamp_micros(F.unix_date(shifted).cast("long") * MICROS_PER_DAY + time_of_day)


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO string."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session zone."""
    instant = utc_instant(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (instant - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros).cast("long"))


def date_literal(value: dt.date | str) -> Column:
    """A DATE literal from a date or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def add_months_py(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic with Spark's clamping (31 Mar - 1 month = 28/29 Feb)."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (first_next - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def local_midnight_py(day: dt.date) -> dt.datetime:
    """The UTC instant at which a local calendar date starts."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start - dt.timedelta(seconds=LOCAL_OFFSET_SECONDS)


def minus_months_utc_py(instant: dt.datetime, months: int) -> dt.datetime:
    """An instant ``months`` calendar months earlier on the UTC calendar (driver-side)."""
    instant = utc_instant(instant)
    day = add_months_py(instant.date(), -months)
    return dt.datetime.combine(day, instant.timetz())
