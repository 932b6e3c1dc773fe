"""Time-zone aware column expressions that do not depend on the session time zone.

Spark's ``date_trunc``, ``to_date`` and ``date_format`` on a TIMESTAMP read the
session zone. The helpers here work on epoch microseconds instead
(``from_utc_timestamp`` and ``to_utc_timestamp`` only shift microseconds by a
zone's offset), so a report computed on a cluster whose session zone is not UTC
gives the same cells, cutoffs and labels.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def instant(dt: datetime) -> Column:
    """A TIMESTAMP literal for an aware ``datetime``; folded to a constant, so it can be pushed down."""
    if dt.tzinfo is None:
        raise ValueError("instants must carry a time zone")
    micros = (dt - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(int(micros)))


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _local_micros(ts: Column, tz: str) -> Column:
    """Wall-clock reading of ``ts`` in ``tz`` as microseconds since 1970-01-01 00:00 (wall clock)."""
    shifted = ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)
    return F.unix_micros(shifted)


def _day_number(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """The calendar date of instant ``ts`` in zone ``tz``."""
    return F.date_from_unix_date(_day_number(_local_micros(ts, tz)))


def month_start(ts: Column, tz: str = "UTC") -> Column:
    """First day of the calendar month (in ``tz``) that holds instant ``ts``."""
    return F.trunc(local_date(ts, tz), "month")


def local_wallclock(ts: Column, tz: str) -> Column:
    """The wall-clock reading of instant ``ts`` in ``tz`` as a zone-free TIMESTAMP_NTZ."""
    micros = _local_micros(ts, tz)
    day = _day_number(micros)
    midnight = F.date_from_unix_date(day).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros - day.cast("long") * F.lit(MICROS_PER_DAY), midnight)


def day_start(day: Column, tz: str) -> Column:
    """The instant at which calendar date ``day`` begins in ``tz``."""
    utc_midnight = F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))
    return utc_midnight if tz == "UTC" else F.to_utc_timestamp(utc_midnight, tz)


def local_day_start(ts: Column, tz: str) -> Column:
    """Start of the local calendar day in ``tz`` that holds instant ``ts``, as an instant."""
    return day_start(local_date(ts, tz), tz)


def date_label(day: Column) -> Column:
    """A date as ``MM-dd-yyyy`` text, the format of the report history."""
    return F.when(day.isNotNull(), F.format_string("%02d-%02d-%04d", F.month(day), F.dayofmonth(day), F.year(day)))


def parse_date_label(text: Column) -> Column:
    """Parse ``MM-dd-yyyy`` text into a date; anything else (or an impossible date) gives null."""
    shaped = text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
    # make_date raises on impossible dates under ANSI mode, so the day is checked
    # against the month length before the date is built.
    year = F.substring(text, 7, 4).try_cast("int")
    month = F.substring(text, 1, 2).try_cast("int")
    day_of_month = F.substring(text, 4, 2).try_cast("int")
    month_ok = month.between(1, 12)
    first = F.make_date(
        F.when(shaped & (year >= 1), year).otherwise(F.lit(2000)),
        F.when(month_ok, month).otherwise(F.lit(1)),
        F.lit(1),
    )
    day_ok = day_of_month.between(1, 31) & (day_of_month <= F.dayofmonth(F.last_day(first)))
    return F.when(shaped & month_ok & day_ok & (year >= 1), F.make_date(year, month, day_of_month))


def epoch_seconds_utc_text(seconds: Column) -> Column:
    """Epoch seconds as UTC ``yyyy-MM-dd HH:mm:ss`` text, independent of the session zone."""
    day = F.floor(seconds / F.lit(86_400))
    sec_of_day = seconds - day * F.lit(86_400)
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(sec_of_day / 3600).cast("int"),
        F.floor((sec_of_day % 3600) / 60).cast("int"),
        (sec_of_day % 60).cast("int"),
    )
    return F.when(seconds.isNotNull(), F.concat_ws(" ", date_text, clock))
