"""Instants, local wall-clock parts and display labels.

Every helper here gives the same answer whatever the session time zone is:
local parts are computed from epoch micro-seconds shifted into the venue's
zone, never by formatting an instant in the session zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000


def iso_instant(text: Column) -> Column:
    """ISO-8601 text with ``Z`` or an offset to an instant; bad text gives null."""
    return F.try_to_timestamp(text)


def local_micros(ts: Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` as micro-seconds since 1970-01-01 00:00 (no zone)."""
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str) -> Column:
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(_US_PER_DAY)).cast("int"))


def _second_of_day(ts: Column, tz: str) -> Column:
    return F.pmod(F.floor(local_micros(ts, tz) / F.lit(1_000_000)), F.lit(86_400))


def local_time(ts: Column, tz: str) -> Column:
    """Local time of day as ``HH:mm:ss``."""
    s = _second_of_day(ts, tz)
    return F.when(
        s.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(s / 3600).cast("int"),
            F.floor(F.pmod(s, F.lit(3600)) / 60).cast("int"),
            F.pmod(s, F.lit(60)).cast("int"),
        ),
    )


def local_hhmm(ts: Column, tz: str) -> Column:
    """Local time of day as ``HH:mm``."""
    return F.substring(local_time(ts, tz), 1, 5)


def weekday_name(d: Column) -> Column:
    """English weekday name of a date."""
    return F.date_format(d, "EEEE")


def local_parts(ts: Column, tz: str) -> dict[str, Column]:
    """The local date, ``HH:mm:ss`` time and weekday of an instant."""
    d = local_date(ts, tz)
    return {"date": d, "time": local_time(ts, tz), "day": weekday_name(d)}


def local_minute_text(ts: Column, tz: str) -> Column:
    """Local start minute as ``yyyy-MM-dd HH:mm``."""
    return F.concat(F.date_format(local_date(ts, tz), "yyyy-MM-dd"), F.lit(" "), local_hhmm(ts, tz))


def local_month_index(ts: Column, tz: str) -> Column:
    """year * 12 + month of the local date: consecutive months differ by one."""
    d = local_date(ts, tz)
    return F.year(d) * 12 + F.month(d)


def local_midnight(d: Column, tz: str) -> Column:
    """The instant at which local date ``d`` begins in ``tz``."""
    wall = F.timestamp_seconds(F.unix_date(d).cast("long") * 86_400)
    return F.to_utc_timestamp(wall, tz)


def day_label(ts: Column, tz: str) -> Column:
    """Like ``Saturday, Mar 7, 2026``: English names, day not zero-padded."""
    d = local_date(ts, tz)
    return F.date_format(d, "EEEE, MMM d, yyyy")


def time_label(ts: Column, tz: str) -> Column:
    """Like ``Sat March 7, 7:30PM``: 12-hour clock, hour not zero-padded."""
    d = local_date(ts, tz)
    s = _second_of_day(ts, tz)
    h = F.floor(s / 3600).cast("int")
    m = F.floor(F.pmod(s, F.lit(3600)) / 60).cast("int")
    h12 = F.when(F.pmod(h, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(h, F.lit(12)))
    ampm = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.concat(
        F.date_format(d, "EEE MMMM d"), F.lit(", "), h12.cast("string"), F.lit(":"),
        F.lpad(m.cast("string"), 2, "0"), ampm,
    )


def ts_literal(now: datetime) -> Column:
    """A timezone-aware ``datetime`` as an instant literal."""
    if now.tzinfo is None:
        raise ValueError("clock readings must carry a time zone")
    return F.timestamp_micros(F.lit(int(now.timestamp() * 1_000_000)))
