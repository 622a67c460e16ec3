"""Time fields derived from the log's three clocks.

A log entry states its day twice (the dotted date and the wall-clock stamp,
both in the site's local time, without a zone) and its instant once more as
Unix seconds in UTC.  Weekdays and dates come from the dotted date, hours
from the wall-clock stamp; nothing here applies the session time zone, so
the results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import _col

SECONDS_PER_DAY = 86400
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
FIRST_DAY, LAST_DAY = -719162, 2932896

# Full English weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name of a date, such as ``Monday``."""
    return F.date_format(_col(date), "EEEE")


def hour_of(ts: Column | str) -> Column:
    """Hour of a zone-less timestamp as written (0-23)."""
    return F.hour(_col(ts))


def midnight_epoch(date: Column | str) -> Column:
    """Unix seconds of the date's midnight in UTC, as a 64-bit integer."""
    return F.unix_date(_col(date)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def epoch_utc_date(epoch: Column | str) -> Column:
    """The UTC calendar date containing a Unix-seconds instant.

    Uses exact integer floor division, so negative instants fall on the day
    before 1970-01-01 as they should.  Instants outside the years 1 to 9999
    give null; stamps in milliseconds are such.
    """
    e = _col(epoch)
    steps = F.shiftright(e, 7)  # a day is 675 steps of 128 seconds; no step of this can overflow
    days = (steps - F.pmod(steps, F.lit(SECONDS_PER_DAY >> 7))) / F.lit(SECONDS_PER_DAY >> 7)
    return F.when(days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.try_cast("int")))


def wall_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    t = _col(ts)
    return (
        F.unix_date(t.cast("date")).cast("bigint") * F.lit(SECONDS_PER_DAY)
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )


def wall_seconds_exact(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp, with the fraction."""
    t = _col(ts)
    whole_minutes = (
        F.unix_date(t.cast("date")).cast("bigint") * F.lit(SECONDS_PER_DAY)
        + F.hour(t) * 3600
        + F.minute(t) * 60
    )
    return whole_minutes.cast("decimal(20,6)") + F.date_part(F.lit("SECOND"), t)


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, as a 64-bit integer.

    ``timestamp_diff`` would read both in the session's time zone and shift hours that daylight saving skips.
    """
    t = _col(ts)
    minutes = F.unix_date(t.cast("date")).cast("bigint") * F.lit(SECONDS_PER_DAY // 60) + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def truncate_ntz(ts: Column | str, unit: str) -> Column:
    """A zone-less timestamp cut down to the start of its ``minute`` or ``hour``."""
    t = _col(ts)
    minute = F.minute(t) if unit == "minute" else F.lit(0)
    if unit not in ("minute", "hour"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute, F.lit(0))


def wall_instant(ts: Column | str) -> Column:
    """A zone-less wall-clock time as the instant whose UTC reading it equals.

    Streaming watermarks and windows need instants.  Reading the wall clock
    as UTC keeps window borders on whole wall-clock minutes and hours, and
    skipped or repeated daylight-saving hours cannot move any entry.
    """
    micros = (wall_seconds_exact(ts) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_micros(micros)


def wall_from_instant(instant: Column | str) -> Column:
    """The inverse of ``wall_instant``: back to a zone-less wall-clock time."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch)
