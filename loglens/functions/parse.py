"""Typed readings of the fixed log fields.

Every reader returns null for text it cannot read instead of failing, so one
bad line never stops a job over the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import _col

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The dotted log date, year.month.day from year 1 on, with one- or two-digit month and day.
DATE_PATTERN = r"^(?!0000)[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}\z"
# The wall-clock stamp year-month-day-hour.minute.second.fraction.
TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,6}\z"
)


_TIMESTAMP_GROUPS = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})-([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{1,6})\z"
)


def parse_integer(c: Column | str) -> Column:
    """A signed decimal integer that fits in 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_log_date(c: Column | str) -> Column:
    """The dotted date ``yyyy.M.d`` as a date, null unless it is a real day."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy.M.d"))


def parse_local_ts(c: Column | str) -> Column:
    """The wall-clock stamp as a zone-less timestamp, exact to the microsecond.

    The fraction is a decimal fraction of a second (``.5`` is half a second).
    A stamp of the strict shape is rewritten in ISO form and cast, so Spark's
    own calendar check rejects impossible days, hours, minutes and seconds.
    No time zone is applied, so hours skipped by daylight saving stay as
    written.
    """
    c = _col(c)
    iso = F.regexp_replace(c, _TIMESTAMP_GROUPS, "$1-$2-$3 $4:$5:$6.$7")
    return F.when(c.rlike(TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz"))
