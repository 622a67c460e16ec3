"""Extreme and damaged log fields, and logs that arrive in several files."""

import datetime as dt

from pyspark.sql import functions as F

from loglens.functions.time import epoch_utc_date, wall_micros
from loglens.functions.parse import parse_integer, parse_local_ts, parse_log_date
from loglens.plans.clocks import epoch_clock_mismatch, epoch_to_utc_date
from loglens.plans.profiles import weekday_hour_counts
from loglens.schema import RAW_LINE_SCHEMA
from loglens.streaming.jobs import stream_hourly_counts

LEAST = -(2**63)


def test_a_line_end_after_a_number_makes_it_unreadable(spark):
    row = spark.createDataFrame([("123\r", "2005.07.04\n", "0000.01.01", "0000-01-01-00.00.00.0")], "a string, b string, c string, d string")
    assert row.select(parse_integer("a"), parse_log_date("b"), parse_log_date("c"), parse_local_ts("d")).first()[:] == (None,) * 4


def test_extreme_epochs(spark):
    day = dt.datetime(2005, 7, 4, 1)
    rows = [(1, "n", LEAST, day.date(), day), (2, "n", -1, day.date(), day), (3, "n", 86400, day.date(), day)]
    entries = spark.createDataFrame(rows, "line_id long, node string, epoch_s long, log_date date, local_ts timestamp_ntz")
    assert {r.line_id: r.utc_date for r in epoch_to_utc_date(entries).collect()} == {1: None, 2: dt.date(1969, 12, 31), 3: dt.date(1970, 1, 2)}
    assert {r.line_id: r.offset_s is None for r in epoch_clock_mismatch(entries).collect()} == {1: True, 2: False, 3: False}


def test_epochs_outside_the_calendar_have_no_date(spark):
    # The first is a stamp in milliseconds; the others are the last and first seconds of the calendar, and one beyond each.
    stamps = [1117838570000, 253402300799, 253402300800, -62135596800, -62135596801]
    dates = spark.createDataFrame([(s,) for s in stamps], "e long").select(epoch_utc_date("e")).collect()
    assert [d[0] for d in dates] == [None, dt.date(9999, 12, 31), None, dt.date(1, 1, 1), None]


def test_a_line_from_the_future_drops_no_others(spark, tmp_path):
    # Log lines made up for this test; the first file holds one dated 2099.
    line = "- 1 2005.07.04 R1 {} R1 RAS KERNEL INFO up"
    folder = tmp_path / "log_lines.parquet"
    for hour in range(4):
        at = dt.datetime(2005, 7, 4 + hour, 12)
        stamps = [f"2005-07-{4 + hour:02}-12.00.00.000000"] * 3 + ["2099-01-01-00.00.00.000000"] * (hour == 0)
        rows = [(10 * hour + i, "s", at, line.format(stamp)) for i, stamp in enumerate(stamps)]
        spark.createDataFrame(rows, RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
    counts = stream_hourly_counts(spark, str(tmp_path)).where(F.year("window_start") == 2005)
    assert sorted(r.n for r in counts.collect()) == [3, 3, 3, 3]


def test_microseconds_ignore_the_session_zone(spark):
    # The session's zone skips this hour; years before 1970 count backwards.
    times = [dt.datetime(2006, 4, 2, 2, 12, 47, 20897), dt.datetime(1969, 12, 31, 23, 59, 59, 999999)]
    found = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(wall_micros("t")).collect()
    assert [f[0] for f in found] == [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in times]


def test_weekday_hours_of_copies_and_of_entries_without_a_date_or_time(spark):
    monday, at = dt.date(2005, 7, 4), dt.datetime(2005, 7, 4, 23, 59)
    rows = [(i, monday + dt.timedelta(days=i), at) for i in range(8)]  # two Mondays
    rows += [rows[2], (20, None, at), (21, monday, None), (22, dt.date(1, 1, 1), at), (None, monday, at), (None, monday, at)]
    counts = weekday_hour_counts(spark.createDataFrame(rows, "line_id bigint, log_date date, local_ts timestamp_ntz"))
    assert counts.columns == ["weekday", "hour", "n"]
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert {(r.weekday, r.hour): r.n for r in counts.collect()} == {(day, 23): 1 for day in days} | {("Monday", 23): 4}
