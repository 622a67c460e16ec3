"""Reports that relate the log's three clocks: epoch, dotted date, wall clock,
and the collector's arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parse import parse_local_ts
from loglens.functions.text import collapse_whitespace, field, split_fields
from loglens.functions.time import epoch_utc_date, midnight_epoch, wall_seconds
from loglens.operators.dedupe import distinct_lines

# Offsets of the site's wall clock behind UTC, in seconds: summer (7 h) and
# winter (8 h).
SITE_OFFSETS_S = [25200, 28800]


def date_midnight_epoch(entries: DataFrame) -> DataFrame:
    dated = distinct_lines(entries.where(F.col("log_date").isNotNull()).select("line_id", "log_date"))
    return dated.groupBy("log_date").agg(F.count(F.lit(1)).alias("n")).select(
        "log_date", midnight_epoch("log_date").alias("midnight_epoch"), "n"
    )


def epoch_to_utc_date(entries: DataFrame) -> DataFrame:
    rows = entries.where(F.col("epoch_s").isNotNull()).select(
        "line_id",
        "epoch_s",
        epoch_utc_date("epoch_s").alias("utc_date"),
        "log_date",
    )
    return distinct_lines(rows).withColumn("same_day", F.col("utc_date") == F.col("log_date"))


def epoch_clock_mismatch(entries: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """Entries whose epoch minus wall-clock seconds is not one of the site offsets.

    The difference is null where it exceeds 64 bits.
    """
    offsets = offsets or SITE_OFFSETS_S
    both = entries.where(F.col("epoch_s").isNotNull() & F.col("local_ts").isNotNull())
    rows = both.select(
        "line_id", "node", "local_ts", "epoch_s",
        F.try_subtract(F.col("epoch_s"), wall_seconds("local_ts")).alias("offset_s"),
    ).where(F.col("offset_s").isNull() | ~F.col("offset_s").isin(offsets))
    return distinct_lines(rows)


def line_local_ts(lines: DataFrame) -> DataFrame:
    """Raw lines with the wall-clock stamp of those long enough to hold one."""
    f = split_fields(collapse_whitespace("value"))
    return lines.select(
        "*",
        F.when(F.size(f) >= 8, parse_local_ts(field(f, 4))).alias("local_ts"),
    )


def late_arrival_report(lines: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per arrival day: distinct lines, those later than ``late_after_s`` after
    their own wall-clock time, and those with no readable wall-clock time."""
    timed = distinct_lines(line_local_ts(lines).select("line_id", "received_at", "local_ts"))
    late = F.col("received_at") > F.timestamp_add("SECOND", F.lit(late_after_s), F.col("local_ts"))
    return timed.groupBy(F.col("received_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(F.col("local_ts").isNull()).alias("undated"),
    )
