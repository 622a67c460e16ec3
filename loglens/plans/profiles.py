"""Descriptive reports: counts by day, hour, weekday, level, component and node.

Each takes parsed entries (replayed copies may still be present), narrows
them to the columns it needs, drops copies by ``line_id`` and aggregates.
Aggregations are partial on the map side, so a node or day holding a large
share of the log contributes one row per task to the shuffle, not one row
per entry.  Distinct counts (nodes per day, per flag) are exact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.location import midplane_of, rack_of
from loglens.functions.predicates import is_alert, level_is, message_has
from loglens.functions.time import WEEKDAYS, hour_of, weekday_name
from loglens.operators.dedupe import distinct_lines
from loglens.operators.ranking import min_with_ties, top_k, top_k_per_group
from loglens.plans.reports import (
    FATAL,
    MACHINE_CHECK,
    PREFIX_ERROR,
    RESYNCH,
    errors_by_node,
    fault_matches,
    weekday_durations,
)

# The fault phrases the reports track.
TRACKED_PHRASES = [MACHINE_CHECK, RESYNCH, PREFIX_ERROR]
A_MONDAY = date(1970, 1, 5)


def _count():
    return F.count(F.lit(1)).alias("n")


def _narrow(entries: DataFrame, *cols) -> DataFrame:
    return distinct_lines(entries.select("line_id", *cols))


def daily_level_counts(entries: DataFrame) -> DataFrame:
    dated = entries.where(F.col("log_date").isNotNull())
    return _narrow(dated, "log_date", "level").groupBy("log_date", "level").agg(_count())


def hourly_counts_by_day(entries: DataFrame) -> DataFrame:
    timed = entries.where(F.col("local_ts").isNotNull()).select(
        "line_id", F.col("local_ts").cast("date").alias("day"), hour_of("local_ts").alias("hour")
    )
    return distinct_lines(timed).groupBy("day", "hour").agg(_count())


def weekday_hour_counts(entries: DataFrame) -> DataFrame:
    """Entries per weekday and hour of day.

    Copies are dropped by short numbers; names are written once per result row, not once per entry.
    """
    timed = entries.where(F.col("log_date").isNotNull() & F.col("local_ts").isNotNull()).select(
        "line_id", F.weekday("log_date").alias("days_after_monday"), hour_of("local_ts").alias("hour")
    )
    counts = distinct_lines(timed).groupBy("days_after_monday", "hour").agg(_count())
    return counts.select(weekday_name(F.date_add(F.lit(A_MONDAY), "days_after_monday")).alias("weekday"), "hour", "n")


def busiest_hours_per_weekday(entries: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(weekday_hour_counts(entries), ["weekday"], "n", k, ["hour"])
    return ranked.select("weekday", "rank", "hour", "n")


def busiest_days(entries: DataFrame, k: int = 10) -> DataFrame:
    dated = entries.where(F.col("log_date").isNotNull())
    counts = _narrow(dated, "log_date").groupBy("log_date").agg(_count())
    return top_k(counts, "n", k, tie_break=["log_date"])


def top_error_nodes(entries: DataFrame, k: int = 10) -> DataFrame:
    return top_k(errors_by_node(entries), "n", k, tie_break=["node"])


def alert_flag_counts(entries: DataFrame) -> DataFrame:
    rows = _narrow(entries, "alert_flag", "node")
    return rows.groupBy("alert_flag").agg(_count(), F.count_distinct("node").alias("nodes"))


def least_alerting_nodes_per_flag(entries: DataFrame) -> DataFrame:
    alerts = entries.where(is_alert())
    counts = _narrow(alerts, "alert_flag", "node").groupBy("alert_flag", "node").agg(_count())
    return min_with_ties(counts, "n", group=["alert_flag"])


def component_level_matrix(entries: DataFrame) -> DataFrame:
    return _narrow(entries, "component", "level").groupBy("component", "level").agg(_count())


def daily_distinct_nodes(entries: DataFrame) -> DataFrame:
    dated = entries.where(F.col("log_date").isNotNull())
    rows = _narrow(dated, "log_date", "node")
    return rows.groupBy("log_date").agg(F.count_distinct("node").alias("nodes"), _count())


def fatal_share_by_node(entries: DataFrame) -> DataFrame:
    rows = entries.select("line_id", "node", F.coalesce(level_is(FATAL), F.lit(False)).alias("f"))
    counts = distinct_lines(rows).groupBy("node").agg(_count(), F.count_if("f").alias("fatal"))
    return counts.withColumn("share", F.col("fatal") / F.col("n"))


def node_first_last_seen(entries: DataFrame) -> DataFrame:
    rows = entries.select(
        "line_id", "node", "local_ts", F.coalesce(level_is(FATAL), F.lit(False)).alias("f")
    )
    return (
        distinct_lines(rows)
        .groupBy("node")
        .agg(
            F.min("local_ts").alias("first_ts"),
            F.max("local_ts").alias("last_ts"),
            _count(),
            F.count_if("f").alias("fatal"),
        )
    )


def fault_count_by_weekday(entries: DataFrame) -> DataFrame:
    """Fatal machine-check entries for each weekday; all seven rows, zeros included.

    One global aggregate counts every weekday at once (partial per task), and
    the single result row is unpivoted into seven.
    """
    hits = entries.where(fault_matches() & F.col("log_date").isNotNull()).select(
        "line_id", weekday_name("log_date").alias("weekday")
    )
    counts = distinct_lines(hits).agg(
        *[F.count_if(F.col("weekday") == F.lit(d)).alias(d) for d in WEEKDAYS]
    )
    return counts.unpivot([], WEEKDAYS, "weekday", "n")


def latest_fault_per_node(entries: DataFrame) -> DataFrame:
    hits = entries.where(
        level_is(FATAL) & message_has(PREFIX_ERROR) & F.col("log_date").isNotNull()
    )
    return _narrow(hits, "node", "log_date").groupBy("node").agg(
        F.max("log_date").alias("latest_date"), _count()
    )


def phrase_counts_by_month(entries: DataFrame, phrases: list[str] | None = None) -> DataFrame:
    """Entries per (phrase, month); one entry may count for several phrases."""
    phrases = phrases or TRACKED_PHRASES
    dated = entries.where(F.col("log_date").isNotNull())
    matched = F.filter(
        F.array(*[F.when(message_has(p), F.lit(p)) for p in phrases]), lambda x: x.isNotNull()
    )
    rows = dated.select(
        "line_id", F.date_format("log_date", "yyyy-MM").alias("month"), matched.alias("_phrases")
    ).where(F.size("_phrases") > 0)
    exploded = distinct_lines(rows).select("month", F.explode("_phrases").alias("phrase"))
    return exploded.groupBy("phrase", "month").agg(_count())


def resynch_duration_stats(entries: DataFrame) -> DataFrame:
    return weekday_durations(entries).groupBy("weekday").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.avg("seconds").alias("avg_seconds"),
    )


def fatal_by_rack_midplane(entries: DataFrame) -> DataFrame:
    """Fatal entries rolled up by midplane, by rack and in total."""
    fatal = entries.where(level_is(FATAL))
    rows = fatal.select("line_id", rack_of("node").alias("rack"), midplane_of("node").alias("midplane"))
    rolled = distinct_lines(rows).rollup("rack", "midplane").agg(
        _count(), F.grouping_id().alias("_gid")
    )
    grain = F.when(F.col("_gid") == 0, "midplane").when(F.col("_gid") == 1, "rack").otherwise("all")
    return rolled.select(grain.alias("grain"), "rack", "midplane", "n")


def node_field_mismatch(entries: DataFrame) -> DataFrame:
    diff = entries.where(~F.col("node").eqNullSafe(F.col("node_repeated")))
    return _narrow(diff, "node", "node_repeated")


def weekday_of_entries(entries: DataFrame) -> DataFrame:
    rows = entries.select(
        "line_id", weekday_name("log_date").alias("weekday"), hour_of("local_ts").alias("hour")
    )
    return distinct_lines(rows)
