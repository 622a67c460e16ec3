"""The six operational reports over typed log entries.

Every report is a lazy function from entries to a small DataFrame.  Entries
may still hold replayed copies of a line (as ``parse_lines`` yields them):
reports that count narrow the rows to what they need first and then drop
copies by ``line_id``, so the shuffle that removes copies carries a few
short columns rather than whole messages.  Maximums need no copy removal.

Defaults are the questions the reports were written for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parse import parse_integer
from loglens.functions.predicates import (
    flag_has,
    last_token_has,
    level_is,
    message_has,
    message_has_ci,
)
from loglens.functions.text import last_token, second_to_last_token
from loglens.functions.time import hour_of, weekday_name
from loglens.operators.dedupe import distinct_lines
from loglens.operators.ranking import min_with_ties, top_k

# Default parameters of the six reports.
WEEKDAY = "Monday"
FATAL = "FATAL"
MACHINE_CHECK = "machine check interrupt"
RESYNCH = "re-synch state event"
SECONDS_UNIT = "seconds"
TOP_HOURS = 5
KERNRTSP = "KERNRTSP"
PREFIX_ERROR = "Error reading message prefix"
ERROR_WORD = "error"


def fault_matches(level: str = FATAL, phrase: str = MACHINE_CHECK):
    """Predicate of the fault count: exact level and case-sensitive phrase."""
    return level_is(level) & message_has(phrase)


def weekday_fault_count(
    entries: DataFrame,
    weekday: str = WEEKDAY,
    level: str = FATAL,
    phrase: str = MACHINE_CHECK,
) -> DataFrame:
    """Number of entries of ``level`` mentioning ``phrase`` dated on ``weekday``.

    One row ``n``; 0 when nothing matches.
    """
    hits = entries.where(
        fault_matches(level, phrase) & (weekday_name("log_date") == F.lit(weekday))
    ).select("line_id")
    return distinct_lines(hits).agg(F.count(F.lit(1)).alias("n"))


def count_matching(
    entries: DataFrame, level: str = FATAL, phrase: str = MACHINE_CHECK
) -> DataFrame:
    """All entries and those matching level and phrase, as one row (zeros when empty)."""
    flagged = entries.select(
        "line_id", F.coalesce(fault_matches(level, phrase), F.lit(False)).alias("hit")
    )
    return distinct_lines(flagged).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("hit").alias("matching")
    )


def resynch_durations(
    entries: DataFrame, phrase: str = RESYNCH, unit: str = SECONDS_UNIT
) -> DataFrame:
    """Entries mentioning ``phrase`` with their trailing unit and integer duration.

    ``kept`` marks those a weekday duration report uses: the last token holds
    the unit, the token before it is a 64-bit integer and the date is known.
    Durations are not rescaled, whatever the unit says.
    """
    matched = entries.where(message_has(phrase))
    duration = parse_integer(second_to_last_token("message"))
    unit_token = last_token("message")
    return matched.select(
        "line_id",
        "log_date",
        unit_token.alias("unit_token"),
        duration.alias("duration"),
        (
            last_token_has(unit)
            & duration.isNotNull()
            & F.col("log_date").isNotNull()
        ).alias("kept"),
    )


def weekday_durations(
    entries: DataFrame, phrase: str = RESYNCH, unit: str = SECONDS_UNIT
) -> DataFrame:
    """One row per distinct qualifying entry: ``weekday`` and ``seconds``."""
    kept = resynch_durations(entries, phrase, unit).where("kept")
    rows = kept.select(
        "line_id",
        weekday_name("log_date").alias("weekday"),
        F.col("duration").alias("seconds"),
    )
    return distinct_lines(rows)


def mean_duration_by_weekday(
    entries: DataFrame, phrase: str = RESYNCH, unit: str = SECONDS_UNIT
) -> DataFrame:
    """Plain mean of the integer durations per weekday name."""
    return (
        weekday_durations(entries, phrase, unit)
        .groupBy("weekday")
        .agg(F.avg("seconds").alias("avg_seconds"))
    )


def hour_counts(entries: DataFrame) -> DataFrame:
    """Entries per hour of the wall clock, all levels and days pooled."""
    hours = entries.where(F.col("local_ts").isNotNull()).select(
        "line_id", hour_of("local_ts").alias("hour")
    )
    return distinct_lines(hours).groupBy("hour").agg(F.count(F.lit(1)).alias("n"))


def busiest_hours(entries: DataFrame, k: int = TOP_HOURS) -> DataFrame:
    """The k hours with the most entries, ties to the smaller hour, in rank order."""
    return top_k(hour_counts(entries), "n", k, tie_break=["hour"])


def alert_counts_by_node(entries: DataFrame, flag: str = KERNRTSP) -> DataFrame:
    """Entries whose alert flag contains ``flag``, counted per node."""
    alerts = entries.where(flag_has(flag)).select("line_id", "node")
    return distinct_lines(alerts).groupBy("node").agg(F.count(F.lit(1)).alias("n"))


def least_alerting_nodes(entries: DataFrame, flag: str = KERNRTSP) -> DataFrame:
    """Every node with the smallest positive count of ``flag`` alerts."""
    return min_with_ties(alert_counts_by_node(entries, flag), "n")


def latest_fault_date(
    entries: DataFrame, level: str = FATAL, phrase: str = PREFIX_ERROR
) -> DataFrame:
    """Largest log date of entries matching level and phrase; one row, null if none.

    A maximum is the same with or without replayed copies, so no copy
    removal (and no shuffle beyond the final single-row merge) is needed.
    """
    hits = entries.where(level_is(level) & message_has(phrase))
    return hits.agg(F.max("log_date").alias("latest_date"))


def fatal_error_matches(level: str = FATAL, phrase: str = ERROR_WORD):
    """Predicate of the error count: exact level, phrase in the lower-cased message."""
    return level_is(level) & message_has_ci(phrase)


def errors_by_node(
    entries: DataFrame, level: str = FATAL, phrase: str = ERROR_WORD
) -> DataFrame:
    """Entries of ``level`` whose lower-cased message contains ``phrase``, per node."""
    hits = entries.where(fatal_error_matches(level, phrase)).select("line_id", "node")
    return distinct_lines(hits).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
