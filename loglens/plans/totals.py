"""The six reports from running totals, so that new lines need no second look at old ones.

Each entry gives a few facts: what it adds to which row of which report. Facts add up to
totals (counts, sums and latest dates by report row), totals of separate lines add up to
totals of all of them, and the reports follow from totals alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.parse import parse_integer
from loglens.functions.predicates import flag_has, last_token_has, level_is, message_has, message_has_ci
from loglens.functions.text import second_to_last_token
from loglens.functions.time import hour_of, weekday_name
from loglens.operators.ranking import min_with_ties, top_k
from loglens.plans import reports as R

WEEKDAY_COUNT = "monday_machine_check_count"
MEAN_DURATIONS = "resynch_mean_by_weekday"
BUSIEST_HOURS = "busiest_hours_top5"
LEAST_ALERTING = "least_kernrtsp_nodes"
LATEST_DATE = "latest_prefix_error_date"
NODE_ERRORS = "fatal_errors_by_node"


@dataclass(frozen=True)
class Questions:
    """The parameters of the six reports."""

    weekday: str = R.WEEKDAY
    fault_level: str = R.FATAL
    fault_phrase: str = R.MACHINE_CHECK
    duration_phrase: str = R.RESYNCH
    unit: str = R.SECONDS_UNIT
    hours: int = R.TOP_HOURS
    flag: str = R.KERNRTSP
    date_level: str = R.FATAL
    date_phrase: str = R.PREFIX_ERROR
    error_level: str = R.FATAL
    error_phrase: str = R.ERROR_WORD


def report_facts(asked: Questions) -> Column:
    """An array of what an entry adds: report, item, seconds and date. Empty for most entries but the hour."""

    def fact(matches: Column, report: str, item: Column | None = None, seconds: Column | None = None, date: Column | None = None) -> Column:
        none = F.lit(None)
        values = (none if item is None else item).cast("string"), (none if seconds is None else seconds).cast("bigint"), (none if date is None else date).cast("date")
        return F.when(matches, F.struct(F.lit(report).alias("report"), values[0].alias("item"), values[1].alias("seconds"), values[2].alias("date")))

    weekday, seconds = weekday_name("log_date"), parse_integer(second_to_last_token("message"))
    lasted = message_has(asked.duration_phrase) & last_token_has(asked.unit) & seconds.isNotNull() & F.col("log_date").isNotNull()
    found = F.array(
        fact(level_is(asked.fault_level) & message_has(asked.fault_phrase) & (weekday == asked.weekday), WEEKDAY_COUNT, weekday),
        fact(lasted, MEAN_DURATIONS, weekday, seconds),
        fact(F.col("local_ts").isNotNull(), BUSIEST_HOURS, hour_of("local_ts")),
        fact(flag_has(asked.flag), LEAST_ALERTING, F.col("node")),
        fact(level_is(asked.date_level) & message_has(asked.date_phrase), LATEST_DATE, date=F.col("log_date")),
        fact(level_is(asked.error_level) & message_has_ci(asked.error_phrase), NODE_ERRORS, F.col("node")),
    )
    return F.filter(found, lambda one: one.isNotNull())


def totals_of(facts: DataFrame, *by: str) -> DataFrame:
    """Totals by report, item and the columns ``by`` of rows with an array ``facts``."""
    each = facts.select(*by, F.inline("facts"))
    return each.groupBy(*by, "report", "item").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("seconds").cast("decimal(38,0)")).alias("seconds"), F.max("date").alias("date")
    )


def added(totals: list[DataFrame], *by: str) -> DataFrame:
    """Totals of all lines from totals of parts that share no line."""
    return reduce(DataFrame.unionByName, totals).groupBy(*by, "report", "item").agg(
        F.sum("n").alias("n"), F.sum("seconds").cast("decimal(38,0)").alias("seconds"), F.max("date").alias("date")
    )


def typed_reports(totals: DataFrame, asked: Questions) -> dict[str, DataFrame]:
    """The six reports by name, each with its own columns."""
    of = lambda report: totals.where(F.col("report") == report)
    node = F.col("item").alias("node")
    return {
        WEEKDAY_COUNT: of(WEEKDAY_COUNT).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")),
        MEAN_DURATIONS: of(MEAN_DURATIONS).select(F.col("item").alias("weekday"), (F.col("seconds").cast("double") / F.col("n")).alias("avg_seconds")),
        BUSIEST_HOURS: top_k(of(BUSIEST_HOURS).select(F.col("item").cast("int").alias("hour"), "n"), "n", asked.hours, tie_break=["hour"]),
        LEAST_ALERTING: min_with_ties(of(LEAST_ALERTING), "n").select(node, "n"),
        LATEST_DATE: of(LATEST_DATE).agg(F.max("date").alias("latest_date")),
        NODE_ERRORS: of(NODE_ERRORS).select(node, "n"),
    }


def report_rows(totals: DataFrame, asked: Questions) -> DataFrame:
    """All rows of the six reports as text and number: report, item, value.

    item is the weekday, hour, node or date; value the count or mean, null for the date. The
    weekday count and the latest date have a row each even if nothing matches.
    """
    reports = typed_reports(totals, asked)
    reports[WEEKDAY_COUNT] = reports[WEEKDAY_COUNT].select(F.lit(asked.weekday), "n")
    reports[LATEST_DATE] = reports[LATEST_DATE].select("latest_date", F.lit(None))
    rows = [rows.select(F.lit(name).alias("report"), F.col(rows.columns[0]).cast("string").alias("item"), F.col(rows.columns[1]).cast("double").alias("value")) for name, rows in reports.items()]
    return reduce(DataFrame.unionByName, rows)
