"""The six reports kept up to date with each delivery of log lines.

A store holds, for each finished delivery, the lines it counted and the totals after it. A new
delivery is read once: its facts are written, lines that were counted before are taken out,
and the rest is added to the latest totals. One commit then makes all results of the delivery
visible, so a run that stops on its way counts for nothing and can be repeated.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.totals import Questions, added, report_facts, report_rows, totals_of
from loglens.sources.commits import commit, commits
from loglens.sources.entries import parse_lines

COUNTED = "line_id long, day date, facts array<struct<report: string, item: string, seconds: bigint, date: date>>"


def current_reports(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all six reports after the latest delivery (report, item, value)."""
    latest = commits(spark, store)[-1]["folder"]
    return spark.read.schema("item string, value double, report string").parquet(os.path.join(store, latest, "reports")).select("report", "item", "value")


def refresh_reports(lines: DataFrame, store: str, delivery: str, asked: Questions = Questions()) -> DataFrame:
    """Add the lines of a delivery to the reports in ``store``; returns all report rows.

    A line_id counts once, in whichever delivery it comes first. A delivery that is finished is
    not read again. Entries may be of any date. All deliveries to a store answer the same
    questions; others raise an error.
    """
    if delivery not in _finished(lines.sparkSession, store, asked):
        _add(_arrived(lines, asked, store), store, delivery, asked)
    return current_reports(lines.sparkSession, store)


def _finished(spark: SparkSession, store: str, asked: Questions) -> list[str]:
    """The deliveries that the reports in ``store`` hold."""
    done = commits(spark, store)
    if any(one["asked"] != asdict(asked) for one in done):
        raise ValueError(f"the reports in {store} answer other questions")
    return [one["delivery"] for one in done]


def _add(arrived: DataFrame, store: str, delivery: str, asked: Questions) -> None:
    """Count the facts of a new delivery, write all reports and commit them."""
    spark, name = arrived.sparkSession, os.path.join("deliveries", uuid.uuid4().hex)
    done, folder = commits(spark, store), os.path.join(store, name)
    counted = _not_counted(spark, arrived, [os.path.join(store, one["folder"], "counted") for one in done])
    counted.distinct().write.parquet(os.path.join(folder, "counted"))
    new = totals_of(spark.read.schema(COUNTED).parquet(os.path.join(folder, "counted")))
    before = [spark.read.schema(new.schema).parquet(os.path.join(store, one["folder"], "totals")) for one in done[-1:]]
    added([new, *before]).write.parquet(os.path.join(folder, "totals"))
    rows = report_rows(spark.read.schema(new.schema).parquet(os.path.join(folder, "totals")), asked)
    rows.repartition("report").write.partitionBy("report").parquet(os.path.join(folder, "reports"))
    commit(spark, store, {"delivery": delivery, "folder": name, "asked": asdict(asked)})


def _arrived(lines: DataFrame, asked: Questions, store: str, *by: str) -> DataFrame:
    """The facts of all entries, copies too, written (in parts by the columns ``by``) so that the lines are read only here."""
    path = os.path.join(store, "arrived", uuid.uuid4().hex)
    entries = parse_lines(lines, keep=["received_at", *by])
    # As the column of a generator, the facts are worked out once and not again for the filter.
    facts = entries.select("line_id", F.to_date("received_at").alias("day"), F.explode(F.array(report_facts(asked))).alias("facts"), *by)
    facts.where(F.size("facts") > 0).write.partitionBy(*by).parquet(path)
    return lines.sparkSession.read.schema(", ".join([COUNTED, *[f"{c} string" for c in by]])).parquet(path)


def _not_counted(spark: SparkSession, arrived: DataFrame, counted: list[str]) -> DataFrame:
    """Lines that no earlier delivery counted.

    Copies of a line agree in all columns, so earlier ones are looked up among the days of arrival that occur now.
    """
    if not counted:
        return arrived
    first, last = arrived.agg(F.min("day"), F.max("day")).first()
    earlier = reduce(DataFrame.unionByName, [spark.read.schema(COUNTED).parquet(path).select("line_id", "day") for path in counted])
    earlier = earlier.where(F.col("day").isNull() | F.col("day").between(F.lit(first), F.lit(last))).select("line_id")
    return arrived.join(earlier, "line_id", "left_anti")


def refresh_by_month(lines: DataFrame, store: str, asked: Questions = Questions()) -> DataFrame:
    """Take each calendar month of arrival as a delivery, earliest first; returns all report rows.

    The lines of all months that are new are parsed together. A log is stored in order of
    arrival, so that a month alone would keep only the few tasks busy that read its part.
    """
    month = F.coalesce(F.date_format("received_at", "yyyy-MM"), F.lit("None"))
    new = lines.withColumn("month", month).where(~F.col("month").isin(_finished(lines.sparkSession, store, asked)))
    months = [row.month for row in new.select("month").distinct().orderBy("month").collect()]
    arrived = _arrived(new, asked, store, "month") if months else None
    for name in months:
        _add(arrived.where(F.col("month") == name).drop("month"), store, name, asked)
    return current_reports(lines.sparkSession, store)
