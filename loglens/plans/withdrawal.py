"""An entry table and six reports from which wrongly delivered files can be taken out again.

Entries keep the name of the file they came from, and the totals behind the reports are kept by
file. Withdrawing files only adds their names to a list. Readers leave out the entries of listed
files, and the reports are added up anew from the totals of the others, so no file is loaded
again and the order of withdrawals doesn't matter.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.dedupe import distinct_lines
from loglens.plans.totals import Questions, added, report_facts, report_rows, totals_of
from loglens.schema import ENTRY_COLUMNS
from loglens.sources.commits import commit, commits
from loglens.sources.entries import parse_lines


def load_lines(lines: DataFrame, store: str, asked: Questions = Questions()) -> None:
    """Add the entries of ``lines`` and their totals by file to ``store``. A file comes in one load."""
    spark, folder = lines.sparkSession, os.path.join("loads", uuid.uuid4().hex)
    distinct_lines(parse_lines(lines, keep=["source"])).write.parquet(os.path.join(store, folder, "entries"))
    entries = spark.read.parquet(os.path.join(store, folder, "entries"))
    totals_of(entries.select("source", report_facts(asked).alias("facts")), "source").write.parquet(os.path.join(store, folder, "totals"))
    commit(spark, store, {"kind": "load", "folder": folder})


def withdraw_files(files: DataFrame, store: str) -> None:
    """Take the files named in the column ``source`` out of ``store``. Unknown and withdrawn ones change nothing."""
    folder = os.path.join("withdrawals", uuid.uuid4().hex)
    files.select("source").distinct().write.parquet(os.path.join(store, folder))
    commit(files.sparkSession, store, {"kind": "withdrawal", "folder": folder})


def _left(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The rows of ``table`` of all loads but those of withdrawn files."""
    done = commits(spark, store)
    loads = [os.path.join(store, one["folder"], table) for one in done if one["kind"] == "load"]
    gone = [os.path.join(store, one["folder"]) for one in done if one["kind"] == "withdrawal"]
    rows = reduce(DataFrame.unionByName, map(spark.read.parquet, loads))
    return rows.join(spark.read.schema("source string").parquet(*gone).distinct(), "source", "left_anti") if gone else rows


def current_entries(spark: SparkSession, store: str) -> DataFrame:
    """The typed entries of all files that were loaded and not withdrawn."""
    return _left(spark, store, "entries").select(*ENTRY_COLUMNS)


def write_current_reports(spark: SparkSession, store: str, path: str, asked: Questions = Questions()) -> DataFrame:
    """Write the six reports on all files that are left, a folder each, and return their rows."""
    totals = added([_left(spark, store, "totals").drop("source")]).checkpoint(eager=True)
    report_rows(totals, asked).repartition("report").write.partitionBy("report").parquet(path)
    return spark.read.schema("item string, value double, report string").parquet(path).select("report", "item", "value")


def changed_rows(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Report rows that are ``gone``, ``new`` or have ``changed``, with their values before and after.

    Values that differ by less than ``tolerance`` of the larger one are equal.
    """
    old, new = before.toDF("report", "item", "before").withColumn("was", F.lit(True)), after.toDF("_report", "_item", "after").withColumn("is", F.lit(True))
    both = old.join(new, (F.col("report") == F.col("_report")) & F.col("item").eqNullSafe(F.col("_item")), "full")
    apart = F.abs(F.col("before") - F.col("after")) > tolerance * F.greatest(F.abs("before"), F.abs("after"))
    change = F.when(F.col("is").isNull(), "gone").when(F.col("was").isNull(), "new").when(apart, "changed")
    rows = both.select(F.coalesce("report", "_report").alias("report"), F.coalesce("item", "_item").alias("item"), change.alias("change"), "before", "after")
    return rows.where(F.col("change").isNotNull())
