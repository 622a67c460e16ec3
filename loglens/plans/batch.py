"""One entry point that parses the raw log once and writes all six reports.

Parsing is the expensive step, so it runs once: the typed entries (replayed copies removed) are
written as a Parquet table in the run folder. One pass over them gives the totals from which all
six reports follow. A lost executor re-reads stored rows instead of parsing the log again.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans import reports as R
from loglens.plans.totals import Questions, report_facts, totals_of, typed_reports
from loglens.sources.entries import structure
from loglens.sources.sinks import write_report


def all_reports(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    weekday: str = R.WEEKDAY,
    level: str = R.FATAL,
    fault_phrase: str = R.MACHINE_CHECK,
    resynch_phrase: str = R.RESYNCH,
    unit: str = R.SECONDS_UNIT,
    k: int = R.TOP_HOURS,
    flag: str = R.KERNRTSP,
    prefix_phrase: str = R.PREFIX_ERROR,
    error_phrase: str = R.ERROR_WORD,
) -> DataFrame:
    """Write the six reports below ``out_dir``; one row per report with its row count."""
    asked = Questions(weekday, level, fault_phrase, resynch_phrase, unit, k, flag, level, prefix_phrase, level, error_phrase)
    entries_path, totals_path = os.path.join(out_dir, "entries"), os.path.join(out_dir, "totals")
    structure(lines).write.mode("errorifexists").parquet(entries_path)
    totals = totals_of(spark.read.parquet(entries_path).select(report_facts(asked).alias("facts")))
    totals.write.mode("errorifexists").parquet(totals_path)
    counts = []
    for name, report in typed_reports(spark.read.schema(totals.schema).parquet(totals_path), asked).items():
        path = write_report(report, os.path.join(out_dir, name))
        written = spark.read.schema(report.schema).parquet(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)
