"""Plan shape: reports stay inside the JVM, and selective ones filter at the scan."""

import re

import pytest
from pyspark.sql import functions as F

from loglens.plans import incidents, jobs
from loglens.sources import tables
from loglens.sources.entries import structure as entries_table

CORE = [
    "monday_machine_check_count",
    "resynch_mean_by_weekday",
    "busiest_hours_top5",
    "least_kernrtsp_nodes",
    "latest_prefix_error_date",
    "fatal_errors_by_node",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["count_matching_entries", "daily_level_counts", "fatal_storm_minutes"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_selective_report_filters_raw_text_at_the_scan(spark, sf001):
    entries = jobs.entries_of(spark, sf001, "FATAL", "machine check interrupt")
    plan = _plan(entries)
    assert "StringContains(value,FATAL)" in plan


def test_whitespace_is_collapsed_once_for_each_line(spark, sf001):
    assert _plan(jobs.entries_of(spark, sf001)).count("regexp_replace(value") == 1


def test_bursts_parse_the_log_once(spark, sf001):
    plan = _plan(jobs.node_alert_bursts(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def _long_moves(df, column):
    """How many shuffles of a plan carry ``column``."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return sum(f"{column}#" in columns for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan))


def test_the_heatmap_moves_no_weekday_names(spark, sf001):
    assert _long_moves(jobs.weekday_hour_heatmap(spark, sf001), "weekday") == 0


def test_case_files_move_long_lines_once(spark, sf001):
    entries = incidents.entries_of_logs({"log": tables.log_lines(spark, sf001)})
    assert _long_moves(incidents.case_files(entries), "line") == 1


def test_entries_for_a_partitioned_table_move_once(spark):
    # Made-up lines: half of them on one day, some without a readable date, the first hundred delivered twice.
    day = "CASE WHEN id % 2 = 0 THEN '2005.07.04' WHEN id % 41 = 1 THEN 'never' ELSE concat('2005.08.', 10 + id % 20) END"
    text = f"concat('- 1 ', {day}, ' R1 2005-07-04-01.00.00.0 R1 RAS KERNEL INFO ', id)"
    lines = spark.range(20000).union(spark.range(100)).selectExpr("id AS line_id", f"{text} AS value")
    entries = entries_table(lines, by="log_date")
    assert _long_moves(entries, "message") == 1
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        placed = entries.withColumn("task", F.spark_partition_id()).groupBy("log_date").agg(F.count_distinct("task").alias("tasks")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.tasks > 1 for r in placed if str(r.log_date) == "2005-07-04"} == {True}
    assert {r.tasks for r in placed if str(r.log_date) != "2005-07-04"} == {1}
    assert sorted(entries.collect(), key=str) == sorted(entries_table(lines).collect(), key=str)
