"""Runnable jobs over a folder of stored log tables.

Each job takes a session and the folder holding the tables
(``log_lines.parquet``, ``csv_lines.parquet``, ``log_archive.parquet``),
builds one lazy plan and, where the job's purpose is a saved output, writes
it below ``out_dir`` (default: a fresh folder under the session's shared
folder) and returns the written result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.predicates import raw_may_match
from loglens.operators.dedupe import delivery_counts, distinct_lines
from loglens.operators.pairing import pair_by_content
from loglens.plans import approx as A
from loglens.plans import clocks as C
from loglens.plans import incidents as I
from loglens.plans import profiles as P
from loglens.plans import quality as Q
from loglens.plans import reports as R
from loglens.plans import sequences as S
from loglens.plans.batch import all_reports
from loglens.plans.refresh import refresh_by_month
from loglens.plans.totals import Questions, report_facts, report_rows, totals_of
from loglens.plans.severity import message_severity_changes as severity_changes
from loglens.plans.sql_views import ENTRIES_BY_PHRASE_SQL, LATEST_FAULT_SQL, register_view
from loglens.plans.withdrawal import changed_rows, load_lines, withdraw_files, write_current_reports
from loglens.sources import tables
from loglens.sources.archive import current_version, entries_as_archive_rows, seed_archive
from loglens.sources.archive import merge_into_archive as merge_archive
from loglens.sources.csv_formats import parse_legacy_csv, read_quoted_csv, write_quoted_csv
from loglens.sources.entries import parse_lines, structure
from loglens.sources.sinks import read_report, run_dir, write_report
from loglens.sources.strict import load_files


def _saved(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    path = write_report(df, run_dir(spark, job, out_dir))
    return read_report(spark, path)


def entries_of(spark: SparkSession, data_dir: str, *words: str, case_insensitive: bool = False) -> DataFrame:
    """Parsed entries of the raw log, copies kept.

    ``words`` are words a matching line must contain; lines lacking any of
    them are dropped before tokenizing, which saves the parsing work for the
    bulk of the log in selective reports.
    """
    lines = tables.log_lines(spark, data_dir)
    if words:
        lines = lines.where(raw_may_match(*words, case_insensitive=case_insensitive))
    return parse_lines(lines)


def structure_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed entry table (one row per distinct line) and return it."""
    entries = structure(tables.log_lines(spark, data_dir))
    path = write_report(entries, run_dir(spark, "structure_log_lines", out_dir), single_file=False)
    return read_report(spark, path)


def monday_machine_check_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weekday: str = R.WEEKDAY,
    level: str = R.FATAL,
    phrase: str = R.MACHINE_CHECK,
) -> DataFrame:
    """Save and return how many faults of a kind fell on a weekday."""
    report = R.weekday_fault_count(entries_of(spark, data_dir, level, phrase), weekday, level, phrase)
    return _saved(spark, report, "monday_machine_check_count", out_dir)


def resynch_mean_by_weekday(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    phrase: str = R.RESYNCH,
    unit: str = R.SECONDS_UNIT,
) -> DataFrame:
    """Save and return the mean duration that messages with ``phrase`` report, per weekday."""
    report = R.mean_duration_by_weekday(entries_of(spark, data_dir, phrase, unit), phrase, unit)
    return _saved(spark, report, "resynch_mean_by_weekday", out_dir)


def busiest_hours_top5(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = R.TOP_HOURS
) -> DataFrame:
    """Save and return the ``k`` hours of the day with the most entries."""
    saved = _saved(spark, R.busiest_hours(entries_of(spark, data_dir), k), "busiest_hours_top5", out_dir)
    return saved.orderBy(F.col("n").desc(), F.col("hour").asc())


def least_kernrtsp_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, flag: str = R.KERNRTSP
) -> DataFrame:
    """Save and return the nodes with the fewest alerts of a kind, of those that have any."""
    report = R.least_alerting_nodes(entries_of(spark, data_dir, flag), flag)
    return _saved(spark, report, "least_kernrtsp_nodes", out_dir)


def latest_prefix_error_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = R.FATAL,
    phrase: str = R.PREFIX_ERROR,
) -> DataFrame:
    """Save and return the last day on which a fault was logged."""
    report = R.latest_fault_date(entries_of(spark, data_dir, level, phrase), level, phrase)
    return _saved(spark, report, "latest_prefix_error_date", out_dir)


def fatal_errors_by_node(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = R.FATAL,
    phrase: str = R.ERROR_WORD,
) -> DataFrame:
    """Save and return how many entries of ``level`` mention ``phrase``, in any case, per node."""
    report = R.errors_by_node(entries_of(spark, data_dir, level), level, phrase)
    return _saved(spark, report, "fatal_errors_by_node", out_dir)


def count_matching_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_matching(entries_of(spark, data_dir))


# --- descriptive reports -------------------------------------------------------------


def alert_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.alert_flag_counts(entries_of(spark, data_dir))


def busiest_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.busiest_days(entries_of(spark, data_dir))


def busiest_hours_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.busiest_hours_per_weekday(entries_of(spark, data_dir))


def component_level_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.component_level_matrix(entries_of(spark, data_dir))


def daily_distinct_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_distinct_nodes(entries_of(spark, data_dir))


def daily_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_level_counts(entries_of(spark, data_dir))


def fatal_by_rack_midplane(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fatal_by_rack_midplane(entries_of(spark, data_dir, R.FATAL))


def fatal_share_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fatal_share_by_node(entries_of(spark, data_dir))


def fault_count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fault_count_by_weekday(entries_of(spark, data_dir, R.FATAL, R.MACHINE_CHECK))


def hourly_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.hourly_counts_by_day(entries_of(spark, data_dir))


def latest_fault_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_fault_per_node(entries_of(spark, data_dir, R.FATAL, R.PREFIX_ERROR))


def least_alerting_nodes_per_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.least_alerting_nodes_per_flag(entries_of(spark, data_dir))


def node_field_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.node_field_mismatch(entries_of(spark, data_dir))


def node_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.node_first_last_seen(entries_of(spark, data_dir))


def phrase_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.phrase_counts_by_month(entries_of(spark, data_dir))


def resynch_duration_stats_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.resynch_duration_stats(entries_of(spark, data_dir, R.RESYNCH, R.SECONDS_UNIT))


def top_error_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    report = P.top_error_nodes(entries_of(spark, data_dir, R.FATAL))
    return report.orderBy(F.col("n").desc(), F.col("node").asc())


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.weekday_hour_counts(entries_of(spark, data_dir))


def weekday_of_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.weekday_of_entries(entries_of(spark, data_dir))


def message_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    durations = R.resynch_durations(entries_of(spark, data_dir, R.RESYNCH))
    return distinct_lines(durations.drop("log_date"))


def level_totals_archive_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = tables.log_archive(spark, data_dir).groupBy("level").agg(
        F.count(F.lit(1)).alias("from_archive")
    )
    parsed = distinct_lines(entries_of(spark, data_dir).select("line_id", "level"))
    log = parsed.groupBy("level").agg(F.count(F.lit(1)).alias("from_log"))
    both = archive.join(log, archive["level"].eqNullSafe(log["level"]), "full")
    return both.select(
        F.coalesce(archive["level"], log["level"]).alias("level"),
        F.coalesce("from_archive", F.lit(0)).cast("bigint").alias("from_archive"),
        F.coalesce("from_log", F.lit(0)).cast("bigint").alias("from_log"),
    )


# --- clocks --------------------------------------------------------------------------


def date_midnight_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.date_midnight_epoch(entries_of(spark, data_dir))


def epoch_to_utc_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.epoch_to_utc_date(entries_of(spark, data_dir))


def epoch_clock_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.epoch_clock_mismatch(entries_of(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.late_arrival_report(tables.log_lines(spark, data_dir))


# --- timing of entries ---------------------------------------------------------------


def node_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.node_alert_bursts(entries_of(spark, data_dir))


def fatal_propagation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fatal_propagation_groups(entries_of(spark, data_dir, R.FATAL))


def mean_gap_between_fatals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mean_gap_between_fatals(entries_of(spark, data_dir, R.FATAL))


def fatal_storm_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fatal_storm_minutes(entries_of(spark, data_dir, R.FATAL))


def fatal_storm_propagation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm minutes of the incident spools with the chains of failing nodes in them."""
    return S.storm_propagation_overlap(parse_lines(tables.incident_lines(spark, data_dir).where(raw_may_match(R.FATAL))))


def alert_precursor_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert categories of the incident spools that announce others within the hour."""
    return S.alert_precursor_rules(parse_lines(tables.incident_lines(spark, data_dir)))


def node_hour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.node_hour_anomalies(entries_of(spark, data_dir))


def message_severity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message templates that became more or less often fatal at some date."""
    return severity_changes(entries_of(spark, data_dir))


# --- incidents -----------------------------------------------------------------------


def _incident_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.entries_of_logs({"log_lines": tables.log_lines(spark, data_dir), "incident_lines": tables.incident_lines(spark, data_dir)})


def incident_case_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return, for every incident, what its midplane logged from an hour before to its end."""
    files = I.case_files(_incident_entries(spark, data_dir))
    return read_report(spark, write_report(files, run_dir(spark, "incident_case_files", out_dir), single_file=False))


def fault_free_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a midplane stays free of faults for so many hours after an incident."""
    return I.fault_free_times(_incident_entries(spark, data_dir))


# --- raw line quality ----------------------------------------------------------------


def line_width_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.line_width_histogram(tables.log_lines(spark, data_dir))


def bad_line_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bad_line_reason_counts(tables.log_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid entries and quarantined lines to two tables; return the quarantine.

    The classification of distinct lines is checkpointed once, so both
    tables come from the same single pass and every line lands in exactly
    one of them.
    """
    root = run_dir(spark, "quarantine_bad_lines", out_dir)
    classified = distinct_lines(Q.classify_lines(tables.log_lines(spark, data_dir))).checkpoint(eager=True)
    valid, quarantine = Q.split_classified(classified)
    valid.write.parquet(f"{root}/entries")
    quarantine.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def dedupe_replayed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per distinct line with its delivery count; return that table."""
    deduped = delivery_counts(tables.log_lines(spark, data_dir))
    path = write_report(deduped, run_dir(spark, "dedupe_replayed_lines", out_dir), single_file=False)
    return read_report(spark, path)


def strict_load_by_spool_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the entries of spool files that can be read throughout; return the verdict on each file."""
    store = run_dir(spark, "strict_load_by_spool_file", out_dir)
    return load_files(tables.log_lines(spark, data_dir), store, "log_lines")


# --- file formats and tables ---------------------------------------------------------


def convert_to_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export entries as a headerless quoted CSV folder and return it read back.

    The export holds the ten entry fields only.  To give each row read back
    its ``line_id`` again, rows are paired with the entries by content:
    identical rows are numbered within their group on both sides, so even
    repeated texts pair one to one.
    """
    entries = structure(tables.log_lines(spark, data_dir))
    path = run_dir(spark, "convert_to_csv", out_dir)
    write_quoted_csv(entries, path)
    back = read_quoted_csv(spark, path)
    return pair_by_content(entries, back)


def load_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_legacy_csv(tables.csv_lines(spark, data_dir))


def legacy_csv_damage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What answers taken from a legacy export of this log would get wrong, line by line."""
    return Q.legacy_csv_damage(tables.log_lines(spark, data_dir))


def partitioned_entry_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write entries partitioned by log_date (null dates in their own partition).

    The result describes the written table: entries per partition, counted
    from the files' partition values. A large day is split over several tasks
    and files.
    """
    path = run_dir(spark, "partitioned_entry_table", out_dir)
    entries = structure(tables.log_lines(spark, data_dir), by="log_date")
    entries.write.partitionBy("log_date").parquet(path)
    written = spark.read.schema(entries.schema).parquet(path)
    return written.groupBy("log_date").agg(F.count(F.lit(1)).alias("n"))


def merge_into_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None, archive: str | None = None) -> DataFrame:
    """Merge newly parsed entries into the versioned archive at ``archive``; merging them again adds nothing.

    An archive without a version, such as the fresh one below ``out_dir`` that is used by
    default, starts with the stored archive table.
    """
    root = archive or run_dir(spark, "merge_into_archive", out_dir)
    if current_version(spark, root) is None:
        seed_archive(spark, root, tables.log_archive(spark, data_dir))
    return merge_archive(spark, root, entries_as_archive_rows(tables.log_lines(spark, data_dir)))


# --- SQL over registered views -------------------------------------------------------


def entries_by_phrase_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    view = register_view(structure(tables.log_lines(spark, data_dir)), "entries")
    return spark.sql(ENTRIES_BY_PHRASE_SQL.format(view=view), args={"level": R.FATAL, "phrase": R.PREFIX_ERROR})


def latest_prefix_error_date_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    view = register_view(parse_legacy_csv(tables.csv_lines(spark, data_dir)), "legacy_csv_entries")
    report = spark.sql(LATEST_FAULT_SQL.format(view=view), args={"level": R.FATAL, "phrase": R.PREFIX_ERROR})
    return _saved(spark, report, "latest_prefix_error_date_csv", out_dir)


def latest_prefix_error_date_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    view = register_view(tables.log_archive(spark, data_dir), "archive")
    report = spark.sql(LATEST_FAULT_SQL.format(view=view), args={"level": R.FATAL, "phrase": R.PREFIX_ERROR})
    return _saved(spark, report, "latest_prefix_error_date_archive", out_dir)


# --- approximate and sampled reports -------------------------------------------------


def approx_distinct_nodes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_nodes_per_day(entries_of(spark, data_dir))


def approx_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_messages(entries_of(spark, data_dir))


def approx_resynch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_resynch_quantiles(entries_of(spark, data_dir, R.RESYNCH, R.SECONDS_UNIT))


def approx_heavy_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.heavy_message_templates(entries_of(spark, data_dir))


def approx_fatal_counts_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fatal_counts_by_node(entries_of(spark, data_dir, R.FATAL))


def sampled_hour_counts(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Hour counts from a 1% line sample, drawn before parsing."""
    sampled = A.sample_lines(tables.log_lines(spark, data_dir), fraction)
    return A.sampled_hour_counts(parse_lines(sampled), fraction)


def all_reports_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **questions: str | int
) -> DataFrame:
    """Parse the raw log once and write all six reports; ``questions`` are parameters of ``all_reports``."""
    root = run_dir(spark, "all_reports_batch", out_dir)
    return all_reports(spark, tables.log_lines(spark, data_dir), root, **questions)


def text_log_reports(
    spark: SparkSession, paths: str | list[str], out_dir: str, **questions: str | int
) -> DataFrame:
    """Write all six reports on plain text log files below ``out_dir``."""
    return all_reports(spark, tables.read_text_log(spark, paths), out_dir, **questions)


def incremental_report_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring all six reports up to date month by month of arrival; return their rows."""
    return refresh_by_month(tables.log_lines(spark, data_dir), run_dir(spark, "incremental_report_refresh", out_dir))


def withdraw_spool_files(spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "spool/c3/") -> DataFrame:
    """Load the log, take out all files whose name starts with ``prefix``, and return the report rows that this changes."""
    root = run_dir(spark, "withdraw_spool_files", out_dir)
    lines, store = tables.log_lines(spark, data_dir), f"{root}/store"
    load_lines(lines, store)
    before = write_current_reports(spark, store, f"{root}/before")
    withdraw_files(lines.where(F.col("source").startswith(prefix)), store)
    return changed_rows(before, write_current_reports(spark, store, f"{root}/after"))


def text_log_answers(spark: SparkSession, paths: str | list[str], out_dir: str, asked: Questions = Questions()) -> DataFrame:
    """Answer the six reports' questions on plain text log files, as one CSV report with a header below ``out_dir``.

    Every line counts, equal ones too. Returns the rows of the report: report, item and value.
    """
    entries = parse_lines(tables.read_text_log(spark, paths))
    totals = totals_of(entries.select(report_facts(asked).alias("facts"))).checkpoint(eager=True)
    path = run_dir(spark, "text_log_answers", out_dir)
    report_rows(totals, asked).orderBy("report", "item").coalesce(1).write.option("header", "true").csv(path)
    return spark.read.schema("report string, item string, value double").option("header", "true").csv(path)
