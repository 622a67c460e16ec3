"""Streaming jobs over arriving raw log lines.

Each job streams the raw-line table (or a landing folder with the same schema), processes
everything available, can be stopped and started again from its checkpoint, and returns its
result table. A replayed line counts once, however late its copy comes: the ids of the lines
that a job counts stay in its state.

Lateness: an entry is on time when it arrives (``received_at``) at most two hours after its own
wall-clock time. Windowed counts apply this rule to each line by itself. They use no watermark,
which would also drop lines that are on time but stand in a file that is read later.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.predicates import is_alert, level_is, message_has, raw_may_match
from loglens.functions.time import wall_micros, wall_seconds_exact
from loglens.operators.sessions import CELL, sessions_of_cells, time_cell
from loglens.plans.reports import FATAL, PREFIX_ERROR, fatal_error_matches
from loglens.schema import ENTRY_COLUMNS
from loglens.sources.entries import parse_lines
from loglens.sources.sinks import run_dir
from loglens.sources.tables import table_path
from loglens.streaming.current import keep_current, read_current
from loglens.streaming.runner import file_as_glob, read_line_stream, run_append, run_with_restart

ON_TIME_S = 2 * 3600
BURST_GAP_S = 60


def _lines(spark: SparkSession, data_dir: str, table: str = "log_lines") -> DataFrame:
    return read_line_stream(spark, file_as_glob(table_path(data_dir, table)))


def _folders(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    root = run_dir(spark, job, out_dir)
    return os.path.join(root, "result"), os.path.join(root, "checkpoint")


def on_time(entries: DataFrame, within_s: int = ON_TIME_S) -> DataFrame:
    """Entries that arrived at most ``within_s`` after their wall-clock time."""
    limit = F.timestamp_add("SECOND", F.lit(within_s), F.col("local_ts"))
    return entries.where(F.col("local_ts").isNotNull() & (F.col("received_at") <= limit))


def _current(
    spark: SparkSession, job: str, out_dir: str | None, stream: DataFrame, merge: Callable[[DataFrame], DataFrame], day: str | None = None
) -> DataFrame:
    """Run a stream into a table that is kept current, and return the table."""
    table, checkpoint = _folders(spark, job, out_dir)
    run_with_restart(lambda: keep_current(stream, day, merge, table, checkpoint))
    return read_current(spark, table, stream.schema)


def summed(rows: DataFrame) -> DataFrame:
    """Rows that agree in all columns but ``n`` as one, with the sum of their ``n``."""
    return rows.groupBy(*[c for c in rows.columns if c != "n"]).agg(F.sum("n").alias("n"))


def incremental_ingest_with_restart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append typed entries as lines arrive; a replayed line_id never adds a row.

    Seen line ids are kept in the stream's state for good, since a replay may
    come at any later time.
    """
    sink, checkpoint = _folders(spark, "incremental_ingest_with_restart", out_dir)
    entries = parse_lines(_lines(spark, data_dir)).dropDuplicates(["line_id"]).select(*ENTRY_COLUMNS)
    run_with_restart(lambda: run_append(entries, sink, checkpoint))
    return spark.read.parquet(sink)


def stream_dedupe_replays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each distinct raw line once, however far apart its copies arrive."""
    sink, checkpoint = _folders(spark, "stream_dedupe_replays", out_dir)
    unique = _lines(spark, data_dir).dropDuplicates(["line_id"])
    run_with_restart(lambda: run_append(unique, sink, checkpoint))
    return spark.read.parquet(sink)


def stream_late_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route entries arriving more than two hours after their wall-clock time to a side table."""
    sink, checkpoint = _folders(spark, "stream_late_line_quarantine", out_dir)
    entries = parse_lines(_lines(spark, data_dir), keep=["received_at"])
    limit = F.timestamp_add("SECOND", F.lit(ON_TIME_S), F.col("local_ts"))
    late = entries.where(F.col("local_ts").isNotNull() & (F.col("received_at") > limit)).select(
        "line_id",
        "local_ts",
        "received_at",
        F.floor(wall_seconds_exact("received_at") - wall_seconds_exact("local_ts"))
        .cast("bigint")
        .alias("delay_s"),
    ).dropDuplicates(["line_id"])
    run_with_restart(lambda: run_append(late, sink, checkpoint))
    return spark.read.parquet(sink)


def stream_errors_by_node(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current count of fatal error entries per node."""
    hits = parse_lines(_lines(spark, data_dir)).where(fatal_error_matches()).select("line_id", "node")
    ones = hits.dropDuplicates(["line_id"]).select("node", F.lit(1).cast("bigint").alias("n"))
    return _current(spark, "stream_errors_by_node", out_dir, ones, summed)


def stream_latest_prefix_error(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest date of a fatal message-prefix error, kept current; one row, null if none."""
    hits = parse_lines(_lines(spark, data_dir)).where(level_is(FATAL) & message_has(PREFIX_ERROR))
    latest = lambda rows: rows.agg(F.max("latest_date").alias("latest_date"))
    return latest(_current(spark, "stream_latest_prefix_error", out_dir, hits.select(F.col("log_date").alias("latest_date")), latest))


def stream_first_fatal_per_node(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First fatal entry per node; a late line with an earlier time replaces the answer."""
    lines = _lines(spark, data_dir).where(raw_may_match(FATAL))
    fatal = parse_lines(lines).where(level_is(FATAL) & F.col("local_ts").isNotNull())
    first = lambda rows: rows.groupBy("node").agg(F.min(F.struct("first_ts", "line_id")).alias("_first")).select("node", "_first.*")
    return _current(spark, "stream_first_fatal_per_node", out_dir, fatal.select("node", F.col("local_ts").alias("first_ts"), "line_id"), first)


def window_entries(lines: DataFrame, length_s: int, slide_s: int | None = None, only: Column | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """A row with ``n`` = 1 for every window (``window_start``) that an on-time entry lies in.

    Windows start at whole multiples of ``slide_s`` (the length, if not given) of the wall clock.
    """
    slide = slide_s or length_s
    entries = on_time(parse_lines(lines, keep=["received_at"]))
    entries = (entries if only is None else entries.where(only)).select("line_id", "local_ts", *by).dropDuplicates(["line_id"])
    last = F.timestamp_add("MICROSECOND", F.pmod(wall_micros("local_ts"), F.lit(slide * 1_000_000)) * -1, F.col("local_ts"))
    starts = F.array(*[F.timestamp_add("SECOND", F.lit(-back), last) for back in range(0, length_s, slide)])
    return entries.select(F.explode(starts).alias("window_start"), *by, F.lit(1).cast("bigint").alias("n"))


def stream_fatal_counts_10min(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """On-time fatal entries per ten-minute window of the wall clock."""
    fatal = window_entries(_lines(spark, data_dir).where(raw_may_match(FATAL)), 600, only=level_is(FATAL))
    return _current(spark, "stream_fatal_counts_10min", out_dir, fatal, summed, "window_start")


def stream_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """On-time entries of any level per calendar hour of the wall clock."""
    return _current(spark, "stream_hourly_counts", out_dir, window_entries(_lines(spark, data_dir), 3600), summed, "window_start")


def stream_alert_bursts_sliding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_alerts: int = 3
) -> DataFrame:
    """Nodes with at least ``min_alerts`` on-time alerts in a five-minute window sliding by a minute."""
    alerts = window_entries(_lines(spark, data_dir), 300, 60, is_alert(), ("node",))
    return _current(spark, "stream_alert_bursts_sliding", out_dir, alerts, summed, "window_start").where(F.col("n") >= min_alerts)


def alert_minutes(logs: dict[str, DataFrame], gap_s: int = BURST_GAP_S) -> DataFrame:
    """Alert entries of several streams of raw lines, each as a filled cell of its log and node."""

    def alerts(log: str, lines: DataFrame) -> DataFrame:
        rows = parse_lines(lines).where(is_alert() & F.col("local_ts").isNotNull())
        return rows.select(F.lit(log).alias("log"), "line_id", "node", "local_ts")

    seen_once = reduce(DataFrame.unionByName, [alerts(log, lines) for log, lines in logs.items()]).dropDuplicates(["log", "line_id"])
    ts = F.col("local_ts")
    return seen_once.select("log", "node", time_cell(ts, gap_s).alias(CELL), ts.alias("first"), ts.alias("end"), F.lit(1).cast("bigint").alias("n"))


def merged_minutes(rows: DataFrame) -> DataFrame:
    """Filled cells from parts of them, in any order."""
    return rows.groupBy("log", "node", CELL).agg(F.min("first").alias("first"), F.max("end").alias("end"), F.sum("n").alias("n"))


def bursts_of_minutes(minutes: DataFrame, gap_s: int = BURST_GAP_S) -> DataFrame:
    """Each node's alert bursts, from its minutes with alerts."""
    return sessions_of_cells(minutes, ["log", "node"], gap_s).select("log", "node", F.col("start").alias("burst_start"), F.col("end").alias("burst_end"), "n")


def node_burst_sessions_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert bursts per node of the log and of the incident spools, as lines arrive in any order.

    The table that is kept current has a row for each minute in which a node raised alerts.
    Bursts follow from neighbouring minutes, so a late alert extends a burst or joins two
    without any burst of old having to be found and taken back.
    """
    logs = {name: _lines(spark, data_dir, name) for name in ("log_lines", "incident_lines")}
    return bursts_of_minutes(_current(spark, "node_burst_sessions_streaming", out_dir, alert_minutes(logs), merged_minutes, "first"))
