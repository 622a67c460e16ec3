"""Reports on the timing of entries: bursts, storms, gaps and unusual hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.location import OTHER, midplane_of, rack_of
from loglens.functions.predicates import is_alert, level_is
from loglens.functions.time import truncate_ntz, wall_seconds_exact
from loglens.operators.components import component_labels
from loglens.operators.dedupe import distinct_lines
from loglens.operators.precedence import precedence
from loglens.operators.sessions import CELL, session_cells, sessions, time_cell
from loglens.plans.reports import FATAL


def _timed(entries: DataFrame, cond) -> DataFrame:
    rows = entries.where(cond & F.col("local_ts").isNotNull()).select("line_id", "node", "local_ts")
    return distinct_lines(rows)


def node_alert_bursts(entries: DataFrame, gap_s: int = 60) -> DataFrame:
    """Each node's alert entries grouped into bursts separated by more than ``gap_s``."""
    alerts = _timed(entries, is_alert())
    return sessions(alerts, ["node"], "local_ts", gap_s).select(
        "node",
        F.col("start").alias("burst_start"),
        F.col("end").alias("burst_end"),
        "n",
    )


def fatal_propagation_groups(entries: DataFrame, within_s: int = 1) -> DataFrame:
    """Nodes linked, directly or through others, by fatal entries within ``within_s``.

    Ordered by time, fatal entries form clusters in which consecutive entries
    are at most ``within_s`` apart.  Every pair of entries within ``within_s``
    of each other lies in one cluster, and consecutive entries of a cluster
    link their nodes, so two nodes are connected exactly when a chain of
    shared clusters joins them.  The components of the node-cluster
    membership graph are therefore the link graph's components, found
    without ever listing pairs of entries.
    """
    fatal = _timed(entries, level_is(FATAL))
    return _linked_nodes(_chain_members(fatal, within_s))


def _chain_members(fatal: DataFrame, within_s: int) -> DataFrame:
    """Entries counted by node and stretch of ``within_s`` seconds, with the start of their chain over all nodes."""
    starts = session_cells(fatal, [], "local_ts", within_s, start_col="chain_start").select(CELL, "chain_start")
    counts = fatal.groupBy("node", time_cell("local_ts", within_s).alias(CELL)).agg(F.count(F.lit(1)).alias("n"), F.min("local_ts").alias("local_ts"))
    return counts.join(starts, CELL)


def _linked_nodes(members: DataFrame) -> DataFrame:
    membership = members.select("node", F.col("chain_start").alias("cluster")).distinct()
    labels = component_labels(membership, "node", "cluster")
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return labels.join(sized, "label").select(
        "node", F.col("label").alias("group_id"), "size"
    )


def storm_propagation_overlap(entries: DataFrame, min_nodes: int = 5, within_s: int = 1) -> DataFrame:
    """Storm minutes with the chains of fatal entries in them: a system-wide event has few chains of many racks.

    A chain is a run of fatal entries of any nodes, each at most ``within_s`` after the one
    before. All its nodes belong to one propagation group, whose id is given. Nodes, racks and
    entries are counted within the minute. ``within_s`` has to divide a minute.
    """
    members = _chain_members(_timed(entries, level_is(FATAL)), within_s).checkpoint(eager=True)
    groups = _linked_nodes(members).select("node", "group_id")
    placed = members.withColumn("minute", truncate_ntz("local_ts", "minute")).groupBy("minute", "chain_start", "node").agg(F.sum("n").alias("n"))
    storms = placed.groupBy("minute").agg(F.count_distinct("node").alias("storm_nodes")).where(F.col("storm_nodes") >= min_nodes)
    return placed.join(storms, "minute").join(groups, "node", "left").groupBy("minute", "chain_start").agg(
        F.max("group_id").alias("group_id"),
        F.count(F.lit(1)).alias("nodes"),
        F.count_distinct(rack_of("node")).alias("racks"),
        F.sum("n").alias("n"),
        F.max("storm_nodes").alias("storm_nodes"),
    )


def alert_precursor_rules(entries: DataFrame, within_s: int = 3600) -> DataFrame:
    """Which alert categories announce which others on the same midplane, how reliably and how early."""
    rows = entries.where(is_alert() & F.col("local_ts").isNotNull()).select("line_id", midplane_of("node").alias("midplane"), "alert_flag", "local_ts")
    return precedence(distinct_lines(rows.where(F.col("midplane") != OTHER)), "midplane", "alert_flag", "local_ts", within_s)


def mean_gap_between_fatals(entries: DataFrame) -> DataFrame:
    """Mean seconds between consecutive fatal entries per node with two or more.

    The mean of consecutive gaps telescopes to (last - first) / (n - 1), so a
    per-node aggregate suffices; no per-node ordering is needed.
    """
    fatal = _timed(entries, level_is(FATAL))
    stats = fatal.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("local_ts").alias("_first"),
        F.max("local_ts").alias("_last"),
    ).where(F.col("n") >= 2)
    span = wall_seconds_exact("_last") - wall_seconds_exact("_first")
    return stats.select("node", "n", (span.cast("double") / (F.col("n") - 1)).alias("mean_gap_s"))


def fatal_storm_minutes(entries: DataFrame, min_nodes: int = 5) -> DataFrame:
    """Minutes in which at least ``min_nodes`` distinct nodes logged fatal entries."""
    fatal = _timed(entries, level_is(FATAL))
    minute = truncate_ntz("local_ts", "minute")
    per_minute = fatal.groupBy(minute.alias("minute")).agg(
        F.count_distinct("node").alias("nodes"), F.count(F.lit(1)).alias("n")
    )
    return per_minute.where(F.col("nodes") >= min_nodes)


def node_hour_anomalies(entries: DataFrame, min_hours: int = 24, z_min: float = 3.0) -> DataFrame:
    """Node-hours with an entry count at least ``z_min`` deviations above the node's mean.

    Only nodes with at least ``min_hours`` non-empty hours and a positive
    deviation are scored.  Counts are per (node, hour); the per-node mean and
    population deviation come from a second aggregate over those counts.
    """
    timed = entries.where(F.col("local_ts").isNotNull()).select(
        "line_id", "node", truncate_ntz("local_ts", "hour").alias("hour_start")
    )
    counts = distinct_lines(timed).groupBy("node", "hour_start").agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("node").agg(
        F.count(F.lit(1)).alias("_hours"),
        F.avg("n").alias("_mean"),
        F.stddev_pop("n").alias("_sd"),
    ).where((F.col("_hours") >= min_hours) & (F.col("_sd") > 0))
    scored = counts.join(stats, "node").withColumn("z", (F.col("n") - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.col("z") >= z_min).select("node", "hour_start", "n", "z")
