"""Incidents on midplanes: runs of fatal entries, what was logged around them, and how long faults stay away.

An incident is a run of one midplane's fatal entries, each at most ten minutes after the one
before. Entries of several logs are taken together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.location import OTHER, midplane_of
from loglens.functions.predicates import level_is
from loglens.functions.time import wall_micros
from loglens.operators.sessions import sessions, time_cell
from loglens.plans.reports import FATAL
from loglens.sources.entries import parse_lines

INCIDENT_GAP_S = 600
HOUR_S = 3600
HOUR_MICROS = HOUR_S * 1_000_000


def entries_of_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """Timed entries of several tables of raw lines, each line once per log, with ``log``, ``midplane`` and the raw ``line``."""
    lines = reduce(DataFrame.unionByName, [lines.select("line_id", "value", F.lit(log).alias("log")) for log, lines in logs.items()])
    entries = parse_lines(lines.withColumn("line", F.col("value")), keep=["log", "line"]).where(F.col("local_ts").isNotNull())
    return entries.select("log", "line_id", midplane_of("node").alias("midplane"), "level", "local_ts", "line")


def incidents(entries: DataFrame, gap_s: int = INCIDENT_GAP_S) -> DataFrame:
    """``midplane``, ``start`` and ``end`` of every incident. Copies of a line don't matter."""
    fatal = entries.where(level_is(FATAL) & (F.col("midplane") != OTHER))
    return sessions(fatal, ["midplane"], "local_ts", gap_s).select("midplane", "start", "end")


def case_files(entries: DataFrame, before_s: int = HOUR_S) -> DataFrame:
    """For every incident, all entries of its midplane from ``before_s`` before its start to its end.

    Incidents are looked up by the hours they touch, so each entry meets only the few incidents
    of its hour, and a busy midplane is spread over tasks hour by hour. Lines are long, so they
    move once: where the entries of an hour come together, copies go first, and what is left is
    joined there, without being sorted.
    """
    found = incidents(entries).withColumn("since", F.timestamp_add("SECOND", F.lit(-before_s), F.col("start")))
    hours = F.sequence(time_cell("since", HOUR_S), time_cell("end", HOUR_S), F.lit(HOUR_MICROS))
    looked_up = found.select("*", F.explode(hours).alias("hour"))
    rows = entries.where(F.col("midplane") != OTHER).select("midplane", time_cell("local_ts", HOUR_S).alias("hour"), "log", "line_id", "local_ts", "line")
    once = rows.repartition("midplane", "hour").distinct()
    inside = once.join(looked_up.hint("shuffle_hash"), ["midplane", "hour"]).where(F.col("local_ts").between(F.col("since"), F.col("end")))
    offset = (wall_micros("local_ts") - wall_micros("start")) / 1e6
    return inside.select("midplane", F.col("start").alias("incident_start"), "log", "line_id", offset.alias("offset_s"), F.col("line").alias("value"))


def fault_free_times(entries: DataFrame) -> DataFrame:
    """The share of midplanes that are still free of faults so many hours after an incident.

    The time after a midplane's last incident shows only that it lasted until the logs end. It
    counts among those at risk up to there (a Kaplan-Meier estimate). Lengths are whole hours,
    so the last steps run over one row for each hour of the logs at most.
    """
    following = F.lead("start").over(Window.partitionBy("midplane").orderBy("start"))
    spans = incidents(entries).withColumn("next", following).crossJoin(entries.agg(F.max("local_ts").alias("last")))
    length = wall_micros(F.coalesce("next", "last")) - wall_micros("end")
    spans = spans.select(((length - F.pmod(length, F.lit(HOUR_MICROS))) / HOUR_MICROS).cast("bigint").alias("hours"), F.col("next").isNotNull().alias("finished"))
    lengths = spans.groupBy("hours").agg(F.count(F.lit(1)).alias("n"), F.count_if("finished").alias("failed"))
    longer = Window.orderBy(F.col("hours").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = lengths.withColumn("at_risk", F.sum("n").over(longer)).where(F.col("failed") > 0)
    return at_risk.select("hours", "at_risk", "failed", F.product(1 - F.col("failed") / F.col("at_risk")).over(shorter).alias("survival"))
