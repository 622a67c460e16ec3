"""Gap-based sessions (bursts, chains) of time-ordered events, without ordering events.

A session is a maximal run of a key's events, ordered by time, in which each event follows the
previous one by at most ``gap_s`` seconds. Time is cut into cells as wide as the gap. Events of
one cell always share a session, so a cell is reduced to its first and last time and its count
by an ordinary aggregate, which starts before any shuffle: a storm of events in one second, or
a node that writes a third of the log, costs no task more than others.

Cells are then joined in two levels. Within a span of time (a day by default) a window over the
span's few cells finds where sessions start. Across spans only one row each is left, which says
whether the span's first session continues an earlier one. Both windows have at most one row for
each cell of a span, or for each span, however many events there are; with no keys at all, the
second one holds a row for each day of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.time import wall_micros

CELL = "_cell"
DAY_S = 86400


def time_cell(ts: Column | str, width_s: int) -> Column:
    """Start of the stretch of ``width_s`` seconds that holds a time, in microseconds."""
    micros = wall_micros(ts)
    return micros - F.pmod(micros, F.lit(width_s * 1_000_000))


def _apart(earlier: Column, later: Column, gap_s: int) -> Column:
    """``later`` lies more than ``gap_s`` seconds after ``earlier``, or there is no earlier time."""
    return earlier.isNull() | (later > F.timestamp_add("SECOND", F.lit(gap_s), earlier))


def filled_cells(df: DataFrame, keys: Sequence[str], ts: str, gap_s: int) -> DataFrame:
    """One row per key and non-empty cell (``_cell``): its ``first`` and last time (``end``) and ``n`` events."""
    return df.groupBy(*keys, time_cell(ts, gap_s).alias(CELL)).agg(F.min(ts).alias("first"), F.max(ts).alias("end"), F.count(F.lit(1)).alias("n"))


def session_cells(
    df: DataFrame, keys: Sequence[str], ts: str, gap_s: int, bucket_s: int = DAY_S, start_col: str = "session_start"
) -> DataFrame:
    """One row per key and non-empty cell (``_cell``): the start of its session, its last time ``end`` and ``n`` events.

    ``bucket_s`` is the length of the spans in which cells are joined first; it changes no result.
    """
    return joined_cells(filled_cells(df, keys, ts, gap_s), keys, gap_s, bucket_s, start_col)


def _joined_in_spans(cells: DataFrame, keys: list[str], gap_s: int, bucket_s: int) -> DataFrame:
    """Cells with their span (``_span``) and the start of their session as far as it lies in the span (``_start``)."""
    cells = cells.withColumn("_span", F.col(CELL) - F.pmod(F.col(CELL), F.lit(bucket_s * 1_000_000)))
    in_span = Window.partitionBy(*keys, "_span").orderBy(CELL)
    cells = cells.withColumn("_starts", F.when(_apart(F.lag("end").over(in_span), F.col("first"), gap_s), F.col("first")))
    return cells.withColumn("_start", F.max("_starts").over(in_span.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def joined_cells(cells: DataFrame, keys: Sequence[str], gap_s: int, bucket_s: int = DAY_S, start_col: str = "session_start") -> DataFrame:
    """The start of each filled cell's session."""
    keys, span = list(keys), "_span"
    cells = _joined_in_spans(cells, keys, gap_s, bucket_s)
    over_spans = Window.partitionBy(*keys).orderBy(span)
    spans = cells.groupBy(*keys, span).agg(F.min("first").alias("_head"), F.max("end").alias("_end"), F.max("_start").alias("_latest"))
    spans = spans.withColumn("_new", _apart(F.lag("_end").over(over_spans), F.col("_head"), gap_s))
    known = F.when(F.col("_new") | (F.col("_latest") > F.col("_head")), F.col("_latest"))  # null: the whole span continues a session
    carried = F.max(known).over(over_spans.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col(span).alias("_of_span"), "_head", F.when(~F.col("_new"), carried).alias("_carried"))
    same = F.col(span) == F.col("_of_span")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    start = F.when((F.col("_start") == F.col("_head")) & F.col("_carried").isNotNull(), F.col("_carried")).otherwise(F.col("_start"))
    return cells.join(spans, same).select(*keys, CELL, start.alias(start_col), "end", "n")


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_s: int, bucket_s: int = DAY_S) -> DataFrame:
    """One row per session: keys, ``start``, ``end`` and ``n`` events."""
    return sessions_of_cells(filled_cells(df, keys, ts, gap_s), keys, gap_s, bucket_s)


def sessions_of_cells(cells: DataFrame, keys: Sequence[str], gap_s: int, bucket_s: int = DAY_S) -> DataFrame:
    """One row per session of filled cells: keys, ``start``, ``end`` and ``n`` events.

    Where there are keys, what is left of each key's spans is few enough to be joined in one
    window, without reading the cells twice.
    """
    keys, ends = list(keys), (F.max("end").alias("end"), F.sum("n").alias("n"))
    if not keys:
        return joined_cells(cells, keys, gap_s, bucket_s, "start").groupBy("start").agg(*ends)
    pieces = _joined_in_spans(cells, keys, gap_s, bucket_s).groupBy(*keys, "_span", "_start").agg(*ends)
    of_key = Window.partitionBy(*keys).orderBy("_start")
    starts = F.when(_apart(F.lag("end").over(of_key), F.col("_start"), gap_s), F.col("_start"))
    pieces = pieces.withColumn("_starts", starts)
    start = F.max("_starts").over(of_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return pieces.withColumn("start", start).groupBy(*keys, "start").agg(*ends)
