"""Top-k, minimum-with-ties and per-group ranking.

All of them run on aggregated groups, never on raw rows.  Global top-k uses
``orderBy().limit()``, which Spark plans as a per-partition top-k followed by
one small merge (``TakeOrderedAndProject``), so no task ever holds more than
k rows per input partition.  Ranking within groups uses a window that Spark
prunes per partition before the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: str, descending: bool, tie_break: Sequence[str]) -> list[Column]:
    first = F.col(by).desc() if descending else F.col(by).asc()
    return [first, *[F.col(c).asc() for c in tie_break]]


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``by``; ties go to the smaller tie-break values."""
    return df.orderBy(*_order(by, True, tie_break)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    by: str,
    k: int,
    tie_break: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Up to k rows per group with the largest ``by``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*_order(by, True, tie_break))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def min_with_ties(df: DataFrame, by: str, group: Sequence[str] = ()) -> DataFrame:
    """Every row whose ``by`` equals the smallest value (per group, if given).

    The minimum is found with a partial/final aggregate.  A global minimum
    is a scalar subquery, computed once and compared as a constant; group
    minimums are one row per group and are joined back on the group keys.
    Either way the rows stay spread over all tasks instead of funnelling
    into one window partition.
    """
    if group:
        mins = df.groupBy(*group).agg(F.min(by).alias("_min"))
        return df.join(mins, list(group)).where(F.col(by) == F.col("_min")).drop("_min")
    lowest = df.agg(F.min(by))
    return df.where(F.col(by) == lowest.scalar())
