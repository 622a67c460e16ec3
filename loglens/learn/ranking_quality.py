"""How well scores rank positives above others, exactly and for any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANDS = 256


def ranking_quality(scored: DataFrame, by: Sequence[str], positive: str, score: str) -> DataFrame:
    """The chance ``auc`` that a random positive scores above a random other row, per group ``by``; equal scores count half.

    Null if a group lacks either kind. It equals the count of such pairs, but comes from rank
    sums: rows are counted by distinct score, scores are cut into bands of about equal size, and
    others below are counted within a band and over the bands before it. No task orders more
    than a band of a group.
    """
    by = list(by)
    counts = scored.groupBy(*by, F.col(score).alias("_score")).agg(
        F.count_if(positive).cast("double").alias("_hits"), F.count_if(~F.col(positive)).cast("double").alias("_others")
    ).checkpoint(eager=True)
    borders = counts.agg(F.percentile_approx("_score", [k / BANDS for k in range(1, BANDS)], 10_000)).first()[0] or []
    band = F.size(F.filter(F.array(*map(F.lit, sorted(set(borders)))), lambda border: border <= F.col("_score"))) if borders else F.lit(0)
    counts = counts.withColumn("_band", band)
    earlier_bands = Window.partitionBy(*by).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    earlier_scores = Window.partitionBy(*by, "_band").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.groupBy(*by, "_band").agg(F.sum("_others").alias("_in_band")).withColumn("_below", F.coalesce(F.sum("_in_band").over(earlier_bands), F.lit(0.0)))
    ranked = counts.withColumn("_before", F.coalesce(F.sum("_others").over(earlier_scores), F.lit(0.0))).join(below, [*by, "_band"])
    won = F.sum(F.col("_hits") * (F.col("_below") + F.col("_before") + F.col("_others") / 2))
    return ranked.groupBy(*by).agg(F.try_divide(won, F.sum("_hits") * F.sum("_others")).alias("auc"))
