"""Messages whose severity changed at some date, as after an update of the machine's software."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.predicates import level_is
from loglens.operators.dedupe import distinct_lines
from loglens.plans.approx import message_template
from loglens.plans.reports import FATAL

TIE = 1e-9


def message_severity_changes(entries: DataFrame, least: float = 30.0) -> DataFrame:
    """The date at which the fatal share of a message template changed most, if it changed clearly.

    Every date but the first splits a template's entries in two. The strength of a split is the
    chi-squared statistic of severity against side. The strongest date wins, the earliest of
    equal ones, and has to reach ``least``. Templates are counted by a 64-bit code and date, so
    texts are fetched only for the few that changed.
    """
    dated = entries.where(F.col("log_date").isNotNull() & F.col("level").isNotNull())
    coded = dated.select("line_id", F.xxhash64(message_template()).alias("code"), "log_date", level_is(FATAL).alias("fatal"))
    days = distinct_lines(coded).groupBy("code", "log_date").agg(F.count(F.lit(1)).alias("n"), F.count_if("fatal").alias("fatal"))

    every = Window.partitionBy("code")
    earlier = every.orderBy("log_date").rowsBetween(Window.unboundedPreceding, -1)
    sides = days.select("code", "log_date", *[f(c).over(w).alias(f"{c}_{side}") for c in ("n", "fatal") for w, side in ((every, "all"), (earlier, "before")) for f in (F.sum,)])
    sides = sides.where(F.col("n_before").isNotNull() & (F.col("fatal_all") > 0) & (F.col("fatal_all") < F.col("n_all")))
    sides = sides.withColumn("n_since", F.col("n_all") - F.col("n_before"))
    before, since, share = F.col("fatal_before") / F.col("n_before"), (F.col("fatal_all") - F.col("fatal_before")) / F.col("n_since"), F.col("fatal_all") / F.col("n_all")
    strength = F.col("n_before") * F.col("n_since") / F.col("n_all") * (before - since) ** 2 / (share * (1 - share))
    splits = sides.select("code", F.col("log_date").alias("changed_on"), "n_before", "n_since", before.alias("share_before"), since.alias("share_since"), strength.alias("strength"))

    greatest = splits.withColumn("greatest", F.max("strength").over(every)).where((F.col("greatest") >= least) & (F.col("strength") >= F.col("greatest") * (1 - TIE)))
    first = greatest.withColumn("rank", F.row_number().over(every.orderBy("changed_on"))).where("rank = 1").drop("rank", "greatest")
    texts = dated.select(message_template().alias("template")).withColumn("code", F.xxhash64("template"))
    return texts.join(first, "code").drop("code").distinct()
