"""Approximate and sampled reports: cheap answers with stated error bounds.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), whose
per-task sketches merge in the final aggregate, so memory stays fixed
however many nodes or messages there are; small groups stay in the sketch's
compact list mode, which keeps thousands of per-day sketches cheap.  Quantiles use Spark's
Greenwald-Khanna summary (``percentile_approx``).  Sampling decides per line
from a hash of its ``line_id``, so a replayed copy gets the same decision as
the original and the sample is drawn before any parsing work is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.predicates import level_is
from loglens.functions.time import hour_of
from loglens.operators.count_min import counters, estimates
from loglens.operators.dedupe import distinct_lines
from loglens.operators.ranking import top_k
from loglens.plans.reports import FATAL, weekday_durations

# Sketch sizes (log2 of the number of registers).  The relative standard
# error is about 1.04 / sqrt(2 ** lg_k): 0.81% at 14 (a 5% budget is six
# standard errors) and 0.41% at 16 (a 2% budget is about five).
NODES_LG_K = 14
MESSAGES_LG_K = 16
# Rank accuracy of quantile summaries: rank error below n / 10000.
QUANTILE_ACCURACY = 10000
# Resolution of hash-based sampling decisions.
SAMPLE_BUCKETS = 1_000_000


def approx_distinct_nodes_per_day(entries: DataFrame) -> DataFrame:
    """Estimated distinct nodes per log date (copies cannot change a distinct count)."""
    dated = entries.where(F.col("log_date").isNotNull())
    return dated.groupBy("log_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("node", NODES_LG_K)).cast("double").alias("nodes_est")
    )


def approx_distinct_messages(entries: DataFrame) -> DataFrame:
    """Estimated distinct message texts and the exact number of entries.

    Copies are removed on (line_id, 64-bit message hash), so the shuffle
    carries two longs per line instead of the message text.
    """
    hashed = entries.select("line_id", F.xxhash64("message").alias("h"))
    return distinct_lines(hashed).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("h", MESSAGES_LG_K)).cast("double").alias("messages_est"),
        F.count(F.lit(1)).alias("n"),
    )


def approx_resynch_quantiles(entries: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of re-synch durations per weekday."""
    q = F.percentile_approx("seconds", [0.5, 0.95], QUANTILE_ACCURACY)
    per_day = weekday_durations(entries).groupBy("weekday").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return per_day.select(
        "weekday", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def message_template(c: str = "message"):
    """The message with every run of ASCII digits replaced by ``#``."""
    return F.regexp_replace(F.col(c), "[0-9]+", "#")


def heavy_message_templates(entries: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent digit-masked templates with their counts.

    Templates are counted by a 64-bit code, so that no text is shuffled; the texts of the k
    codes are fetched afterwards. Templates that share a code would raise a count, never lower it.
    """
    template = message_template()
    codes = distinct_lines(entries.select("line_id", F.xxhash64(template).alias("code")))
    heavy = top_k(codes.groupBy("code").agg(F.count(F.lit(1)).alias("count_est")), "count_est", k, tie_break=["code"])
    texts = entries.select(template.alias("template")).withColumn("code", F.xxhash64("template"))
    found = texts.join(F.broadcast(heavy), "code").groupBy("code", "count_est").agg(F.min("template").alias("template"))
    return found.select("template", "count_est")


def fatal_counts_by_node(entries: DataFrame) -> DataFrame:
    """Fatal entries per node, from a summary of fixed size: never below the true count, and rarely far above."""
    fatal = distinct_lines(entries.where(level_is(FATAL)).select("line_id", "node"))
    return estimates(entries.where(level_is(FATAL)).select("node").distinct(), "node", counters(fatal, "node"))


def sample_lines(lines: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Raw lines kept with probability ``fraction``, one decision per line_id."""
    bucket = F.pmod(F.xxhash64(F.col("line_id"), F.lit(seed)), F.lit(SAMPLE_BUCKETS))
    return lines.where(bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS))))


def sampled_hour_counts(sampled_entries: DataFrame, fraction: float) -> DataFrame:
    """Entries per hour estimated from entries of a line sample of ``fraction``."""
    timed = sampled_entries.where(F.col("local_ts").isNotNull()).select(
        "line_id", hour_of("local_ts").alias("hour")
    )
    counts = distinct_lines(timed).groupBy("hour").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("hour", (F.col("_n") / F.lit(fraction)).alias("n_est"))
