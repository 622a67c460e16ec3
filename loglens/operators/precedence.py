"""Which kinds of events come before which others at the same place, within a limited time.

For a pair of kinds (sign, fault) the questions are how many signs some fault follows, how many
faults follow some sign, and how long before it the first such sign came. Answering them needs
no pairs of events. Time is cut into stretches as long as the limit, so what lies within the
limit of an event lies in its own stretch or a neighbouring one. There, the first and last time
of each kind tell whether a partner exists. Only the lead of a fault whose first sign lies in
the stretch before takes a search, in time order among the signs of that kind and stretch.

Each event is thus met by the kinds seen around it, not by their events, and work is dealt out
by place, stretch and kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.time import wall_micros


def precedence(events: DataFrame, place: str, kind: str, ts: str, within_s: int) -> DataFrame:
    """One row per ordered pair of different kinds of which the second follows the first somewhere.

    An event follows another at the same place if it comes later by more than 0 and at most
    ``within_s`` seconds. Returns sign, fault, signs and faults (all events of either kind),
    followed (signs that a fault follows), announced (faults that follow a sign) and mean_lead_s
    (mean seconds from the first sign a fault follows to that announced fault). Events without a
    place, kind or time don't count.
    """
    width = within_s * 1_000_000
    known = F.col(place).isNotNull() & F.col(kind).isNotNull() & F.col(ts).isNotNull()
    rows = events.where(known).groupBy(F.col(place).alias("place"), F.col(kind).alias("kind"), wall_micros(ts).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.withColumn("stretch", F.col("at") - F.pmod(F.col("at"), F.lit(width)))

    ends = rows.groupBy("place", "stretch", "kind").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    seen_from = [F.struct(F.lit(step).alias("step"), (F.col("stretch") - step * width).alias("stretch")) for step in (-1, 0, 1)]
    around = ends.select("place", "kind", "first", "last", F.explode(F.array(*seen_from)).alias("seen")).groupBy("place", "seen.stretch", F.col("kind").alias("other")).agg(
        F.max(F.when(F.col("seen.step") == -1, F.col("last"))).alias("last_before"),
        F.max(F.when(F.col("seen.step") == 0, F.col("first"))).alias("first_here"),
        F.max(F.when(F.col("seen.step") == 0, F.col("last"))).alias("last_here"),
        F.max(F.when(F.col("seen.step") == 1, F.col("first"))).alias("first_after"),
    )
    met = rows.join(around, ["place", "stretch"]).where(F.col("kind") != F.col("other"))
    false = F.lit(False)
    met = met.select(
        "place", "stretch", "kind", "other", "at", "n",
        (F.coalesce(F.col("last_here") > F.col("at"), false) | F.coalesce(F.col("first_after") <= F.col("at") + width, false)).alias("followed"),
        F.coalesce(F.col("last_before") >= F.col("at") - width, false).alias("sign_before"),
        F.when(F.col("first_here") < F.col("at"), F.col("first_here")).alias("sign_here"),
    )

    followed = met.where("followed").groupBy(F.col("kind").alias("sign"), F.col("other").alias("fault")).agg(F.sum("n").alias("followed"))
    near = met.where(~F.col("sign_before") & F.col("sign_here").isNotNull()).select(
        F.col("other").alias("sign"), F.col("kind").alias("fault"), "n", (F.col("at") - F.col("sign_here")).alias("lead")
    )
    leads = near.unionByName(_leads_from_before(rows, met.where("sign_before"), width)).groupBy("sign", "fault").agg(
        F.sum("n").alias("announced"), F.sum(F.col("lead").cast("decimal(38,0)") * F.col("n")).alias("lead")
    )
    totals = rows.groupBy("kind").agg(F.sum("n").alias("total"))
    signs, faults = totals.toDF("sign", "signs"), totals.toDF("fault", "faults")
    mean = F.col("lead").cast("double") / F.col("announced") / 1e6
    return followed.join(leads, ["sign", "fault"]).join(signs, "sign").join(faults, "fault").select(
        "sign", "fault", "signs", "followed", "faults", "announced", mean.alias("mean_lead_s")
    )


def _leads_from_before(rows: DataFrame, faults: DataFrame, width: int) -> DataFrame:
    """For faults with a sign in the stretch before: the time since the first one within ``width``.

    Signs and the earliest times that count are put in one order, latest first, in which the
    smallest sign so far is the one looked for.
    """
    signs = rows.select("place", "stretch", F.col("kind").alias("sign"), F.lit(None).cast("string").alias("fault"), F.col("at").alias("time"), F.col("at").alias("sign_at"), "n")
    sought = faults.select(
        "place", (F.col("stretch") - width).alias("stretch"), F.col("other").alias("sign"), F.col("kind").alias("fault"),
        (F.col("at") - width).alias("time"), F.lit(None).cast("bigint").alias("sign_at"), "n",
    )
    latest_first = Window.partitionBy("place", "stretch", "sign").orderBy(F.col("time").desc(), F.col("sign_at").desc_nulls_last())
    found = F.min("sign_at").over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    searched = signs.unionByName(sought).withColumn("found", found).where(F.col("fault").isNotNull())
    return searched.select("sign", "fault", "n", (F.col("time") + width - F.col("found")).alias("lead"))
