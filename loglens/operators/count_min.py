"""Counts of very many keys from a summary of fixed size, never too low.

A count-min sketch as a table: every key has a place in each of five rows of 4096 counters, and
an event adds one to its key's five counters. The smallest of them is the estimate. It exceeds
the true count by what other keys add to all five places: with a chance of 99 per cent by less
than a thousandth of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 5
PLACES = 4096


def _places(key: str) -> Column:
    """The counters of a key, numbered over all rows."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(row), key), F.lit(PLACES)).cast("int") + row * PLACES for row in range(ROWS)])


def counters(events: DataFrame, key: str) -> DataFrame:
    """``counter`` and ``n``: at most 20,480 rows, also in each task."""
    return events.select(F.explode(_places(key)).alias("counter")).groupBy("counter").agg(F.count(F.lit(1)).alias("n"))


def estimates(keys: DataFrame, key: str, counted: DataFrame) -> DataFrame:
    """Each key with its estimated count ``n_est``. The counters are sent to every task; their number is fixed."""
    looked_up = keys.select(key, F.explode(_places(key)).alias("counter")).join(F.broadcast(counted), "counter")
    return looked_up.groupBy(key).agg(F.min("n").alias("n_est"))
