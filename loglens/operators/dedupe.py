"""Removing replayed copies of log lines.

A replayed line repeats its ``line_id`` and agrees with the original in every
column, so any one copy represents the line.  Dropping copies shuffles on
``line_id`` only; the aggregate behind ``dropDuplicates`` combines copies on
the map side first, and because ``line_id`` values are spread evenly, no
single node, source or day can pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The share of lines that tells which values are too frequent for one task.
SAMPLED = 0.01


def distinct_lines(df: DataFrame, key: str = "line_id", by: str | None = None, sample: DataFrame | None = None) -> DataFrame:
    """One row per distinct ``key``.

    Copies agree in every column, and so in anything derived from their
    columns; grouping on all columns therefore keeps exactly one row per
    ``key``.  Unlike ``dropDuplicates([key])``, which keeps a ``first`` of
    every other column and needs a sort, this runs as a hash aggregate, and
    it needs no shuffle at all when the rows are already partitioned by
    ``key``.

    ``by`` is for rows that are then written to a table partitioned by that
    column (see ``_distinct_by``); ``sample`` holds some of its values.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column of {df.columns}")
    return df.distinct() if by is None else _distinct_by(df, key, by, sample)


def _distinct_by(df: DataFrame, key: str, by: str, sample: DataFrame) -> DataFrame:
    """One row per distinct ``key``; rows that agree in ``by`` come out in one task.

    Copies agree in ``by`` as well, so they meet on the way there, and rows are shuffled once for
    both purposes.  A value with more rows than a task's share goes to several tasks, by ``key``.
    ``sample`` holds some values of ``by``; it decides only how many tasks a value gets.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = sample.groupBy(F.col(by).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.crossJoin(F.broadcast(counts.agg(F.sum("_n").alias("_all"))))
    # Fewer rows than tasks, as each value left here has more than a task's share.
    frequent = shares.select("_value", F.ceil(F.col("_n") * tasks / F.col("_all")).alias("_tasks")).where("_tasks > 1")
    dealt = df.join(F.broadcast(frequent), F.col(by).eqNullSafe(F.col("_value")), "left").select(
        *df.columns, F.coalesce(F.pmod(F.hash(key), "_tasks"), F.lit(0)).alias("_part")
    )
    first = [by, "_part", key]  # the order in which the table is written, so rows are sorted once
    copies = Window.partitionBy(*first, *[c for c in df.columns if c not in first]).orderBy(key)
    numbered = dealt.repartition(by, "_part").withColumn("_copy", F.row_number().over(copies))
    return numbered.where("_copy = 1").select(*df.columns)


def delivery_counts(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per distinct line with every column kept and ``copies`` delivered.

    Copies agree in all columns, so ``any_value`` of each column is exact.
    """
    others = [c for c in lines.columns if c != key]
    return lines.groupBy(key).agg(
        *[F.any_value(c).alias(c) for c in others],
        F.count(F.lit(1)).alias("copies"),
    )
