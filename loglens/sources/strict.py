"""Loading spool files all or nothing.

A file is refused when one of its entries has an epoch, date or wall-clock time that can't be
read. The files of a delivery are judged first, by three narrow columns. The entries of the
accepted ones are then written, and a commit makes them readable together with the verdicts.
Nothing of a refused file is ever written, and a load that stops on its way leaves nothing
that can be read.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import MIN_TOKENS
from loglens.operators.dedupe import distinct_lines
from loglens.schema import ENTRY_SCHEMA
from loglens.sources.commits import commit, commits
from loglens.sources.entries import TOKENS, entry_fields, split_lines, structure

# The fields that have to be readable, in the order in which they are judged.
REQUIRED = ("epoch_s", "log_date", "local_ts")


def judge_files(lines: DataFrame) -> DataFrame:
    """One row per ``source``: whether all its entries can be read, and the first line that can't.

    Lines too short to be entries are counted as ``lines`` and never bad.
    """
    tokens = F.col(TOKENS)
    typed = split_lines(lines, ["source"]).select("source", "line_id", (F.size(tokens) >= MIN_TOKENS).alias("entry"), *entry_fields(tokens))
    unreadable = F.coalesce(*[F.when(F.col(name).isNull(), F.lit(name)) for name in REQUIRED])
    judged = distinct_lines(typed.select("source", "line_id", "entry", F.when(F.col("entry"), unreadable).alias("bad_field")))
    bad = F.col("bad_field").isNotNull()
    return judged.groupBy("source").agg(
        (F.count_if(bad) == 0).alias("accepted"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("entry").alias("entries"),
        F.count_if(bad).alias("bad_lines"),
        F.min(F.when(bad, F.struct("line_id", "bad_field"))).alias("first"),
    ).select("source", "accepted", "lines", "entries", "bad_lines", F.col("first.line_id").alias("first_bad_line_id"), F.col("first.bad_field").alias("bad_field"))


def load_files(lines: DataFrame, store: str, delivery: str) -> DataFrame:
    """Load the files of a delivery into ``store``; returns their verdicts.

    ``delivery`` names the delivery within the store. One that was loaded before is not loaded
    again, whatever ``lines`` holds now; its verdicts are returned.
    """
    spark = lines.sparkSession
    done = {name: attempt for name, attempt in commits(spark, store)}
    if delivery not in done:
        done[delivery] = os.path.join("loads", uuid.uuid4().hex)
        folder = os.path.join(store, done[delivery])
        judge_files(lines).write.parquet(os.path.join(folder, "verdicts"))
        accepted = spark.read.parquet(os.path.join(folder, "verdicts")).where("accepted").select(F.col("source").alias("_accepted"))
        entries = structure(lines.join(accepted, F.col("source").eqNullSafe(F.col("_accepted")), "left_semi"))
        entries.write.parquet(os.path.join(folder, "entries"))
        commit(spark, store, [delivery, done[delivery]])
    return spark.read.parquet(os.path.join(store, done[delivery], "verdicts"))


def loaded_entries(spark: SparkSession, store: str) -> DataFrame:
    """The typed entries of all accepted files in ``store``."""
    loads = [os.path.join(store, attempt, "entries") for _, attempt in commits(spark, store)]
    tables = [spark.read.schema(ENTRY_SCHEMA).parquet(path) for path in loads]
    return reduce(DataFrame.unionByName, tables, spark.createDataFrame([], ENTRY_SCHEMA))
