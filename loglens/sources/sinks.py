"""Where jobs write, and how reports are saved.

Jobs write below a folder that every executor can reach: the one the session names in
``spark.checkpoint.dir``, or its warehouse folder where that is not set.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for outputs, checkpoints and state."""
    return spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` (below ``base`` or the shared folder)."""
    root = base if base is not None else shared_dir(spark)
    return os.path.join(root, "loglens", job, uuid.uuid4().hex)


def write_report(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = True) -> str:
    """Save a report.

    Reports are small (one row per hour, weekday or node), so by default they
    are written as one file.  The step before stays parallel: only its finished
    rows move to the task that writes.  Top-k reports keep their rank order.
    Large outputs should pass ``single_file=False``.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
