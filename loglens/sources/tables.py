"""Readers for the stored log tables, always with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.schema import ARCHIVE_SCHEMA, CSV_LINE_SCHEMA, RAW_LINE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines as collected (line_id, source, received_at, value)."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the legacy CSV export (line_id, value)."""
    return spark.read.schema(CSV_LINE_SCHEMA).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The typed archive of log entries as stored."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def read_text_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain-text log files as raw lines.

    Each line becomes one row.  ``line_id`` is unique within one read of the
    same files and ``source`` names the file, so the result has the shape of
    the collected raw-line table (``received_at`` is unknown and null).
    """
    text = spark.read.text(paths)
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("source"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.col("value"),
    )


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(data_dir, "log_lines"))


def incident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines from spools kept for incident analysis, in the form of the log."""
    return read_log_lines(spark, table_path(data_dir, "incident_lines"))


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_csv_lines(spark, table_path(data_dir, "csv_lines"))


def log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, table_path(data_dir, "log_archive"))
