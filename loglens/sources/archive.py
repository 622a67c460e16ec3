"""The typed archive of log entries and merging new entries into it.

The archive keeps the wall-clock stamp as unparsed text (``date_time``).  A
merge adds newly parsed entries without duplicating rows the archive holds:
the result is the distinct rows of archive and new entries together,
compared on all ten columns with null equal to null.

Plain Parquet folders cannot be updated in place, so the archive is a folder of versions: a
merge writes the merged rows as the next version and then commits it. Readers follow the latest
commit; a merge that fails part way leaves the previous version live, and merging the same input
again produces the same rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.dedupe import distinct_lines
from loglens.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from loglens.sources.commits import commit, commits
from loglens.sources.entries import parse_lines

def entries_as_archive_rows(lines: DataFrame) -> DataFrame:
    """Parsed entries in the archive's columns, with the raw date-time text."""
    parsed = parse_lines(lines, with_raw_time=True).select("line_id", *ARCHIVE_COLUMNS)
    return distinct_lines(parsed).select(*ARCHIVE_COLUMNS)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the live archive version under ``root``, or None if empty."""
    versions = commits(spark, root)
    return os.path.join(root, versions[-1]) if versions else None


def read_versioned_archive(spark: SparkSession, root: str) -> DataFrame:
    live = current_version(spark, root)
    if live is None:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(live)


def merged_rows(archive: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Distinct rows of both inputs (null-safe comparison on all ten columns)."""
    return archive.select(*ARCHIVE_COLUMNS).unionByName(new_rows.select(*ARCHIVE_COLUMNS)).distinct()


def merge_into_archive(spark: SparkSession, root: str, new_rows: DataFrame) -> DataFrame:
    """Merge ``new_rows`` into the versioned archive at ``root``; returns the live rows."""
    return _next_version(spark, root, merged_rows(read_versioned_archive(spark, root), new_rows))


def _next_version(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    name = f"v-{uuid.uuid4().hex}"
    rows.write.parquet(os.path.join(root, name))
    commit(spark, root, name)
    return read_versioned_archive(spark, root)


def seed_archive(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Start a versioned archive at ``root`` holding ``rows`` as stored."""
    _next_version(spark, root, rows.select(*ARCHIVE_COLUMNS))
