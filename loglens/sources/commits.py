"""Folders whose contents become visible all at once.

Jobs write into a fresh folder below a store and then commit it: one small numbered file
says what belongs to the store from then on. Readers go by these files alone, so what a
stopped job left behind is never read, and committed files are never changed.
"""

from __future__ import annotations

import json
import os
from typing import Any

from pyspark.sql import SparkSession

from loglens.sources import fs

FOLDER = "_commits"


def commits(spark: SparkSession, store: str) -> list[Any]:
    """What was committed to ``store``, oldest first."""
    folder = os.path.join(store, FOLDER)
    lines = (fs.read_first_line(spark, os.path.join(folder, name)) for name in sorted(fs.list_names(spark, folder)) if name.isdigit())
    return [json.loads(line) for line in lines if line]  # an empty file is a commit that was cut short


def commit(spark: SparkSession, store: str, what: Any) -> None:
    """Commit ``what`` (any JSON value); fails if another job commits to ``store`` at the same time."""
    folder = os.path.join(store, FOLDER)
    number = 1 + max((int(name) for name in fs.list_names(spark, folder) if name.isdigit()), default=-1)
    fs.write_text(spark, os.path.join(folder, f"{number:012d}"), json.dumps(what), replace=False)
