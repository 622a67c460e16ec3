"""Token totals by source, language and tokenizer, kept current by signed changes.

A change gives what a document counted before and what it counts now, so inserts, deletes
and new counts all add up. Each batch of changes is reduced to one signed row per group
and appended under its id. A batch counts once its id is in the list of commits, and only
its first committed attempt counts, so a batch may be sent again after any failure.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
CHANGE_SCHEMA = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
_DELTA_SCHEMA = "batch_id string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
_COMMIT_SCHEMA = "batch_id string, attempt string, committed_at timestamp"


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Change of documents and tokens for each source, language and tokenizer.

    `changes` has old_tokens (null for an insert) and new_tokens (null for a delete). A
    document that moves to another group is a delete there and an insert here. Null groups
    are groups of their own. Groups whose changes cancel out are left out.
    """
    present = lambda c: F.col(c).isNotNull().cast("long")
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    deltas = changes.groupBy(*GROUP).agg(
        F.sum(present("new_tokens") - present("old_tokens")).alias("documents"),
        F.sum(count("new_tokens") - count("old_tokens")).alias("tokens"),
    )
    return deltas.where("documents <> 0 OR tokens <> 0")


class TokenTotals:
    """Totals kept below one folder on shared storage. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._deltas, self._commits = os.path.join(path, "deltas"), os.path.join(path, "commits")
        for folder, schema in ((self._deltas, _DELTA_SCHEMA), (self._commits, _COMMIT_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("append").parquet(folder)

    def _committed(self) -> DataFrame:
        commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits)
        return commits.groupBy("batch_id").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False, and no work, if that batch is in already."""
        if not self._committed().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        marks = {"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)}
        signed_deltas(changes).withColumns(marks).select(*(c.split()[0] for c in _DELTA_SCHEMA.split(", "))).write.mode("append").parquet(self._deltas)
        commit = self.spark.range(1).select(*(c.alias(n) for n, c in marks.items()), F.current_timestamp().alias("committed_at"))
        commit.write.mode("append").parquet(self._commits)
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens, for groups that have any document."""
        deltas = self.spark.read.schema(_DELTA_SCHEMA).parquet(self._deltas)
        counted = deltas.join(self._committed(), ["batch_id", "attempt"], "left_semi")
        return counted.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")
