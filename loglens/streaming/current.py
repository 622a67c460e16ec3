"""Result tables that streams keep current.

A table is cut into parts by the day its rows belong to. Each micro-batch merges what it brings
with the rows of the days it touches and writes these days anew; other days stay as they are. A
commit then names the batch that holds each day's latest rows. Readers see whole batches only.
When a batch runs again after a failure, it starts from the rows of the batch before it, so
nothing is counted twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loglens.sources.commits import commit, commits

DAY = "_day"


def _days(spark: SparkSession, table: str, before_batch: int | None = None) -> dict[str, str]:
    """The folder that holds each day's rows, after the last batch, or the last one before ``before_batch``."""
    done = [one for one in commits(spark, table) if before_batch is None or one["batch"] < before_batch]
    return done[-1]["days"] if done else {}


def _rows(spark: SparkSession, table: str, schema: StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(table, folder) for folder in folders])


def read_current(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All rows of a current table (none before its first batch)."""
    schema = spark.createDataFrame([], schema).schema
    return _rows(spark, table, schema, sorted(set(_days(spark, table).values())))


def keep_current(stream: DataFrame, day: str | None, merge: Callable[[DataFrame], DataFrame], table: str, checkpoint: str) -> None:
    """Process everything available now and merge it into the current table ``table``.

    ``day`` is a column of the stream whose date cuts it into parts; small tables need none. ``merge`` takes rows
    of the stream, or of the table, or both, and reduces them to rows of the table; it has to
    give the same for any order and grouping of what it is fed, and to keep all columns.
    """
    schema = stream.schema
    parted = StructType([*schema.fields, StructField(DAY, StringType())])
    part = F.coalesce(F.col(day).cast("date").cast("string"), F.lit("none")) if day else F.lit("all")

    def add(batch: DataFrame, number: int) -> None:
        spark, folder = batch.sparkSession, uuid.uuid4().hex
        new = os.path.join(table, folder, "new")
        merge(batch).select(*schema.names).withColumn(DAY, part).write.parquet(new)
        arrived = spark.read.schema(parted).parquet(new)
        touched = [row[0] for row in arrived.select(DAY).distinct().collect()]
        known = _days(spark, table, number)
        before = _rows(spark, table, schema, [known[d] for d in touched if d in known])
        rows = merge(before.unionByName(arrived.drop(DAY))).select(*schema.names).withColumn(DAY, part)
        if day:  # a range of time for each task: few files a day, and a full day is shared out
            rows = rows.repartitionByRange(DAY, day)
        rows.write.partitionBy(DAY).parquet(os.path.join(table, folder, "days"))
        commit(spark, table, {"batch": number, "days": known | {d: f"{folder}/days/{DAY}={d}" for d in touched}})

    stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
