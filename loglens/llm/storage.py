"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.sinks import run_dir

FILTER_BITS = 23
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def small_batches(spark: SparkSession) -> None:
    """Have texts sent to Python 4 MB at a time, unless the session sets a size itself.

    Each batch stands in the executor's memory and in a worker's, for every task at once, and
    Spark's own default is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def kept(df: DataFrame, step: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and work that is
    costly to repeat (tokenizing, hashing) runs once.
    """
    path = run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate results that a job removes as soon as it has written what it needed them for."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def kept(self, df: DataFrame, step: str) -> DataFrame:
        """As the function `kept`, until `clear`."""
        path = run_dir(self._spark, step)
        self._made.append(path)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the folders that this object made. No DataFrame may read them afterwards."""
        jvm, conf = self._spark.sparkContext._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        while self._made:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop())
            path.getFileSystem(conf).delete(path, True)


def likely_in(keys: DataFrame) -> Callable[[str], Column]:
    """A test for a column that holds for all values of the one column of `keys`, and for few others.

    It looks values up by hash in a table of 2^23 bits, whatever the number of keys, so that
    most rows without a partner stay out of the shuffle for an exact join that follows.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS)).cast("int")
    table = np.zeros(1 << FILTER_BITS, bool)
    table[keys.select(place(keys.columns[0]).alias("place")).distinct().toArrow()["place"].to_numpy()] = True
    packed = np.packbits(table, bitorder="little")

    @F.pandas_udf("boolean")
    def held(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((packed[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda column: held(place(column))


def fold(key: str, folds: int) -> Column:
    """A fold from 0 that depends on a key alone."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """text and label (0 or 1) of at most `most` documents of each class, chosen by a hash of doc_id.

    Only the chosen ids, of a bounded number, are sent to all tasks.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")
