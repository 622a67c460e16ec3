"""Small file-system helpers that work on any Hadoop-supported storage.

Jobs run on clusters whose shared folders live on HDFS or object stores, so
paths are checked through the session's Hadoop file system, never through
the local ``os`` module.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty if absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def read_first_line(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return line.strip() if line else None


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write ``text`` as the whole content of file ``path``; without ``replace``, fail if it exists."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, replace)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
