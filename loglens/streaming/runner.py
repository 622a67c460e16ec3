"""Running log streams with checkpoints, and sinks whose results survive restarts.

Raw lines arrive as Parquet files in a landing folder.  Every stream keeps
its progress and state in a checkpoint folder, so a stopped stream resumes
where it left off: files already processed are not read again and state
(seen line ids, running counts, open windows) is restored.

New rows are appended by Spark's file sink, whose commit log makes each micro-batch land
exactly once. Results that change as lines arrive are kept by ``streaming.current``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglens.schema import RAW_LINE_SCHEMA

# Files taken in one micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def file_as_glob(path: str) -> str:
    """A glob that matches exactly the file ``path``.

    Spark's file stream source reads folders or globs; a table stored as a
    single file is streamed through a one-file glob.
    """
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")


def read_line_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw lines (line_id, source, received_at, value) arriving under ``source``."""
    return spark.readStream.schema(RAW_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def run_append(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now, appending rows to the Parquet folder ``sink``."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()


def run_with_restart(run: Callable[[], None], restarts: int = 1) -> None:
    """Run a stream, then start it again from its checkpoint ``restarts`` times.

    The later runs find no new input and must leave the results unchanged,
    which is the resume-without-loss-or-duplicates promise of checkpoints.
    """
    for _ in range(restarts + 1):
        run()
