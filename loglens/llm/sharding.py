"""Shards of nearly equal size, cut from sampled splitters.

Records are ordered by a hash of their text, so equal texts are neighbours. A sample
in which a record's chance grows with its size gives quantile boundaries that cut the
order into ranges of similar size; ranges that still came out too large are cut again.
Sizes are then counted exactly per range, and every record's place in the whole order
decides its shard.
"""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import kept

RANGES_PER_SHARD = 32
ROWS_PER_RANGE = 500_000
GROUP_BITS = 40
WHOLE_GROUP_SHARE = 50
RECORD_OVERHEAD = 8


def _position(group: Column, member: Column) -> Column:
    """Place in the order: high bits from the group's hash, low bits from the member's."""
    low = 64 - GROUP_BITS
    return F.shiftleft(F.shiftright(group, low), low).bitwiseOR(member.bitwiseAND(F.lit((1 << low) - 1)))


def sampled_splitters(records: DataFrame, ranges: int) -> list[int]:
    """Boundaries at the quantiles of `ranges` x 8 positions, drawn in proportion to size.

    A group that is drawn for one boundary only is kept whole, by cutting before it.
    One that holds several boundaries is larger than a range and is cut inside.
    """
    chance = (F.xxhash64("position", "size", "doc_id").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    drawn = records.select("position", (-F.log(chance) / F.col("size")).alias("rank")).orderBy("rank", "position").limit(ranges * 8)
    positions = sorted(r.position for r in drawn.select("position").collect())
    cuts = positions[8::8]
    low = 64 - GROUP_BITS
    held = Counter(p >> low for p in cuts)
    return sorted({(p >> low) << low if held[p >> low] == 1 else p for p in cuts})


def _range_of(splitters: list[int]):
    bounds = np.array(splitters, dtype=np.int64)

    @F.pandas_udf("int")
    def find(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, position.to_numpy(np.int64), side="right").astype(np.int32))

    return find("position")


def _measured(records: DataFrame, splitters: list[int]) -> list:
    """Bytes, rows and outermost positions of every range."""
    return (
        records.groupBy(_range_of(splitters).alias("range"))
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("position").alias("low"), F.max("position").alias("high"))
        .orderBy("range")
        .collect()
    )


def subdivided(splitters: list[int], measured: list, most: float) -> list[int]:
    """Cut every range of over `most` bytes into equal stretches of the order."""
    more = set(splitters)
    for r in measured:
        parts = int(-(-r.bytes // most))
        more.update(r.low + (r.high - r.low) * k // parts for k in range(1, parts))
    return sorted(more)


def balanced_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Put every document into one of `shards` shards whose sizes differ by little.

    A document's size is the UTF-8 bytes of its text plus 8; a null text has no bytes.
    Returns doc_id, size, text_crc32, law ("bytes"), shard, slot (from 0 without gaps in
    each shard) and grown_shard (null, as sizes alone decide). Equal texts share a shard
    unless together they exceed a fiftieth of one; larger groups are spread. Repeated
    rows are placed one by one, null ids like any other, and an empty table gives an
    empty result. Columns other than doc_id and text are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    records = kept(
        documents.select(
            "doc_id",
            (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            _position(F.xxhash64(text), F.xxhash64("doc_id")).alias("position"),
        ),
        "shard-records",
    )
    totals = records.agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).first()
    ranges = max(shards * RANGES_PER_SHARD, totals.rows // ROWS_PER_RANGE)
    splitters = sampled_splitters(records, ranges)
    whole = float(totals.bytes or 1)
    splitters = subdivided(splitters, _measured(records, splitters), 2 * whole / ranges)
    measured = _measured(records, splitters)
    starts = itertools.accumulate((r.bytes for r in measured), initial=0)
    firsts = itertools.accumulate((r.rows for r in measured), initial=0)
    begins = records.sparkSession.createDataFrame(
        [(r.range, b, n) for r, b, n in zip(measured, starts, firsts)], "range int, bytes_before long, rows_before long"
    )

    in_range = Window.partitionBy("range").orderBy("position", "doc_id", "size", "text_crc32")
    group = Window.partitionBy("range", F.shiftright("position", 64 - GROUP_BITS))
    end = F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    placed = (
        records.withColumn("range", _range_of(splitters))
        .withColumns({"end": end, "row": F.row_number().over(in_range)})
        .withColumns({"group_end": F.max("end").over(group), "group_size": F.sum("size").over(group)})
        .join(F.broadcast(begins), "range")  # one row for each range
    )
    together = F.col("group_size") <= whole / shards / WHOLE_GROUP_SHARE
    middle = F.col("bytes_before") + F.when(together, F.col("group_end") - F.col("group_size") / 2).otherwise(F.col("end") - F.col("size") / 2)
    placed = kept(
        placed.select(
            "doc_id", "size", "text_crc32",
            F.least(F.floor(middle * shards / whole), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("row") - 1).alias("place"),
        ),
        "shard-places",
    )
    first = {r.shard: r.place for r in placed.groupBy("shard").agg(F.min("place").alias("place")).collect()}
    before = F.element_at(F.create_map(*[F.lit(x) for pair in first.items() for x in pair]), F.col("shard")) if first else F.lit(0)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - before).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def write_shards(documents: DataFrame, placed: DataFrame, path: str) -> None:
    """Write whole documents below `path`, one folder for each shard, in slot order inside each file."""
    placed = placed.select("doc_id", "text_crc32", "shard", "slot").dropDuplicates(["doc_id", "text_crc32"])
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    joined = documents.withColumn("text_crc32", crc).join(placed, ["doc_id", "text_crc32"]).drop("text_crc32")
    joined.hint("rebalance", "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
