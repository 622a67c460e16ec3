"""Finding passages of a benchmark in a corpus, copied or nearly so.

Windows of a document that are as long as a benchmark item get a SimHash fingerprint.
Fingerprints are cut into one block more than the bits that may differ, so any two within
that radius agree in some block and meet in a join on it. Candidates are then compared
exactly by the weighted overlap of their shingles, that is, counting repeated ones.

A text that is shorter than an item is one window as a whole. Fingerprints of sets of unlike
size differ more, so these windows meet items by their first shingles in a common order,
of which any two similar sets share one.

A similar window has most of its shingles in items of its length. A bit table of fixed
size over these shingles shows which windows can qualify, and only those are fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import small_batches
from loglens.llm.words import gram_codes, mix, slices, word_codes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
TABLE_BITS = 20
_CHUNK = 4096


def _bucket(grams: np.ndarray, length: int) -> np.ndarray:
    return (mix(grams + np.uint64(length)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def fingerprints(grams: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle codes: every bit is the majority's."""
    bits = np.unpackbits(grams.view(np.uint8).reshape(*grams.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > grams.shape[1], axis=1).view(np.int64).ravel()


def counted(grams: np.ndarray) -> np.ndarray:
    """Each row of codes with repeated ones told apart by their number, so that sets of them keep counts."""
    ordered = np.sort(grams, axis=1)
    number = np.zeros(ordered.shape, np.uint64)
    for k in range(1, ordered.shape[1]):
        number[:, k] = np.where(ordered[:, k] == ordered[:, k - 1], number[:, k - 1] + np.uint64(1), 0)
    return mix(ordered + number)


def _rows(grams: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Fingerprints and counted shingles of windows of one length."""
    parts = [grams[i : i + _CHUNK] for i in range(0, len(grams), _CHUNK)]
    prints = np.concatenate([fingerprints(p) for p in parts])
    shingles = np.concatenate([counted(p) for p in parts]).view(np.int64)
    return pa.array(prints), pa.ListArray.from_arrays(pa.array(np.arange(len(grams) + 1) * grams.shape[1], pa.int32()), pa.array(shingles.ravel()))


_SHINGLE_COLUMNS = "length int, fingerprint long, shingles array<long>"
_KINDS = [("length", pa.int32()), ("fingerprint", pa.int64()), ("shingles", pa.list_(pa.int64()))]


def item_windows(items: DataFrame) -> DataFrame:
    """item_id, length in words, fingerprint and shingles of every item that has a word."""
    kinds = pa.schema([("item_id", pa.int64()), *_KINDS])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, offsets = word_codes(batch.column("text"), lower=True)
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                words = codes[offsets[i] : offsets[i + 1]]
                if len(words):
                    prints, shingles = _rows(gram_codes(words, min(SHINGLE_WORDS, len(words)))[None, :])
                    yield pa.RecordBatch.from_arrays([pa.array([item], pa.int64()), pa.array([len(words)], pa.int32()), prints, shingles], schema=kinds)

    return items.select("item_id", "text").mapInArrow(found, f"item_id long, {_SHINGLE_COLUMNS}")


def _shingle_table(items: DataFrame) -> tuple[list[int], np.ndarray]:
    """Lengths of items, and a bit for each bucket that a shingle of an item of some length falls into."""
    kinds = pa.schema([("length", pa.int32()), ("bucket", pa.int32())])

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, offsets = word_codes(batch.column("text"), lower=True)
            for a, b in zip(offsets[:-1], offsets[1:]):
                if b > a:
                    found = _bucket(gram_codes(codes[a:b], min(SHINGLE_WORDS, b - a)), b - a)
                    yield pa.RecordBatch.from_arrays([pa.array([b - a] * len(found), pa.int32()), pa.array(found, pa.int32())], schema=kinds)

    found = items.select("text").mapInArrow(buckets, "length int, bucket int")
    lengths = [r.length for r in found.select("length").distinct().collect()]
    table = np.zeros(1 << TABLE_BITS, bool)
    table[found.select("bucket").distinct().toArrow()["bucket"].to_numpy()] = True
    return sorted(lengths), table


def possible_starts(hit: np.ndarray, grams: int, similarity: float = SIMILARITY) -> np.ndarray:
    """Starts of runs of `grams` shingles with a share of at least `similarity` at the positions `hit`."""
    spare = int(grams * (1 - similarity) + 1e-9)
    starts = np.unique((hit[:, None] - np.arange(spare + 1)).ravel())
    held = np.searchsorted(hit, starts + grams) - np.searchsorted(hit, starts)
    return starts[held >= grams - spare]


def short_texts(offsets: np.ndarray, grams: np.ndarray, table: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, int]]:
    """Starts and numbers of shingles of whole texts that can be similar to a longer item of `length` words."""
    item = length - SHINGLE_WORDS + 1
    counts = np.diff(offsets) - SHINGLE_WORDS + 1
    for size in range(max(1, int(np.ceil(SIMILARITY * item - 1e-9))), item):
        starts = offsets[:-1][counts == size]
        held = table[_bucket(grams[starts[:, None] + np.arange(size)], length)].sum(axis=1)
        yield starts[(1 + SIMILARITY) * held >= SIMILARITY * (size + item) - 1e-9], size


def document_windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, text_code (a hash of the text), start, length, fingerprint and shingles of all windows that can be similar to an item.

    The length is that of the item, also where the whole text is shorter.
    """
    lengths, table = _shingle_table(items)
    kinds = pa.schema([("doc_id", pa.int64()), ("text_code", pa.int64()), ("start", pa.int64()), *_KINDS])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, offsets = word_codes(part.column("text"), lower=True)
                widths = {min(SHINGLE_WORDS, n) for n in lengths}
                grams = {width: gram_codes(codes, width) for width in widths}
                for length in lengths:
                    width = min(SHINGLE_WORDS, length)
                    size = length - width + 1
                    starts = possible_starts(np.flatnonzero(table[_bucket(grams[width], length)]), size)
                    starts = starts[(starts >= 0) & (starts + length <= len(codes))]
                    text = np.searchsorted(offsets, starts, side="right") - 1
                    inside = starts + length <= offsets[text + 1]
                    for starts, size in [(starts[inside], size), *short_texts(offsets, grams[width], table, length)]:
                        if not len(starts):
                            continue
                        text = np.searchsorted(offsets, starts, side="right") - 1
                        prints, shingles = _rows(grams[width][starts[:, None] + np.arange(size)])
                        ids = [part.column(c).take(pa.array(text)).cast(pa.int64()) for c in ("doc_id", "text_code")]
                        yield pa.RecordBatch.from_arrays([*ids, pa.array(starts - offsets[text]), pa.array([length] * len(starts), pa.int32()), prints, shingles], schema=kinds)

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_code")).mapInArrow(found, f"doc_id long, text_code long, start long, {_SHINGLE_COLUMNS}")


def _whole() -> Column:
    """Whether a window is a whole text that is shorter than the items it can be similar to."""
    return F.size("shingles") + SHINGLE_WORDS <= F.col("length")


def _blocks() -> Column:
    """The blocks of a fingerprint; their borders divide 64 bits evenly."""
    borders = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    parts = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(borders, borders[1:])]
    return F.array(*(F.struct(F.lit(k).alias("block"), part.alias("bits")) for k, part in enumerate(parts)))


def _first_shingles() -> Column:
    """The first shingles by code, as block -1: so many that two similar sets share one."""
    spare = F.floor(F.size("shingles") * (1 - SIMILARITY) + 1e-9).cast("int")
    return F.transform(F.slice(F.array_sort("shingles"), 1, spare + 1), lambda s: F.struct(F.lit(-1).alias("block"), s.alias("bits")))


def similar_windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, text_code, start, item_id and similarity of windows that are similar to an item; a pair may come more than once."""
    small_batches(documents.sparkSession)
    left = document_windows(documents, items).withColumn("whole", _whole()).select("*", F.inline(F.when(F.col("whole"), _first_shingles()).otherwise(_blocks())))
    right = item_windows(items).select("*", F.inline(F.concat(_blocks(), _first_shingles()))).select("item_id", "length", "block", "bits", F.col("fingerprint").alias("item_print"), F.col("shingles").alias("item_shingles"))
    near = left.join(right, ["length", "block", "bits"]).where(F.col("whole") | (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS))
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    return near.withColumn("similarity", common / (F.size("shingles") + F.size("item_shingles") - common)).where(F.col("similarity") >= SIMILARITY)


def benchmark_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, with at least 0.8 of its five-word shingles in common.

    `items` has item_id and text. Returns a row for each document and item: doc_id, item_id,
    the similarity of the most similar window, and its start in words. Windows are as long as
    the item, or the whole text if that is shorter. Letters A-Z count as lower case. Items of
    under five words are one shingle. Null and empty texts match nothing; rows that repeat a
    doc_id count as one document; other columns are ignored; an empty table on either side
    gives an empty result.
    """
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back")))
    return similar_windows(documents, items).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start"))
