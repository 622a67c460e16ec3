"""Removing word passages that occur more than once in a corpus, by counting windows of words.

The corpus is cut into blocks at places that its content decides, so copies of a passage
are cut alike wherever they stand. Blocks are indexed by an anchor, the smallest hash among
the short word runs of a window. Inside a copied passage whole blocks match. At its borders
they don't, so there the single windows of blocks with the same anchor are counted. The
windows that occur more than once are joined into stretches, and these are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import Scratch, kept, likely_in, small_batches
from loglens.llm.words import gram_codes, mix, slices, within_text, word_codes

WINDOW = 35
ANCHOR_WORDS = 8
BLOCK_WINDOWS = 32
_WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every `size` neighbouring values."""
    count, width = len(values) - size + 1, 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[size - width : size - width + count])


def text_blocks(codes: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Blocks of neighbouring windows with the same anchor.

    Gives for every block its text, first word in that text, anchor, code of its words,
    whether a window recurs inside it, and its first window (one more than blocks); and for
    every window its hash. The first and last
    window of a block cover all of it, so they and its length make its code.
    """
    at, text = within_text(offsets, window)
    if not len(at):
        return (*np.zeros((4, 0), np.int64), np.zeros(0, bool), np.zeros(1, np.int64), np.zeros(0, np.uint64))
    windows = gram_codes(codes, window)[at]
    anchors = sliding_minimum(mix(gram_codes(codes, ANCHOR_WORDS)), window - ANCHOR_WORDS + 1)[at]
    new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])))
    run = np.flatnonzero(new)
    in_run = np.arange(len(at)) - run[np.cumsum(new) - 1]
    first = np.flatnonzero(in_run % BLOCK_WINDOWS == 0)
    ends = np.append(first[1:], len(at))
    code = mix(mix(windows[first]) + windows[ends - 1]) + (ends - first).astype(np.uint64)
    inner = np.zeros(len(first), bool)
    for step in range(1, min(BLOCK_WINDOWS, len(at))):
        again = np.flatnonzero(windows[:-step] == windows[step:])
        block = np.searchsorted(first, again, side="right") - 1
        inner[block[ends[block] > again + step]] = True
    return text[first], at[first] - offsets[text[first]], anchors[first], code, inner, np.append(first, len(at)), windows


def _reference_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Blocks of all texts: text_code, start, anchor, code and a hash for each window."""
    schema = "text_code long, start int, anchor long, code long, inner boolean, windows array<int>"
    kinds = pa.schema([("text_code", pa.int64()), ("start", pa.int32()), ("anchor", pa.int64()), ("code", pa.int64()), ("inner", pa.bool_()), ("windows", pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, start, anchor, code, inner, first, windows = text_blocks(*word_codes(part.column("text")), window)
                hashes = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array((windows >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                columns = [part.column("text_code").take(pa.array(text)), pa.array(start, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(code.view(np.int64)), pa.array(inner), hashes]
                yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    return texts.mapInArrow(cut, schema)


def copied_windows(blocks: DataFrame) -> DataFrame:
    """For each text with copied windows: text_code and found, the start of each block with a bit for each copied window."""
    anchors = blocks.groupBy("anchor").agg(F.count("*").alias("n"), F.min("code").alias("low"), F.max("code").alias("high"), F.max("inner").alias("inner"))
    scratch = Scratch(blocks.sparkSession)
    live = anchors.where("n > 1 OR inner").select("anchor", F.expr("n > 1 AND low = high").alias("alike"))
    live = scratch.kept(live, "shared-anchors")
    likely = blocks.drop("inner").where(likely_in(live.select("anchor"))("anchor"))
    shared = scratch.kept(likely.join(live, "anchor"), "shared-blocks")
    whole = shared.where("alike").select("text_code", "start", F.expr("shiftleft(1L, size(windows)) - 1").alias("found"))

    distinct = shared.where("NOT alike").groupBy("anchor", "code", "windows").agg(F.count("*").alias("n"))
    windows = distinct.select("anchor", "code", "n", F.posexplode("windows").alias("at", "window"))
    repeated = windows.groupBy("anchor", "window").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    bits = windows.join(repeated, ["anchor", "window"]).groupBy("anchor", "code").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("found"))
    border = shared.where("NOT alike").join(bits, ["anchor", "code"]).select("text_code", "start", "found")

    once = whole.unionByName(border).groupBy("text_code", "start").agg(F.bit_or("found").alias("found"))  # equal texts agree
    found = once.groupBy("text_code").agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("found"))).alias("found"))
    found = kept(found, "copied-windows")
    scratch.clear()
    return found


def stretches(found: np.ndarray, window: int = WINDOW) -> list[tuple[int, int]]:
    """First word and end of each longest stretch that is covered by copied windows."""
    found = np.sort(found)
    bits = (found[:, None] >> np.arange(BLOCK_WINDOWS)) & 1
    starts = ((found >> 32)[:, None] + np.arange(BLOCK_WINDOWS))[bits == 1]
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + window).tolist()))


def without_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without words in passages of `window` or more words that also occur elsewhere.

    A word goes if a window over it, of one document, has the same words as another window
    anywhere, its own document included; the first occurrence goes too. Returns the columns
    of `documents`, with the words and the white space after them cut from text, and
    n_removed in a struct column `document`, beside it. Null, empty and short texts stay as
    they are; equal rows are copies of each other; an empty table gives an empty result.
    """
    small_batches(documents.sparkSession)
    keyed = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_code"))
    texts = keyed.select("text_code", F.col("document.text").alias("text"))
    scratch = Scratch(documents.sparkSession)
    found = copied_windows(scratch.kept(_reference_blocks(texts, window), "reference-blocks"))
    scratch.clear()

    @F.pandas_udf("text string, n_removed long")
    def cut(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        left, removed = text.copy(), np.zeros(len(text), np.int64)
        for i, codes in enumerate(found):
            if codes is None:
                continue
            words = list(_WORD.finditer(text.iat[i]))
            at, parts = 0, []
            for a, b in stretches(np.asarray(codes, np.int64), window):
                parts.append(text.iat[i][at : words[a].start()])
                at = words[b - 1].end()
                removed[i] += b - a
            left.iat[i] = "".join(parts) + text.iat[i][at:]
        return pd.DataFrame({"text": left, "n_removed": removed})

    parsed = keyed.join(found, "text_code", "left").withColumn("cut", cut("document.text", "found"))
    return parsed.select(F.col("document").withField("text", F.col("cut.text")).alias("document"), "cut.n_removed")
