"""Packing tokenized documents into sequences of fixed length.

Only the number of pieces of each length matters for a good packing, so the plan is made
on that table, which has one row for each possible length however large the corpus. Large
lengths are rounded up to a few sizes, in groups of equal cardinality; sets of these sizes
that fill a sequence best are chosen; actual lengths take the places of the rounded ones;
and small pieces go where they fit most tightly. Spark then deals the pieces out by plan.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import kept, small_batches
from loglens.llm.tokens import loaded, tokenizer_path
from loglens.llm.words import slices

SEQUENCE_TOKENS = 4096
END_ID = 1
SIZE_GROUPS = 128
SMALL_SHARES = (2, 3, 4, 8)
SALTS = 16


def token_pieces(documents: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most `capacity` ids of every document: doc_id, piece, start, length and ids_crc32.

    A document is its ids and an end id, so null and empty texts have one piece of one id.
    """
    path = tokenizer_path(path)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    kinds = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded(path)
        end = np.array([END_ID], np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = tokenizer.encode(part.column("text"))
                rows = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                    whole = np.concatenate((ids[a:b], end)).astype("<u4")
                    for k, start in enumerate(range(0, len(whole), capacity)):
                        piece = whole[start : start + capacity]
                        rows.append((doc_id, k, start, len(piece), zlib.crc32(piece.tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

    small_batches(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def grouped_sizes(counts: dict[int, int], groups: int) -> list[tuple[int, deque]]:
    """Lengths in falling order, cut into groups of equal cardinality: the largest length, and [length, count] runs."""
    quota = -(-sum(counts.values()) // groups)
    result: list[tuple[int, deque]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                result.append((length, deque()))
                room = quota
            taken = min(left, room)
            result[-1][1].append([length, taken])
            left -= taken
            room -= taken
    return result


def fullest_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill `capacity` best, using at most what is left of each (a bounded knapsack)."""
    last = np.full(capacity + 1, -1)  # by filled length: the size used last
    last[0] = len(sizes)
    for k, size in enumerate(sizes):
        for _ in range(min(left[k], capacity // size)):
            new = np.flatnonzero((last[:-size] >= 0) & (last[size:] < 0)) + size
            if not len(new):
                break
            last[new] = k
    used = [0] * len(sizes)
    filled = int(np.flatnonzero(last >= 0)[-1])
    while filled:
        used[last[filled]] += 1
        filled -= sizes[last[filled]]
    return used


class PackingPlan:
    """For each length, runs of pieces and where they go.

    A run sends the pieces of one length with ranks from `rank` on to consecutive sequences
    from `sequence` on, all at the same offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int, small_share: int) -> None:
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, rank, sequence, offset
        self._next_rank: dict[int, int] = defaultdict(int)
        self._open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: first sequence, how many
        self._rooms: list[int] = []
        border = capacity // small_share
        self._place_large({n: c for n, c in counts.items() if n > border})
        self._place_small({n: c for n, c in counts.items() if n <= border})

    def _put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self._next_rank[length], sequence, offset))
        self._next_rank[length] += count

    def _offer(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if not self._open[room]:
                heapq.heappush(self._rooms, room)
            self._open[room].append((sequence, count))

    def _place_large(self, counts: dict[int, int]) -> None:
        groups = grouped_sizes(counts, SIZE_GROUPS)
        sizes = [size for size, _ in groups]
        left = [sum(c for _, c in runs) for _, runs in groups]
        while any(left):
            used = fullest_configuration(sizes, left, self.capacity)
            times = min(left[k] // n for k, n in enumerate(used) if n)
            slots = [k for k, n in enumerate(used) for _ in range(n)]
            left = [have - times * n for have, n in zip(left, used)]
            takes = [self._taken(groups[k][1], times) for k in slots]
            while times:  # stretches of sequences in which every slot keeps its length
                stretch = min(take[0][1] for take in takes)
                offset = 0
                for take in takes:
                    self._put(take[0][0], stretch, self.sequences, offset)
                    offset += take[0][0]
                    take[0][1] -= stretch
                    if not take[0][1]:
                        take.popleft()
                self._offer(self.capacity - offset, self.sequences, stretch)
                self.sequences += stretch
                times -= stretch

    @staticmethod
    def _taken(runs: deque, count: int) -> deque:
        taken: deque = deque()
        while count:
            length, have = runs[0]
            part = min(have, count)
            taken.append([length, part])
            count -= part
            runs[0][1] -= part
            if not runs[0][1]:
                runs.popleft()
        return taken

    def _place_small(self, counts: dict[int, int]) -> None:
        for length in sorted(counts, reverse=True):
            left = counts[length]
            while left:
                room = min((r for r in self._rooms if r >= length), default=None)
                if room is None:
                    fresh = -(-left // (self.capacity // length))
                    self._offer(self.capacity, self.sequences, fresh)
                    self.sequences += fresh
                    continue
                sequence, count = self._open[room].pop()
                if not self._open[room]:
                    self._rooms.remove(room)
                taken = min(left, count)
                self._put(length, taken, sequence, self.capacity - room)
                self._offer(room, sequence + taken, count - taken)
                self._offer(room - length, sequence, taken)
                left -= taken


def best_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> PackingPlan:
    """The plan with the fewest sequences among several marks between small and large lengths."""
    return min((PackingPlan(counts, capacity, share) for share in SMALL_SHARES), key=lambda plan: plan.sequences)


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` with sequence_id and offset; no sequence holds more than `capacity` tokens, and none has gaps.

    `pieces` has doc_id, piece, start, length and ids_crc32, and is read three times. What
    reaches the driver is a count for each length and salt, at most `capacity` x 16.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)).cast("int"))
    before = np.zeros((capacity + 1, SALTS), np.int64)
    for row in salted.groupBy("length", "salt").agg(F.count("*").alias("n")).collect():
        before[row.length, row.salt] = row.n
    totals = before.sum(axis=1)
    before = np.cumsum(before, axis=1) - before
    plan = best_plan({int(n): int(totals[n]) for n in np.flatnonzero(totals)}, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 4)
    high = np.int64(1 << 48)
    keys = runs[:, 0] * high + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, salt: pd.Series, row: pd.Series) -> pd.DataFrame:
        size = length.to_numpy()
        rank = before[size, salt.to_numpy()] + row.to_numpy() - 1
        run = np.searchsorted(keys, size * high + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 2] + rank - runs[run, 1], "offset": runs[run, 3]})

    in_order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("row", F.row_number().over(in_order)).withColumn("place", place("length", "salt", "row"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize all documents and pack them into as few sequences as the plan finds.

    Returns a row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Documents longer than a sequence are cut, others stay whole. Null and empty texts
    are a lone end id, repeated rows are packed each, and an empty table gives an empty result.
    """
    return packed(kept(token_pieces(documents, path, capacity), "token-pieces"), capacity)
