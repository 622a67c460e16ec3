"""Words of Arrow text columns as 64-bit codes, whole slices at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Nulls have no words. Memory is bounded by the slice size,
or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes one to one (the splitmix64 finalizer)."""
    codes = codes + _MIX[0]
    codes = (codes ^ (codes >> np.uint64(30))) * _MIX[1]
    codes = (codes ^ (codes >> np.uint64(27))) * _MIX[2]
    return codes ^ (codes >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts fill about `max_bytes`; a longer text stands alone.

    A column of lists is cut by their entries instead.
    """
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def strings(texts: pa.Array) -> list[str]:
    """The values of a text column; many times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the offset of each text's first word (one more than texts)."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    ends = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    words = parts.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)))
    return words.filter(filled), before[ends]


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word, and the offsets of `split_words`; `lower` folds A-Z first."""
    words, offsets = split_words(pc.ascii_lower(texts) if lower else texts)
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[coded.indices.to_numpy()] if len(distinct) else np.empty(0, np.uint64), offsets


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for every run of `size` consecutive codes, by combining runs of doubled length."""
    count = max(0, len(codes) - size + 1)
    result, covered, power, width = None, 0, mix(codes), 1
    while True:
        if size & width:
            part = power[covered : covered + count]
            result = part if result is None else mix(result * _MIX[1] + part)
            covered += width
        if width * 2 > size:
            return result[:count]
        power = mix(power[:-width] * _MIX[2] + power[width:]) if len(power) > width else power[:0]
        width *= 2


def within_text(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the `size`-word runs that stay inside one text, and the text of each."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    return np.arange(int(counts.sum())) - first[text] + offsets[:-1][text], text
