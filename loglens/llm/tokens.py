"""Token ids of whole text columns, from a saved tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import PurePath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loglens.llm.words import slices, split_words, strings

TOKENIZER = "word_bpe_49k.json"
KNOWN_WORDS = 400_000
JOINED_WORDS = 500
BORDER = "\x01"


def tokenizer_path(path: str | None = None) -> str:
    """`path`, or the default tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


class WordTokenizer:
    """Encodes texts word by word, and remembers the ids of up to 400,000 words.

    That gives the ids of whole texts because this kind of tokenizer ignores case, drops white
    space, never joins characters across it, and always parts letters and digits from marks.
    So words are folded and parted before they are looked up, which leaves fewer to encode.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = "|".join(re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values())
        (self._border,) = self._tokenizer.encode(BORDER, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words. Many are encoded at once, with a mark between them that none of them holds."""
        plain, marked = [w for w in words if BORDER not in w], [w for w in words if BORDER in w]
        joined = [f" {BORDER} ".join([*plain[i : i + JOINED_WORDS], ""]) for i in range(0, len(plain), JOINED_WORDS)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._encoded(joined)])
        borders = np.flatnonzero(ids == self._border)
        single = self._encoded(marked)
        ends = np.concatenate([borders - np.arange(len(borders)), len(ids) - len(borders) + np.cumsum([len(x) for x in single], dtype=np.int64)])
        self._known.update(zip(plain + marked, range(len(self._known), len(self._known) + len(words))))
        self._ends = np.concatenate([self._ends, self._ends[-1] + ends])
        self._ids = np.concatenate([self._ids, np.delete(ids, borders), *single])

    def _parted(self, texts: pa.Array) -> pa.Array:
        """Texts in lower case with a space between letters or digits and the marks after them, but for those with special tokens."""
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), r"([0-9a-z])([!-/:-@\[-`{-~])", r"\1 \2")
        return pc.if_else(pc.match_substring_regex(texts, self._special, ignore_case=True), texts, parted) if self._special else parted

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offset of each text's first id (one more than texts)."""
        words, word_offsets = split_words(self._parted(texts))
        coded = words.dictionary_encode()
        distinct = strings(coded.dictionary)
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        self._learn([w for w in distinct if w not in self._known])
        place = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        counts = self._ends[place + 1] - self._ends[place]
        ends = np.concatenate(([0], np.cumsum(counts)))
        take = np.arange(ends[-1]) + np.repeat(self._ends[place] - ends[:-1], counts)
        return self._ids[take], ends[word_offsets]


@lru_cache(maxsize=1)
def loaded(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its known words for a worker's next tasks."""
    return WordTokenizer(path)


def token_counts(documents: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, source, lang, tokenizer and the number of tokens of every document; a null text has none."""
    path = tokenizer_path(path)
    name = PurePath(path).stem
    kinds = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("lang", pa.string()), ("tokenizer", pa.string()), ("tokens", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded(path)
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = np.diff(tokenizer.encode(part.column("text"))[1])
                columns = [part.column(c).cast(kinds.field(c).type) for c in ("doc_id", "source", "lang")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([name] * len(tokens), pa.string()), pa.array(tokens)], schema=kinds)

    return documents.select("doc_id", "source", "lang", "text").mapInArrow(counted, "doc_id long, source string, lang string, tokenizer string, tokens long")
