"""Toxic spans and document toxicity by a linear-chain conditional random field.

Words are tagged clean or toxic. Labels exist for documents only, so the training tokens
are labelled first: in toxic documents, words whose form or beginning is far commoner
there than in clean ones. The field learns weights for word forms, word beginnings and
the change from one tag to the next. Forward and backward passes give every word's
probability of being toxic; together they score the document and their peaks are its spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import labelled_sample
from loglens.llm.words import gram_codes, mix, slices, split_words, within_text, word_codes

SAMPLE_PER_CLASS = 3000
SAMPLE_CHARS = 20_000
LEAST_TEXTS = 4
CHAIN_WORDS = 64
CONTEXT_WORDS = 32
BEGINNINGS = (4, 5)
STEPS = 60
BATCH_CHAINS = 2048
_MARKS = ".,;:!?\"'()[]"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature codes of each distinct word, the distinct word of each word, and offsets of texts.

    Features are the word in lower case without outer marks, and its beginnings.
    """
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    forms = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=_MARKS)
    kinds = [forms, *(pc.utf8_slice_codeunits(forms, 0, n) for n in BEGINNINGS)]
    hashes = [pd.util.hash_array(k.to_numpy(zero_copy_only=False), categorize=False) if len(k) else np.zeros(0, np.uint64) for k in kinds]
    return np.stack([mix(h + np.uint64(i)) for i, h in enumerate(hashes)], axis=1), coded.indices.to_numpy(), offsets


def chains(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into chains of at most 64 words: first word and length of each."""
    counts = np.diff(offsets)
    parts = -(-counts // CHAIN_WORDS)
    text = np.repeat(np.arange(len(counts)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    first = offsets[text] + nth * CHAIN_WORDS
    return first, np.minimum(offsets[text + 1] - first, CHAIN_WORDS)


@dataclass
class ToxicField:
    """Weights of features and tag changes, and the fit from word probabilities to a document score."""

    known: np.ndarray  # codes of the features that have a weight, in order
    emit: np.ndarray  # weights of these, after that of all others, which is 0
    bias: float
    change: np.ndarray  # 2 x 2: weight of going from a tag to a tag
    slope: float = 1.0
    shift: float = 0.0

    def numbered(self, features: np.ndarray) -> np.ndarray:
        """Place of each feature's weight; 0 for unknown ones."""
        at = np.minimum(np.searchsorted(self.known, features), max(len(self.known) - 1, 0))
        return np.where(self.known[at] == features, at + 1, 0) if len(self.known) else np.zeros(features.shape, np.int64)

    def tagged(self, emission: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of toxic for every word of each chain, and the expected number of each tag change."""
        n, width = emission.shape
        factor = np.ones((n, width, 2))
        factor[:, :, 1] = np.exp(np.clip(emission, -30, 30))
        step = np.exp(self.change)
        ahead, behind = np.empty_like(factor), np.empty_like(factor)
        state = np.ones((n, 2))
        for k in range(width):
            state = factor[:, k] * (state @ step if k else state)
            state /= state.sum(axis=1, keepdims=True)
            ahead[:, k] = state
        state = np.ones((n, 2))
        for k in range(width - 1, -1, -1):
            state[length <= k + 1] = 1  # nothing follows the last word
            behind[:, k] = state
            state = (factor[:, k] * state) @ step.T
            state /= state.sum(axis=1, keepdims=True)
        inside = np.arange(width) < length[:, None]
        both = ahead * behind
        toxic = both[:, :, 1] / both.sum(axis=2) * inside
        pairs = ahead[:, :-1, :, None] * step * (factor * behind)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        return toxic, (pairs * inside[:, 1:, None, None]).sum(axis=(0, 1))

    def word_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of toxic for every word, and the offsets of texts.

        Each chain is read with up to 32 words of its text on either side, so that its outer
        words are judged by both of their sides too.
        """
        features, which, offsets = word_features(texts)
        emission = self.emit[self.numbered(features)].sum(axis=1) + self.bias
        first, length = chains(offsets)
        text = np.searchsorted(offsets, first, side="right") - 1
        start = np.maximum(first - CONTEXT_WORDS, offsets[text])
        size = np.minimum(first + length + CONTEXT_WORDS, offsets[text + 1]) - start
        at = start[:, None] + np.arange(CHAIN_WORDS + 2 * CONTEXT_WORDS)
        inner = (at >= first[:, None]) & (at < (first + length)[:, None])
        found = np.zeros(len(which))
        for i in range(0, len(first), BATCH_CHAINS):
            part, own = at[i : i + BATCH_CHAINS], inner[i : i + BATCH_CHAINS]
            toxic, _ = self.tagged(emission[which[np.minimum(part, len(which) - 1)]], size[i : i + BATCH_CHAINS])
            found[part[own]] = toxic[own]
        return found, offsets

    def scores(self, toxic: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each document is toxic, from the probabilities of its words."""
        return 1 / (1 + np.exp(-(self.slope * strength(toxic, offsets) + self.shift)))


def strength(toxic: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log of the summed squares of word probabilities: squares keep many faint doubts from adding up."""
    total = np.concatenate(([0.0], np.cumsum(toxic**2)))
    return np.log(np.maximum(total[offsets[1:]] - total[offsets[:-1]], 0) + 1e-2)


def unlike(texts: pa.Array, keys: int = 4) -> np.ndarray:
    """Places of texts that are no near copies of earlier ones, as far as `keys` min-hashes of four-word runs tell.

    Copies of one toxic text would make all of its words look toxic.
    """
    codes, offsets = word_codes(texts)
    at, text = within_text(offsets, 4)
    grams = gram_codes(codes, 4)[at]
    first = np.flatnonzero(np.diff(text, prepend=-1))
    copied = np.zeros(len(texts), bool)
    for k in range(keys if len(first) else 0):
        least = np.minimum.reduceat(mix(grams ^ np.uint64(k + 1)), first)
        again = np.ones(len(first), bool)
        again[np.unique(least, return_index=True)[1]] = False
        copied[text[first[again]]] = True
    return np.flatnonzero(~copied)


def texts_with(features: np.ndarray, text: np.ndarray, label: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """In how many clean and toxic texts each of `count` numbered features occurs."""
    pairs = np.unique(np.repeat(text, features.shape[1]).astype(np.int64) << 32 | features.ravel())
    return tuple(np.bincount((pairs & 0xFFFFFFFF)[label[pairs >> 32] == c], minlength=count) for c in (0, 1))


def telling(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Which features are 20 times as common in toxic texts as in clean ones, and hardly by chance.

    Chance is judged by the log-likelihood ratio against one rate for both classes, which has
    to outweigh how many features are tried.
    """
    share = min(max(share, 1e-6), 1 - 1e-6)
    both = np.maximum(toxic + clean, 1)
    surprise = toxic * np.log(np.maximum(toxic, 1) / both / share) + clean * np.log(np.maximum(clean, 1) / both / (1 - share))
    return (toxic * (1 - share) >= 20 * (clean + 0.1) * share) & (surprise >= np.log(max((both >= LEAST_TEXTS).sum(), 2)))


def trained(texts: pa.Array, label: np.ndarray, seed: int = 7) -> ToxicField:
    """Label the words of labelled documents, fit the field to them, and then its document scores."""
    distinct, which, offsets = word_features(texts)
    text = np.repeat(np.arange(len(label)), np.diff(offsets))
    every, number = np.unique(distinct, return_inverse=True)
    clean, toxic = texts_with(number.reshape(distinct.shape)[which], text, label, len(every))
    common = clean + toxic >= LEAST_TEXTS
    field = ToxicField(every[common], np.zeros(common.sum() + 1), -3.0, np.zeros((2, 2)))
    numbered = field.numbered(distinct)[which]
    marks = np.append(False, telling(clean, toxic, label.mean())[common])
    marked = marks[numbered].any(axis=1) & (label[text] == 1)
    first, length = chains(offsets)
    rng = np.random.default_rng(seed)
    square = {"emit": np.zeros_like(field.emit), "bias": 0.0, "change": np.zeros((2, 2))}
    for _ in range(STEPS if len(first) else 0):
        chosen = rng.choice(len(first), min(BATCH_CHAINS, len(first)), replace=False)
        at = np.minimum(first[chosen, None] + np.arange(CHAIN_WORDS), len(which) - 1)
        inside = np.arange(CHAIN_WORDS) < length[chosen, None]
        toxic, changes = field.tagged(field.emit[numbered[at]].sum(axis=2) + field.bias, length[chosen])
        truth = marked[at] & inside
        tags, follows = truth.astype(int), inside[:, 1:]
        seen = np.bincount((2 * tags[:, :-1] + tags[:, 1:])[follows], minlength=4).reshape(2, 2)
        wrong = (truth - toxic) * inside
        slopes = {
            "emit": np.bincount(numbered[at].ravel(), np.repeat(wrong.ravel(), numbered.shape[-1]), minlength=len(field.emit)) - 0.01 * field.emit,
            "bias": wrong.sum(), "change": seen - changes - 0.01 * field.change,
        }
        for name, slope in slopes.items():
            square[name] = square[name] + slope**2
            setattr(field, name, getattr(field, name) + 0.5 * slope / (np.sqrt(square[name]) + 1e-6))
        field.emit[0] = 0
    toxic, offsets = field.word_probabilities(texts)
    x = strength(toxic, offsets)
    for _ in range(500):
        wrong = label - field.scores(toxic, offsets)
        field.slope += 0.5 * ((wrong * x).mean() - 0.001 * field.slope)
        field.shift += 0.5 * wrong.mean()
    return field


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE_PER_CLASS) -> ToxicField | None:
    """Train on at most `most` labelled documents of each class, of at most 20,000 characters each; None without any.

    Near copies within this sample are left out.
    """
    short = documents.where(F.length("text") <= SAMPLE_CHARS)
    found = labelled_sample(short, labels, label, most).toArrow()
    if not len(found):
        return None
    texts = found["text"].combine_chunks()
    chosen = unlike(texts)
    return trained(texts.take(pa.array(chosen)), found["label"].to_numpy()[chosen])


def toxicity_scores(documents: DataFrame, field: ToxicField | None) -> DataFrame:
    """`documents` with a struct column toxicity: score, and spans with start and end in characters.

    The whole text is read. Null and empty texts have no toxic words. Without a field, as when
    there are no labels, every score is 0.5 and there are no spans.
    """
    kind = "score double, spans array<struct<start: int, end: int>>"

    @F.pandas_udf(kind)
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
            scores, spans = [np.zeros(0)], []
            for part in slices(batch, "text"):
                toxic, offsets = field.word_probabilities(part.column("text"))
                scores.append(field.scores(toxic, offsets))
                peaks = np.flatnonzero(toxic >= 0.5)
                owner = np.searchsorted(offsets, peaks, side="right") - 1
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for i in np.unique(owner):
                    words = [m.span() for m in _WORD.finditer(part.column("text")[int(i)].as_py())]
                    own = peaks[owner == i] - offsets[i]
                    for run in np.split(own, np.flatnonzero(np.diff(own) > 1) + 1):
                        found[i].append({"start": words[run[0]][0], "end": words[run[-1]][1]})
                spans += found
            yield pd.DataFrame({"score": np.concatenate(scores), "spans": spans})

    none = F.struct(F.lit(0.5).alias("score"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return documents.withColumn("toxicity", tag("text") if field else none)
