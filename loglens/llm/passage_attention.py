"""Document quality by attention over passages.

A document is a bag of passages and only the bag has a label. Every passage is encoded
from its make-up of characters and words. A gated attention layer, learned from document
labels alone, decides how much each passage counts, and a logistic layer scores the
weighted sum, so one spoilt stretch can mark a long document.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import labelled_sample, small_batches
from loglens.llm.words import slices, split_words

PASSAGE_WORDS = 64
SAMPLE_PER_CLASS = 4000
HIDDEN = 16
STEPS = 600
BATCH = 256

_GROUPS = [string.ascii_lowercase, string.ascii_uppercase, string.digits, *string.punctuation]
_CLASS = np.full(256, len(_GROUPS), np.int64)
for _k, _group in enumerate(_GROUPS):
    _CLASS[np.frombuffer(_group.encode(), np.uint8)] = _k
CLASSES = len(_GROUPS) + 1
FEATURES = CLASSES + 3


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the offset of each text's first passage.

    Shares of character classes, then word length, share of distinct words and passage
    length. A text without words has one passage of zeros.
    """
    words, offsets = split_words(texts)
    counts = np.diff(offsets)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    first = np.concatenate(([0], np.cumsum(passages)))
    text = np.repeat(np.arange(len(counts)), counts)
    passage = first[text] + (np.arange(len(words)) - offsets[text]) // PASSAGE_WORDS
    features = np.zeros((first[-1], FEATURES), np.float32)
    if not len(words):
        return features, first
    borders = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    sizes = np.diff(borders)
    letters = np.frombuffer(words.buffers()[2], np.uint8)[borders[0] : borders[-1]]
    seen = np.bincount(np.repeat(passage, sizes) * CLASSES + _CLASS[letters], minlength=first[-1] * CLASSES).reshape(-1, CLASSES)
    total = np.maximum(seen.sum(axis=1), 1)
    n = np.maximum(np.bincount(passage, minlength=first[-1]), 1)
    coded = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    pairs = np.unique((passage << 32) + coded)
    features[:, :CLASSES] = seen / total[:, None]
    features[:, CLASSES] = np.log(total / n)
    features[:, CLASSES + 1] = np.bincount(pairs >> 32, minlength=first[-1]) / n
    features[:, CLASSES + 2] = np.log(n) * (np.bincount(passage, minlength=first[-1]) > 0)
    return features, first


@dataclass
class AttentionModel:
    """Encoder, gated attention and scoring weights, with the scaling of features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        a = (t * g) @ w["attend"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        a = np.exp(a - np.maximum.reduceat(a, first[:-1])[bag])
        a /= np.add.reduceat(a, first[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, first[:-1], axis=0)
        return h, t, g, a, bag, z, 1 / (1 + np.exp(-(z @ w["score"] + w["score_bias"][0])))

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        return self._forward(self._scaled(features), first)[-1]

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over some bags of scaled features."""
        w = self.weights
        h, t, g, a, bag, z, p = self._forward(x, first)
        d = (p - label) / len(label)
        dz = d[:, None] * w["score"]
        pull = (h * dz[bag]).sum(axis=1)
        da = a * (pull - np.add.reduceat(a * pull, first[:-1])[bag])
        dt, dg = da[:, None] * w["attend"] * g * (1 - t**2), da[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz[bag] + dt @ w["look"].T + dg @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "look": h.T @ dt, "gate": h.T @ dg,
            "attend": (t * g).T @ da, "score": z.T @ d, "score_bias": np.array([d.sum()]),
        }


def trained(features: np.ndarray, first: np.ndarray, label: np.ndarray, seed: int = 7) -> AttentionModel:
    """Fit the model to labelled bags by stochastic gradient descent with Adam."""
    rng = np.random.default_rng(seed)
    start = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    weights = {
        "encode": start(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN), "look": start(HIDDEN, HIDDEN),
        "gate": start(HIDDEN, HIDDEN), "attend": start(HIDDEN), "score": start(HIDDEN), "score_bias": np.zeros(1),
    }
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    x, size = model._scaled(features), np.diff(first)
    slope, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        bags = rng.choice(len(label), min(BATCH, len(label)), replace=False)
        ends = np.cumsum(size[bags])
        rows = np.arange(ends[-1]) + np.repeat(first[bags] - ends + size[bags], size[bags])
        for k, d in model.gradients(x[rows], np.concatenate(([0], ends)), label[bags]).items():
            d = d + 1e-4 * weights[k]
            slope[k] = 0.9 * slope[k] + 0.1 * d
            square[k] = 0.99 * square[k] + 0.01 * d**2
            weights[k] -= 0.01 * (slope[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE_PER_CLASS) -> AttentionModel | None:
    """Train on at most `most` labelled documents of each class; None without any.

    Spark encodes the passages of the sample; only their features reach the driver.
    """
    kinds = pa.schema([("label", pa.int32()), ("features", pa.list_(pa.float32()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, first = passage_features(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(first * FEATURES, pa.int32()), pa.array(features.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("label"), lists], schema=kinds)

    found = labelled_sample(documents, labels, label, most).mapInArrow(encoded, "label int, features array<float>").toArrow()
    if not len(found):
        return None
    bags = found["features"].combine_chunks()
    features = bags.flatten().to_numpy().reshape(-1, FEATURES)
    sizes = bags.value_lengths().to_numpy() // FEATURES
    return trained(features, np.concatenate(([0], np.cumsum(sizes))), found["label"].to_numpy())


def quality_scores(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """`documents` with a column score, the probability of label 1 by the whole text.

    Null and empty texts get the score of an empty passage. Without a model, as when there
    are no labels, every score is 0.5. An empty table gives an empty result.
    """

    small_batches(documents.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
            parts = [model.scores(*passage_features(part.column("text"))) for part in slices(batch, "text")]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return documents.withColumn("score", score("text") if model else F.lit(0.5))
