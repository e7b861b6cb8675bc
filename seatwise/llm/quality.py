"""Text quality by a small convolutional network over bytes, in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters of four bytes slide over each
chunk and keep their strongest response; one more input tells how well the chunk matches itself at a
short distance, which exposes repeated words. The means and maxima over all chunks make one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.labelled import examples, fold

CHUNK = 256
STRIDE = 192
FILTERS = 8
WIDTH = 4
LAGS = range(2, 25)
EPOCHS = 12
BATCH = 48
ACCEPTED = 0.7


def chunks(text: str | None) -> np.ndarray:
    """Rows of ``CHUNK`` bytes that cover the whole text; a shorter text is padded with zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if data.size <= CHUNK:
        return np.pad(data, (0, CHUNK - data.size))[None]
    starts = np.append(np.arange(0, data.size - CHUNK, STRIDE), data.size - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


def self_match(x: np.ndarray) -> np.ndarray:
    """Largest share of bytes that equal the byte at one distance before them, for each chunk."""
    filled = np.maximum((x > 0).sum(axis=1), 32)
    best = np.zeros(len(x), np.float32)
    for lag in LAGS:
        same = ((x[:, lag:] == x[:, :-lag]) & (x[:, lag:] > 0)).sum(axis=1)
        np.maximum(best, same / filled, out=best)
    return best


class QualityNetwork:
    """Weights of the filters (byte position, byte value, filter) and of the output layer."""

    def __init__(self, seed: int = 4):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.out = np.zeros(2 * (FILTERS + 1) + 1, np.float32)

    def _responses(self, x: np.ndarray) -> np.ndarray:
        """Filter responses at every position: two lookups of byte pairs."""
        first, second = ((self.filters[i][:, None] + self.filters[i + 1][None]).reshape(-1, FILTERS) for i in (0, 2))
        pairs = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        return first[pairs[:, :-2]] + second[pairs[:, 2:]]

    def pooled(self, x: np.ndarray) -> np.ndarray:
        """Strongest response of each filter and the self-match, for each chunk."""
        parts = [np.tanh(self._responses(x[i:i + 512]).max(axis=1)) for i in range(0, len(x), 512)]
        return np.column_stack([np.concatenate(parts), 4 * self_match(x)])

    def _combine(self, pooled: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sizes = np.diff(np.r_[starts, len(pooled)])[:, None]
        mean, top = np.add.reduceat(pooled, starts) / sizes, np.maximum.reduceat(pooled, starts)
        return np.column_stack([mean, top, np.ones(len(starts), np.float32)])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each text."""
        if not texts:
            return np.zeros(0)
        sizes, pooled, waiting, held = [], [], [], 0
        for text in texts:
            waiting.append(chunks(text))
            sizes.append(len(waiting[-1]))
            held += sizes[-1]
            if held > 4096:
                pooled.append(self.pooled(np.concatenate(waiting)))
                waiting, held = [], 0
        if waiting:
            pooled.append(self.pooled(np.concatenate(waiting)))
        features = self._combine(np.concatenate(pooled), np.cumsum([0, *sizes[:-1]]))
        return 1 / (1 + np.exp(-np.clip(features @ self.out, -30, 30).astype(float)))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.02, seed: int = 4) -> None:
        """Train by Adam on the logistic loss, with both classes weighing the same.

        Each text also gives a short piece of itself as an example, as few documents are that short.
        """
        if not len(texts) or labels.min() == labels.max():
            self.out[-1] = 5 if len(texts) and labels.max() else 0
            return
        rng = np.random.default_rng(seed)
        pieces = [t[a:a + n] for t in texts for a, n in [(rng.integers(max(1, len(t) - 20)), rng.integers(20, CHUNK))]]
        texts, labels = [*texts, *pieces], np.r_[labels, labels]
        cut = [chunks(t) for t in texts]
        extra = [4 * self_match(x) for x in cut]
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.filters, self.out)]
        step = 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // BATCH)):
                step += 1
                x, own = np.concatenate([cut[i] for i in at]), np.concatenate([extra[i] for i in at])
                starts = np.cumsum([0, *(len(cut[i]) for i in at[:-1])])
                gradients = self._gradients(x, own, starts, labels[at], weight[at])
                for p, g, s in zip((self.filters, self.out), gradients, state):
                    s[0] += 0.1 * (g - s[0])
                    s[1] += 0.001 * (g * g - s[1])
                    p -= rate * (s[0] / (1 - 0.9 ** step)) / (np.sqrt(s[1] / (1 - 0.999 ** step)) + 1e-6)

    def _gradients(self, x, own, starts, labels, weight) -> Iterator[np.ndarray]:
        responses = self._responses(x)
        where = responses.argmax(axis=1)
        rows, cols = np.arange(len(x))[:, None], np.arange(FILTERS)[None]
        pooled = np.column_stack([np.tanh(responses[rows, where, cols]), own])
        features = self._combine(pooled, starts)
        error = (weight * (1 / (1 + np.exp(-np.clip(features @ self.out, -30, 30))) - labels) / len(labels)).astype(np.float32)
        sizes = np.diff(np.r_[starts, len(x)])
        doc = np.repeat(np.arange(len(starts)), sizes)
        mean_part, top_part = self.out[:FILTERS], self.out[FILTERS + 1:2 * FILTERS + 1]
        is_top = pooled[:, :FILTERS] == features[doc, FILTERS + 1:2 * FILTERS + 1]
        back = error[doc, None] * (mean_part / sizes[doc, None] + is_top * top_part) * (1 - pooled[:, :FILTERS] ** 2)
        filters = np.zeros_like(self.filters)
        for i in range(WIDTH):
            np.add.at(filters[i], (x[rows, where + i], cols), back)
        yield filters + 1e-5 * self.filters
        yield features.T @ error + 1e-4 * self.out


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityNetwork:
    """A network trained on labelled documents (``labels``: doc_id, quality 0 or 1)."""
    network = QualityNetwork()
    network.fit(*examples(docs, labels, "quality"))
    return network


def quality_score(text: Column, network: QualityNetwork) -> Column:
    """Probability of good quality from 0 to 1; NULL counts as empty."""
    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts.to_pylist()), pa.float64())

    return run(text)


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a network that never saw the labels of the fold held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    network = train_quality(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    scored = docs.select("doc_id", quality_score(F.col("text"), network).alias("score"))
    return scored.select(
        "doc_id", (F.coalesce(fold(F.col("doc_id"), 4), F.lit(0)) == 2).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
