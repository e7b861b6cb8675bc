"""Toxic documents and the sentences that make them so, learned from document labels alone.

Each sentence gets a probability from its words; a document is toxic unless all of its sentences are
harmless (noisy-or). Training changes the word weights so that the documents' labels come out, and the
sentence probabilities then tell where the offence is. A word counts by itself and by its beginnings,
so inflected forms share what is learned.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.labelled import examples, fold

SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]?")
WORD = re.compile(r"\w+")
BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6)
EPOCHS = 160
PRIOR = -8.0
MEMO = 400_000
TOXIC = 0.5


def word_features(token: str) -> list[int]:
    """Buckets of a token's words and of their beginnings."""
    found = []
    for word in WORD.findall(token.lower()):
        found.append(word)
        found.extend(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)
    return [zlib.crc32(f.encode()) % BUCKETS for f in found]


class _Weights(dict):
    """Weight of each token, worked out when it is first met."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: str) -> float:
        if len(self) >= MEMO:
            self.clear()
        self[token] = value = float(self.weights[word_features(token)].sum())
        return value


class ToxicityModel:
    def __init__(self):
        self.weights = np.zeros(BUCKETS)

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1) -> None:
        """Full-batch Adam on the noisy-or likelihood; features of fewer than three documents stay at zero."""
        features, sentence_of, doc_of, counts = [], [], [], np.zeros(BUCKETS, int)
        for doc, text in enumerate(texts):
            mine = set()
            for sentence in filter(None, SENTENCE.findall(text)):
                found = {f for token in sentence.split() for f in word_features(token)}
                features.extend(found)
                sentence_of.extend([len(doc_of)] * len(found))
                doc_of.append(doc)
                mine |= found
            counts[list(mine)] += 1
        features, sentence_of, doc_of = (np.array(x, int) for x in (features, sentence_of, doc_of))
        if not features.size or labels.min() == labels.max():
            return
        common = counts[features] >= 3
        used, at = np.unique(features[common], return_inverse=True)
        sentence_of = sentence_of[common]
        weights, first, second = (np.zeros(used.size) for _ in range(3))
        for step in range(1, epochs + 1):
            z = PRIOR + np.bincount(sentence_of, weights[at], minlength=doc_of.size)
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            harmless = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(texts)))
            pull = np.where(labels == 1, -harmless / np.maximum(1 - harmless, 1e-9), 1.0)
            g = np.bincount(at, (p * pull[doc_of])[sentence_of], minlength=used.size) / len(texts) + 1e-5 * np.sign(weights)
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        self.weights[used] = weights

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, probability) of every sentence."""
        memo = _Weights(self.weights)
        spans = [m.span() for m in SENTENCE.finditer(text) if m.group()]
        return [(a, b, float(_probability(sum(memo[t] for t in set(text[a:b].split()))))) for a, b in spans]

    def scores(self, texts: list[str | None], memo: _Weights) -> np.ndarray:
        """Probability that a text has a toxic sentence."""
        out = np.zeros(len(texts))
        look = memo.__getitem__
        for i, text in enumerate(texts):
            sums = np.array([sum(map(look, set(s.split()))) for s in SENTENCE.findall(text or "")])
            out[i] = -np.expm1(np.log1p(-np.minimum(_probability(sums), 1 - 1e-12)).sum())
        return out


def _probability(sums):
    return 1 / (1 + np.exp(-np.clip(PRIOR + sums, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model trained on labelled documents (``labels``: doc_id, toxic 0 or 1)."""
    model = ToxicityModel()
    model.fit(*examples(docs, labels, "toxic"))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` from 0 to 1 and ``sentences``: spans of the toxic sentences with their probability.

    NULL counts as empty. Spans are given for texts that score ``TOXIC`` or more.
    """
    @F.arrow_udf("struct<score:double, sentences:array<struct<start:int, end:int, score:double>>>")
    def run(texts: pa.Array) -> pa.Array:
        memo = _MEMO.setdefault("weights", _Weights(model.weights))
        texts = texts.to_pylist()
        scores = model.scores(texts, memo)
        spans = [
            [{"start": a, "end": b, "score": p} for a, b, p in model.sentences(t) if p >= TOXIC / 2] if s >= TOXIC else []
            for t, s in zip(texts, scores)
        ]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)], ["score", "sentences"])

    _MEMO: dict[str, _Weights] = {}
    return run(text)


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the fold held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_toxicity(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("t"))
    return scored.select(
        "doc_id", (F.coalesce(fold(F.col("doc_id"), 5), F.lit(1)) == 0).alias("held_out"), "t.score",
        (F.col("t.score") >= TOXIC).cast("int").alias("predicted"), "t.sentences",
    )
