"""Text quality learned from trusted positives and unlabelled web text.

No document is known to be bad during training. The risk of a classifier on the
bad ones is the risk on unlabelled text, minus the part that good ones have in
it, which the positives and the share of good documents (the class prior) tell.
That difference must not fall below zero. Where it would, the step goes the other
way, which keeps the network from memorising the positives.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.storage import forget, saved
from immostar.llm.training import Adam, fold, picked

#: Trusted positives and unlabelled documents that the classifier is fitted on.
POSITIVES, UNLABELLED = 6000, 8000
HIDDEN = 24
#: Score from which a document counts as good.
ACCEPTED = 0.3
#: Kinds of bytes whose shares describe a text.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!", b"?", b"\"'", b"|", b"#$%&*", b"@_/\\=+<>~^`", b"()[]{}:;-", b"\n", b" \t\r", bytes(range(128, 256)))
SENTENCE_END = re.compile(rb"[.!?\n]+")


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(KINDS))
    for i, members in enumerate(KINDS):
        kinds[list(members)] = i
    return kinds


KIND_OF_BYTE = _kind_of_byte()


def features(text: str | None) -> list[float]:
    """Numbers that describe how a whole text is written, whatever its language; zeros for an empty one."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * (len(KINDS) + 12)
    kinds = np.bincount(KIND_OF_BYTE, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(KINDS) + 1)[:-1] / len(data)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    distinct, pairs = len(set(words)), len(set(zip(words, words[1:])))
    sentences = [s.strip() for s in SENTENCE_END.split(data) if s.strip()]
    capital = sum(w[:1].isupper() for w in words)
    return [
        *np.sqrt(kinds), np.log(len(words)), np.log(len(data)), lengths.mean() / 10, lengths.std() / 10, (lengths <= 3).mean(),
        distinct / len(words), np.log(distinct) / np.log(len(words) + 1), pairs / len(words), capital / len(words),
        len(set(sentences)) / max(1, len(sentences)), np.log(len(words) / max(1, len(sentences)) + 1), len(zlib.compress(data, 1)) / len(data),
    ]


@dataclass
class Classifier:
    """One hidden layer over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def train(cls, positive: np.ndarray, unlabelled: np.ndarray, prior: float, *, steps: int = 1500, seed: int = 5, decay: float = 1e-3) -> Classifier:
        """Minimise the non-negative unbiased risk with the logistic loss."""
        rng, both = np.random.default_rng(seed), np.concatenate([positive, unlabelled])
        mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
        weights = [rng.normal(0, both.shape[1] ** -0.5, (both.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        model, adam = cls(mean, scale, weights), Adam(weights, 0.01)
        rows, n = (both - mean) / scale, len(positive)
        for _ in range(steps):
            hidden = np.tanh(rows @ weights[0] + weights[1])
            chance = sigmoid(hidden @ weights[2] + weights[3])
            # Slopes of the loss of calling a row good, and of calling it bad.
            good, bad = chance - 1, chance
            loss = -np.log(np.maximum(1 - chance, 1e-12))
            risk_of_bad = loss[n:].mean() - prior * loss[:n].mean()
            slope = np.concatenate([-prior * bad[:n] / n, bad[n:] / (len(both) - n)])
            slope = -slope if risk_of_bad < 0 else slope + np.concatenate([prior * good[:n] / n, np.zeros(len(both) - n)])
            back = slope[:, None] * weights[2] * (1 - hidden**2)
            adam.update([rows.T @ back + decay * weights[0], back.sum(axis=0), hidden.T @ slope + decay * weights[2], slope.sum(keepdims=True)])
        return model

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance that each row is good."""
        return sigmoid(np.tanh((rows - self.mean) / self.scale @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def sampled_features(docs: DataFrame, rows: int) -> np.ndarray:
    """Features of at most ``rows`` whole documents. They are worked out in tasks, so no text reaches the driver."""
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([features(t) for t in batch], dtype=object)

    described = docs.select("doc_id", F.pandas_udf(run, "array<double>")("text").alias("features"))
    table = saved(picked(described, rows, F.xxhash64("doc_id")).select("features"), "features")
    found = np.array(sorted(table.toArrow()["features"].to_pylist()))
    forget(table)
    return found


def train(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """Fit to documents that ``labels`` (``doc_id``, ``quality``) trusts, against documents that it does not mention.

    The class prior is the share of good ones among the labelled documents, kept
    between 0.05 and 0.95. Only features of bounded samples reach the driver. Without any trusted
    or unlabelled document there is nothing to learn and the result is None.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good, known = labels.agg(F.sum("quality"), F.count("*")).first()
    docs = docs.select("doc_id", "text")
    positive = sampled_features(docs.join(labels.where("quality = 1"), "doc_id", "left_semi"), POSITIVES)
    unlabelled = sampled_features(docs.join(labels, "doc_id", "left_anti"), UNLABELLED)
    if not len(positive) or not len(unlabelled):
        return None
    return Classifier.train(positive, unlabelled, float(np.clip(good / known, 0.05, 0.95)))


def scores(classifier: Classifier | None, text: Column) -> Column:
    """Score (0 to 1, higher is better) of each whole text; null counts as empty. Without a classifier it is 0.5."""
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(classifier.score(np.array(list(map(features, batch)))) if len(batch) else [], dtype="float64")

    return F.pandas_udf(run, "double")(text) if classifier else F.lit(0.5)


def rate(docs: DataFrame, classifier: Classifier | None, *, text: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from 0.3 on) for each whole text. Columns of ``docs`` with those names are replaced."""
    return docs.withColumn("score", scores(classifier, F.col(text))).withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def trained(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """The classifier learned from the documents and labels of four folds in five."""
    return train(docs.where(fold("doc_id", 5) != 0), labels.where(fold("doc_id", 5) != 0))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    classifier = trained(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return saved(rate(docs, classifier).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted"), "qualities")
