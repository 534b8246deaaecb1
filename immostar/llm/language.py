"""Language identification with a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of bytes, the
strongest response of each filter feeds a softmax over the languages, and a
document's scores are the mean over all its windows. For prediction the filters
are folded into tables indexed by byte pairs, so a window costs a few look-ups
per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.storage import saved, unused_name
from immostar.llm.training import Adam, fold, sampled

#: Bytes in a window, numbers that stand for a byte, widths of the filters and filters of each width.
WINDOW, EMBEDDING, WIDTHS, FILTERS = 256, 8, (2, 3, 4), 16
#: Labelled documents that the network is fitted on, and the length of the passage that each gives, in characters.
TRAIN_DOCS, TRAIN_CHARACTERS = 4000, 2000
UNKNOWN = "und"
#: Windows that are scored together.
TOGETHER = 1024


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes in rows of one window each, padded with zeros, and the number of rows of each text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    padded = b"".join(t.lower().ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


@dataclass
class Network:
    """Embedding (256 x E), per width filters (width x E x F), and the output layer (widths*F x languages)."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, texts: list[str], labels: list[str], *, steps: int = 700, batch: int = 96, seed: int = 3) -> Network:
        """Fit to labelled texts by gradient descent on the cross-entropy of single windows."""
        rng, languages = np.random.default_rng(seed), sorted(set(labels))
        rows, counts = windows([t.encode() for t in texts])
        target = np.repeat([languages.index(x) for x in labels], counts)
        net = cls(
            languages, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            [rng.normal(0, (2 / (w * EMBEDDING)) ** 0.5, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS],
            rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
        )
        if len(languages) < 2 or not len(rows):
            return net
        adam = Adam([net.embedding, *net.filters, net.output, net.bias], 0.01)
        # Every language counts alike, however many texts it has.
        chance = (1 / np.bincount(target, minlength=len(languages)))[target]
        chance /= chance.sum()
        for _ in range(steps):
            pick = rng.choice(len(rows), batch, p=chance)
            adam.update(net._gradients(rows[pick], target[pick]))
        return net

    def _gradients(self, rows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        values, each = self.embedding[rows], np.arange(len(rows))[:, None]
        places, pooled = [], []
        for weights in self.filters:
            n = WINDOW - len(weights) + 1
            response = sum(values[:, k:k + n] @ w for k, w in enumerate(weights))
            place = response.argmax(axis=1)
            places.append(place)
            pooled.append(response[each, place, np.arange(FILTERS)])
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = softmax(features @ self.output + self.bias)
        error[np.arange(len(rows)), target] -= 1
        error /= len(rows)
        back = (error @ self.output.T) * (features > 0)
        embedding, filters = np.zeros_like(self.embedding), []
        for i, (weights, place) in enumerate(zip(self.filters, places)):
            part, gradient = back[:, i * FILTERS:(i + 1) * FILTERS], np.empty_like(weights)
            for k, w in enumerate(weights):
                # Only the place of the strongest response takes part.
                byte = rows[each, place + k]
                gradient[k] = np.einsum("bfe,bf->ef", self.embedding[byte], part)
                np.add.at(embedding, byte.ravel(), (part[:, :, None] * w.T).reshape(-1, EMBEDDING))
            filters.append(gradient)
        return [embedding, *filters, features.T @ error, error.sum(axis=0)]

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to their first two bytes, and of those wider than two to the next two."""
        def response(weights: np.ndarray, k: int) -> np.ndarray:
            return self.embedding @ weights[k] if k < len(weights) else np.zeros((256, FILTERS), np.float32)

        def pairs(k: int, filters: list[np.ndarray]) -> np.ndarray:
            return np.concatenate([response(w, k)[:, None] + response(w, k + 1) for w in filters], axis=2).reshape(65536, -1)

        return pairs(0, self.filters), pairs(2, self.filters[1:])

    def probabilities(self, rows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Softmax scores of each window."""
        start, rest = tables
        out = np.empty((len(rows), len(self.languages)), np.float32)
        for at in range(0, len(rows), TOGETHER):
            part = np.ascontiguousarray(rows[at:at + TOGETHER].T).astype(np.int32)
            pairs = part[:-1] * 256 + part[1:]
            best = np.zeros((part.shape[1], start.shape[1]), np.float32)
            for i in range(WINDOW - max(WIDTHS) + 1):
                now = start[pairs[i]]
                now[:, FILTERS:] += rest[pairs[i + 2]]
                np.maximum(best, now, out=best)
            out[at:at + TOGETHER] = softmax(best @ self.output + self.bias)
        return out


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(labelled: DataFrame) -> Network:
    """Fit a network to a bounded sample of every language in (``doc_id``, ``text``, ``lang``); rows without text or language are left out."""
    sample = sampled(labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''").select("doc_id", "text", "lang"), "lang", TRAIN_DOCS, TRAIN_CHARACTERS)
    return Network.train(sample["text"].tolist(), sample["lang"].tolist())


def predictions(network: Network, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) from every window of each whole text.

    Null texts and texts without a letter, and all texts if the network knows no
    language, get ``und`` with score 0.
    """
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # The tables are a thousand times the network's size: only the network travels.
        tables = network.tables()
        for batch in texts:
            known = [any(map(str.isalpha, t or "")) for t in batch]
            rows, counts = windows([t.encode() if k and network.languages else b"" for t, k in zip(batch, known)])
            lengths = (rows != 0).sum(axis=1)
            of = np.repeat(np.arange(len(counts)), counts)
            scores = np.zeros((len(counts), max(1, len(network.languages))))
            if len(rows):
                np.add.at(scores, of, network.probabilities(rows, tables) * lengths[:, None])
            total = np.maximum(np.bincount(of, lengths, len(counts)), 1)
            names = np.array([*network.languages, UNKNOWN], object)
            yield pd.DataFrame({"lang_pred": names[np.where(counts > 0, scores.argmax(axis=1), -1)], "score": np.minimum(scores.max(axis=1) / total, 1.0)})

    return F.pandas_udf(run, "lang_pred string, score double")(text)


def identify(docs: DataFrame, network: Network, *, text: str = "text") -> DataFrame:
    """Add the fields of ``predictions`` as columns. Columns of ``docs`` with those names are replaced."""
    found = unused_name(docs, "prediction")
    return docs.withColumn(found, predictions(network, F.col(text))).withColumns({c: F.col(found)[c] for c in ("lang_pred", "score")}).drop(found)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents of four folds in five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    network = train(docs.where(fold("doc_id", 5) != 0))
    found = identify(docs.select("doc_id", "text"), network)
    return saved(found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"), "languages")
