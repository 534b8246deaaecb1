"""What the trained text models share: the split into folds, bounded samples and the optimiser."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from 0 to ``folds`` - 1. A null id is in fold 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(1)).cast("int")


def picked(df: DataFrame, rows: int, key: Column) -> DataFrame:
    """At most ``rows`` rows of ``df``, picked by the hash ``key``, so that a rerun picks the same ones."""
    span = 1 << 30
    # Three deviations below the bound, so that the limit hardly ever cuts.
    share = max(rows - 3 * rows**0.5, 1) / max(df.count(), 1)
    return df.where(F.pmod(key, F.lit(span)) < int(min(share, 1) * span)).limit(rows)


def bounded_sample(df: DataFrame, rows: int, key: Column) -> pd.DataFrame:
    """The rows that ``picked`` picks."""
    return picked(df, rows, key).toArrow().to_pandas()


def even_share(counts: list[int], rows: int) -> int:
    """How many rows each group may give, one at the least, so that all give about ``rows`` together."""
    left = rows
    for i, n in enumerate(sorted(counts)):
        share = max(left // (len(counts) - i), 1)
        if n > share:
            return share
        left -= n
    return max(counts, default=0)


def sampled(docs: DataFrame, label: str, rows: int, characters: int) -> pd.DataFrame:
    """About ``rows`` documents with a passage of ``characters`` from anywhere in their ``text``: what a model is fitted on.

    Each value of ``label`` gives the same number, or all it has if these are fewer, so none is missing.
    """
    counts = docs.groupBy(label).agg(F.count("*").alias("_n")).toArrow()
    each, span = even_share(counts["_n"].to_pylist(), rows), 1 << 30
    counts = docs.sparkSession.createDataFrame(counts.to_pylist(), f"{label} string, _n long")
    # Twice as many as needed and some more pass the hash, so that only few rows have to be ranked and hardly ever too few.
    spare = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text", "doc_id"), spare) + 1).cast("int")
    drawn = (
        docs.withColumn("_key", F.pmod(F.xxhash64("doc_id", "text"), F.lit(span))).join(F.broadcast(counts), label)
        .where(F.col("_key") < F.lit(span * (2.0 * each + 30)) / F.col("_n"))
        .withColumn("text", F.substring("text", start, F.lit(characters)))
        .withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy("_key", "doc_id", "text")))
    )
    return drawn.where(F.col("_rank") <= each).select(docs.columns).toArrow().to_pandas().sort_values(["doc_id", "text"], ignore_index=True)


class Adam:
    """Gradient steps with running moments for a list of arrays, which change in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.first, self.second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for weight, gradient, first, second in zip(self.weights, gradients, self.first, self.second, strict=True):
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient * gradient - second)
            weight -= self.rate * (first / (1 - 0.9**self.step)) / (np.sqrt(second / (1 - 0.999**self.step)) + 1e-8)
