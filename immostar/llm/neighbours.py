"""Approximate nearest neighbours by inner product through stable projections.

Vectors are projected to a few dimensions and indexed there by a kd-tree. A
query looks at candidates in order of projected distance and checks each on the
original vector. Projected over true squared distance follows a chi-square law,
so once the projected distance is large enough against the k-th best true
distance, an unseen candidate is nearer only with a known small probability, and
the search stops.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.llm.vectors import matrix, usable

#: Projected dimensions (an even number), and the chance that a neighbour is found before the search stops.
DIMENSIONS, CONFIDENCE = 8, 0.98
#: Rows of an index and queries that meet in one task; rows in a leaf, and leaves checked at a time.
INDEX_ROWS, QUERY_ROWS, LEAF_ROWS, LEAVES = 8192, 1024, 64, 12


def chi_square_quantile(share: float, dimensions: int) -> float:
    """The value below which a chi-square variable with an even number of degrees lies with chance ``share``."""
    low, high = 0.0, 100.0 * dimensions
    for _ in range(100):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(dimensions // 2))
        low, high = ((low + high) / 2, high) if below < share else (low, (low + high) / 2)
    return high


def kd_leaves(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Rows of each leaf and the leaves' lower and upper corners, splitting the widest side at its median."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        side = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        rows = rows[np.argpartition(points[rows, side], half)]
        open_ += [rows[:half], rows[half:]]
    return leaves, np.stack([points[r].min(axis=0) for r in leaves]), np.stack([points[r].max(axis=0) for r in leaves])


def _search(index: pd.DataFrame, queries: pd.DataFrame, k: int, longest: float, seed: int) -> pd.DataFrame:
    """The best ``k`` rows of one index block for each query of one query block."""
    if index.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    vectors, ids = matrix(index["vector"]), index["vec_id"].to_numpy()
    asked, names = matrix(queries["vector"]), queries["vec_id"].to_numpy()
    # One more component gives all candidates the same length; the largest inner product is then the smallest distance.
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    axes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
    points, targets = vectors @ axes[:-1] + rest[:, None] * axes[-1], asked @ axes[:-1]
    leaves, low, high = kd_leaves(points)
    reach = chi_square_quantile(CONFIDENCE, DIMENSIONS)
    out = []
    for name, query, target in zip(names, asked, targets):
        bounds = (np.maximum(np.maximum(low - target, target - high), 0) ** 2).sum(axis=1)
        order = bounds.argsort()
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for at in range(0, len(order), LEAVES):
            if len(best) == k and bounds[order[at]] >= reach * (query @ query + longest - 2 * best[-1]):
                break
            rows = np.concatenate([leaves[i] for i in order[at:at + LEAVES]])
            rows = rows[ids[rows] != name]
            scores = (vectors[rows] * query).sum(axis=1)
            if len(best) == k:
                rows, scores = rows[scores >= best[-1]], scores[scores >= best[-1]]
            best_ids, best = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, scores])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        out.append(pd.DataFrame({"query_id": name, "vec_id": best_ids, "score": best}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 20, seed: int = 11, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns (``query_id``, ``rank`` from 1, ``vec_id``, ``score``), ties in order of
    ``vec_id``; a query's own id is no candidate. Blocks of the index and blocks of
    queries meet once each. Rows without an id and vectors that are null, zero,
    hold null or non-finite components, or have another than the most common
    length (ties: the smallest), take no part.
    """
    def taken(df: DataFrame) -> DataFrame:
        return df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(F.col("vec_id").isNotNull() & usable("vector"))

    index, asked = taken(vectors), taken(queries)
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest, rows, length = index.agg(F.max(squared), F.count("*"), F.mode(F.size("vector"), True)).first()
    schema = "query_id long, vec_id long, score double"
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n_index, n_query = -(-rows // INDEX_ROWS), -(-asked.count() // QUERY_ROWS) or 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.where(F.size("vector") == length).select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    found = (
        dealt(index, "i", n_index, "q", n_query).groupBy("i", "q")
        .cogroup(dealt(asked, "q", n_query, "i", n_index).groupBy("i", "q"))
        .applyInPandas(lambda a, b: _search(a, b, k, longest, seed), schema)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
