"""Embedding near-duplicates through learned binary codes.

A rotation learned by iterative quantisation makes the signs of rotated vectors
a balanced binary code in which similar vectors differ in few bits. The code is
cut into substrings with one hash table each. Vectors that share a substring
with another are compared by cosine on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.components import components, local_roots
from immostar.llm.storage import saved, tiles
from immostar.llm.training import bounded_sample
from immostar.llm.vectors import matrix, usable

#: Longest code, and bits in each substring of it.
CODE_BITS, SUBSTRING_BITS = 64, 8
#: Vectors that the rotation is learned from.
SAMPLE_ROWS = 10_000
#: Rows of one shared substring that are compared in one piece, and rows that a task takes at a time.
TILE_ROWS, CELL_ROWS = 1500, 30_000


def learn_rotation(sample: np.ndarray, *, passes: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code of a unit vector.

    The projection keeps the principal directions. It is then rotated, by turns
    with the codes, so that each value lies as near to its sign as possible.
    """
    mean = sample.mean(axis=0)
    _, directions = np.linalg.eigh((sample - mean).T @ (sample - mean))
    directions = directions[:, ::-1][:, :CODE_BITS]
    values = (sample - mean) @ directions
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(directions.shape[1],) * 2))
    for _ in range(passes):
        left, _, right = np.linalg.svd(np.where(values @ turn >= 0, 1.0, -1.0).T @ values)
        turn = (left @ right).T
    return mean, directions @ turn


def codes(units: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One row of substrings for each unit vector."""
    return np.packbits((units - mean) @ projection >= 0, axis=1)


def _linked(cell: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of the vectors of one cell: how many each has, and the first one it is connected to.

    A pair that shares several substrings counts where it shares the first.
    """
    units = matrix(cell["vector"])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    nodes, node = np.unique(cell["node"].to_numpy(), return_inverse=True)
    parts, substrings, copies = cell["part"].to_numpy(), np.stack([np.frombuffer(c, np.uint8) for c in cell["code"]]), cell["copies"].to_numpy()
    n_links, root = np.zeros(len(nodes)), np.arange(len(nodes))
    for (table, _, _, a, b), rows in cell.groupby(["table", "key", "label", "tile_a", "tile_b"]).indices.items():
        one, other = (rows, rows) if a == b else (rows[parts[rows] == a], rows[parts[rows] == b])
        near = units[one] @ units[other].T >= least
        i, j = np.nonzero(np.triu(near, 1) if a == b else near)
        i, j = one[i], other[j]
        new = ~(substrings[i, :table] == substrings[j, :table]).any(axis=1)
        i, j = i[new], j[new]
        if len(i):
            n_links += np.bincount(node[i], copies[j], len(nodes)) + np.bincount(node[j], copies[i], len(nodes))
            root = local_roots(len(nodes), np.concatenate([np.arange(len(nodes)), node[i]]), np.concatenate([root, node[j]]))
    some = n_links > 0
    return pd.DataFrame({"node": nodes[some], "n_links": n_links[some].astype(np.int64), "root": nodes[root[some]]})


def near_duplicates(vectors: DataFrame, *, least: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``: one row per row of ``vectors``.

    Returns (``vec_id``, ``n_links``, ``component_id``, ``kept``). Exact copies are
    compared once and counted as often as they occur. Rows without a label and
    vectors that are null, zero, hold null or non-finite components, or have
    another than the most common length (ties: the smallest), have no links and
    are kept. Recall depends on the codes: two vectors at cosine 0.99 meet almost
    surely, at 0.93 in about 97 of 100 cases.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    usable_rows = rows.where(usable("vector") & F.col("label").isNotNull())
    length = usable_rows.agg(F.mode(F.size("vector"), True)).first()[0]
    alone = (F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if length is None:
        return rows.select("vec_id", *alone, F.lit(True).alias("kept"))
    distinct = saved(
        usable_rows.where(F.size("vector") == length).groupBy("label", "vector").agg(F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    sample = matrix(bounded_sample(distinct.select("vector"), SAMPLE_ROWS, F.xxhash64("vector"))["vector"])
    mean, projection = learn_rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch["vector"].flatten().to_numpy().astype(np.float64).reshape(-1, length)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            yield pa.record_batch([*batch.columns, pa.array([c.tobytes() for c in codes(units, mean, projection)], pa.binary())], [*batch.schema.names, "code"])

    kinds = ", ".join(f"{c} {t}" for c, t in distinct.dtypes)
    tables = -(-projection.shape[1] // SUBSTRING_BITS)
    keys = F.posexplode(F.array(*[F.substring("code", i + 1, 1) for i in range(tables)])).alias("table", "key")
    shared = tiles(
        distinct.mapInArrow(coded, f"{kinds}, code binary").select("*", keys), ["label", "table", "key"], F.col("node"),
        tile_rows=TILE_ROWS, cells=distinct.count() * tables // CELL_ROWS + 1,
    )
    found = saved(shared.groupBy("cell").applyInPandas(lambda cell: _linked(cell, least), "node long, n_links long, root long"), "links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("root", "to")
    nodes = (
        distinct.join(found.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left").join(roots, "node", "left")
        .select("label", "vector", F.coalesce("to", "node").alias("root"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    named = rows.join(nodes, ["label", "vector"], "left")
    linked = named.where("root IS NOT NULL")
    names = linked.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return (
        linked.join(names, "root").select("vec_id", "n_links", "component_id")
        .union(named.where("root IS NULL").select("vec_id", *alone))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label, at cosine 0.93 and above."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
