"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.llm.storage import forget, saved


def components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node that links reach.

    ``links`` has two long columns ``a`` and ``b``; the result has one row
    (``node``, ``root``) for each node that is not its own root. Each pass
    hangs every node's larger neighbours, then its smaller ones, on its smallest
    neighbour. The passes stop when the links no longer change, which takes a
    number of passes that grows with the logarithm of the longest chain.
    """
    def directed(x: str, y: str, df: DataFrame) -> DataFrame:
        return df.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a != b").distinct()

    links, before = saved(directed("a", "b", links), "links"), None
    while (now := _signature(links)) != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = directed("b", "m", both.join(least, "a").where("b > a"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select("b", "m").union(least.select("a", "m"))
        after = saved(directed("b", "m", smaller), "links")
        forget(links)
        links, before = after, now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 of one task's links, the smallest node that links reach."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        np.minimum.at(after, root[a], least)
        np.minimum.at(after, root[b], least)
        after = after[after]
        if (after == root).all():
            return root
        root = after
