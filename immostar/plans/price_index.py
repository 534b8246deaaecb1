"""A monthly price index that a changing mix of listings does not move.

ln(price per m²) is fitted as an effect of the segment (city and property type)
plus an effect of the month. Only prices within one segment are compared over
time, so a month with more villas is not a dearer month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT: tuple[str, ...] = ("ville", "type_bien")
INDEX = "type_transaction string, annee int, mois int, listings long, price_index double"


def month_effects(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Least-squares effects of months against month 0, NaN for months that nothing links to it.

    ``weights`` (months x months) and ``targets`` are the normal equations with
    the segment effects already eliminated. Two months are linked where a
    segment has rows in both, which is where ``weights`` is below zero.
    """
    linked, reached = weights < 0, np.zeros(len(targets), bool)
    frontier = np.array([0])
    while len(frontier):
        reached[frontier] = True
        frontier = np.flatnonzero(linked[frontier].any(axis=0) & ~reached)
    effects = np.full(len(targets), np.nan)
    effects[0], rest = 0.0, np.flatnonzero(reached)[1:]
    effects[rest] = np.linalg.solve(weights[np.ix_(rest, rest)], targets[rest])
    return effects


def _indexed(frames: pd.DataFrame) -> pd.DataFrame:
    """Solve one transaction type: rows of (month, other, listings, weight, target), one per pair of linked months."""
    months, place = np.unique(frames["month"], return_inverse=True)
    weights, targets, listings = np.zeros((len(months),) * 2), np.zeros(len(months)), np.zeros(len(months), np.int64)
    weights[place, np.searchsorted(months, frames["other"])] = frames["weight"]
    np.add.at(targets, place, frames["target"])
    np.add.at(listings, place, frames["listings"])
    return pd.DataFrame({
        "type_transaction": frames["type_transaction"].iloc[0], "annee": months // 12, "mois": months % 12 + 1,
        "listings": listings, "price_index": 100 * np.exp(month_effects(weights, targets)),
    })


def price_index(view: DataFrame) -> DataFrame:
    """Index per transaction type and month (the type's earliest month is 100) over the flat view of a warehouse.

    Rows without date, segment, type or a finite price per m² above 0 are left
    out. A month that shares no segment with the others, directly or through
    further months, has a null index.

    Spark reduces the rows to one cell per segment and month, and the cells to
    one row per pair of months. What a task solves is bounded by the number of
    months, however many rows or segments there are.
    """
    price = F.col("prix_m2")
    usable = view.where((price > 0) & (price < float("inf"))).dropna(subset=["date_publication", "type_transaction", *SEGMENT])
    month = F.year("date_publication") * 12 + F.month("date_publication") - 1
    cells = usable.groupBy("type_transaction", *SEGMENT, month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.ln(price)).alias("total")
    )
    # A segment has one cell per month, so its list of cells is as short as the calendar.
    segments = cells.groupBy("type_transaction", *SEGMENT).agg(
        F.collect_list(F.struct("month", "n", "total")).alias("cells"), F.sum("n").alias("size"), F.sum("total").alias("sum")
    )
    pairs = segments.withColumn("a", F.explode("cells")).withColumn("b", F.explode("cells"))
    same = F.col("a.month") == F.col("b.month")
    equations = pairs.groupBy("type_transaction", F.col("a.month").alias("month"), F.col("b.month").alias("other")).agg(
        F.sum(F.when(same, F.col("a.n")).otherwise(0)).alias("listings"),
        F.sum(F.when(same, F.col("a.n")).otherwise(0) - F.col("a.n") * F.col("b.n") / F.col("size")).alias("weight"),
        F.sum(F.when(same, F.col("a.total") - F.col("a.n") * F.col("sum") / F.col("size")).otherwise(0.0)).alias("target"),
    )
    index = equations.groupBy("type_transaction").applyInPandas(_indexed, INDEX)
    return index.withColumn("price_index", F.nanvl("price_index", F.lit(None).cast("double")))
