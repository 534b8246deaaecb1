"""Interquartile-range fences and the filters built on them.

All fences come from one aggregation over the same input, so the filters never
see each other's effect. Exact quartiles interpolate linearly at position
(n - 1) p, as most dataframe libraries do. They rank the distinct values across
range partitions and therefore need a workspace. Without one, quartiles are
approximate with a bounded rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostar.workspace import Workspace

APPROX_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], ws: Workspace) -> DataFrame:
    """One row with an array ``<column>`` of exact quantiles, interpolated linearly at (n - 1) p; null without values.

    The distinct values of all columns are counted, range-partitioned and
    ranked with a running count inside each range plus the counts of the ranges
    before it, so no task holds more than one range of distinct values.
    """
    values = F.array(*[F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(columns)])
    counts = df.select(F.inline(values)).where("_v IS NOT NULL").groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Range bounds come from sampling: the ranges are written once, so that all counts see the same ones.
    ranged = ws.materialize(counts.repartitionByRange(parts, "_c", "_v").select("*", F.spark_partition_id().alias("_pid")), "ranked_values")
    before = Window.partitionBy("_c").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_c", "_pid").agg(F.sum("_n").alias("_total")).select(
        "_c", "_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_off"), F.sum("_total").over(Window.partitionBy("_c")).alias("_count")
    )
    running = F.sum("_n").over(Window.partitionBy("_c", "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    # One row per column and range: bounded by the partition count, so broadcast is safe.
    ranks = ranged.join(F.broadcast(offsets), ["_c", "_pid"]).select("_c", "_v", "_count", (F.col("_off") + running - 1).alias("_last"), (F.col("_off") + running - F.col("_n")).alias("_first"))

    def at(i: int, rank: Column) -> Column:
        return F.max(F.when((F.col("_c") == i) & rank.between(F.col("_first"), F.col("_last")), F.col("_v")))

    aggs = []
    for i, c in enumerate(columns):
        quantiles = []
        for p in probs:
            place = (F.col("_count") - 1) * F.lit(float(p))
            low, high = at(i, F.floor(place)), at(i, F.ceil(place))
            part = F.max(F.when(F.col("_c") == i, place - F.floor(place)))
            quantiles.append(low + (high - low) * part)
        aggs.append(F.array(*quantiles).alias(c))
    return ranks.agg(*aggs)


def quartiles(df: DataFrame, columns: Sequence[str], ws: Workspace | None = None, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row with ``<c>_q1`` and ``<c>_q3`` for every column, over its non-null values: exact with a workspace."""
    probs = [0.25, 0.75]
    if ws is not None:
        out = exact_quantiles(df, columns, probs, ws)
    else:
        out = df.agg(*[F.percentile_approx(F.col(c), F.array(*map(F.lit, probs)), accuracy).alias(c) for c in columns])
    return out.select(*[F.col(c)[i].cast("double").alias(f"{c}_{q}") for c in columns for i, q in enumerate(("q1", "q3"))])


def fences(
    df: DataFrame, columns: Sequence[str], factor: float = 1.5, ws: Workspace | None = None
) -> DataFrame:
    """One row with ``<c>_q1``, ``<c>_q3``, ``<c>_lower`` and ``<c>_upper`` for every column."""
    q = quartiles(df, columns, ws)
    extra = []
    for c in columns:
        iqr = F.col(f"{c}_q3") - F.col(f"{c}_q1")
        extra += [
            (F.col(f"{c}_q1") - F.lit(factor) * iqr).alias(f"{c}_lower"),
            (F.col(f"{c}_q3") + F.lit(factor) * iqr).alias(f"{c}_upper"),
        ]
    return q.select("*", *extra)


def inside(c: str) -> Column:
    """Inside the fences of ``c`` (columns of :func:`fences` in scope), inclusive; null gives false."""
    return F.coalesce(F.col(c).between(F.col(f"{c}_lower"), F.col(f"{c}_upper")), F.lit(False))


def with_fences(
    df: DataFrame, columns: Sequence[str], factor: float = 1.5, ws: Workspace | None = None
) -> DataFrame:
    """``df`` with the one-row fence table attached to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(fences(df, columns, factor, ws)))


def iqr_flags(
    df: DataFrame, columns: Sequence[str], factor: float = 1.5, ws: Workspace | None = None
) -> DataFrame:
    """Every column of ``df`` plus ``<c>_ok`` for each fenced column."""
    fenced = with_fences(df, columns, factor, ws)
    return fenced.select(*df.columns, *[inside(c).alias(f"{c}_ok") for c in columns])


def iqr_filter(
    df: DataFrame, columns: Sequence[str], factor: float = 1.5, ws: Workspace | None = None
) -> DataFrame:
    """The rows whose every fenced column is present and inside its fences."""
    fenced = with_fences(df, columns, factor, ws)
    keep = None
    for c in columns:
        keep = inside(c) if keep is None else keep & inside(c)
    return fenced.where(keep).select(*df.columns)
