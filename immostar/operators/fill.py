"""Imputation by group statistics: mode, median, and a median cascade.

Statistics are small aggregates (one row per group) joined back to the rows;
they are computed with partial aggregation, so a group holding a third of all
rows is combined map-side first. Medians rank the distinct values of a group
across range partitions, so no task ever holds a whole group. Rows whose group
key is null get no statistic: the join is a plain equality, and nulls never
match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostar.operators.outliers import exact_quantiles
from immostar.workspace import Workspace


def group_mode(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per non-null key: the most frequent non-null value, ties to the smallest (code point).

    Counted per (key, value) first, so no group's values are ever held in one
    buffer; the winner per key is the minimum of (-count, value).
    """
    counts = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))
    return counts.groupBy(key).agg(best.alias("_best")).select(key, F.col("_best._v").alias(f"_mode_{value}"))


def fill_group_mode(df: DataFrame, key: str, value: str, ws: Workspace | None = None) -> DataFrame:
    """Fill a null ``value`` with the mode of its ``key`` group; null keys and empty groups stay null.

    With ``ws`` the modes are written first. Spark then knows how few they are and
    broadcasts them instead of shuffling all rows.
    """
    modes = group_mode(df, key, value)
    if ws is not None:
        modes = ws.materialize(modes, f"{value}_modes")
    joined = df.join(modes, key, "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_mode_{value}")).alias(c) if c == value else F.col(c) for c in df.columns]
    )


def group_medians(df: DataFrame, key: str, values: Sequence[str], ws: Workspace) -> DataFrame:
    """One row per non-null key with a present value: the exact median of each column, as ``_median_<column>``.

    The median is the mean of the two middle values. The distinct values of
    each (column, key) are counted, dealt out by range and ranked: a running
    count inside the range plus the counts of the same key in earlier ranges.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("_c"), F.col(v).cast("double").alias("_v")) for i, v in enumerate(values)])
    present = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"), F.inline(cells)).where("_v IS NOT NULL")
    counts = present.groupBy("_c", "_k", "_v").agg(F.count(F.lit(1)).alias("_n"))
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Range bounds come from sampling: the ranges are written once, so that both reads see the same ones.
    ranged = ws.materialize(
        counts.repartitionByRange(parts, "_c", "_k", "_v").select("*", F.spark_partition_id().alias("_pid")), "group_values"
    )
    group = Window.partitionBy("_c", "_k")
    before = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy("_c", "_k", "_pid").agg(F.sum("_n").alias("_piece")).select(
        "_c", "_k", "_pid", F.coalesce(F.sum("_piece").over(before), F.lit(0)).alias("_off"), F.sum("_piece").over(group).alias("_count")
    )
    inside = Window.partitionBy("_c", "_k", "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(pieces, ["_c", "_k", "_pid"]).withColumn("_end", F.col("_off") + F.sum("_n").over(inside))

    def at(i: int, rank) -> Column:
        """The value of column ``i`` whose copies cover the position ``rank``, from 0."""
        covers = (F.col("_c") == i) & (rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n"))
        return F.max(F.when(covers, F.col("_v")))

    lower, upper = F.floor((F.col("_count") - 1) / 2), F.floor(F.col("_count") / 2)
    return ranked.groupBy(F.col("_k").alias(key)).agg(
        *[((at(i, lower) + at(i, upper)) / 2).alias(f"_median_{v}") for i, v in enumerate(values)]
    )


def fill_group_median(df: DataFrame, key: str, values: Sequence[str], ws: Workspace) -> DataFrame:
    """Fill nulls of each column with the median of its ``key`` group; no fallback.

    The medians are written first, so later steps do not compute them again.
    """
    medians = ws.materialize(group_medians(df, key, values, ws), f"{key}_medians")
    joined = df.join(medians, key, "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_median_{c}")).alias(c) if c in values else F.col(c) for c in df.columns]
    )


def fill_median_cascade(df: DataFrame, key: str, value: str, ws: Workspace) -> DataFrame:
    """Fill with the ``key`` group median, then the remaining nulls with the overall median of the filled column.

    A present value never changes, whether or not its row has a key.
    """
    first = fill_group_median(df, key, [value], ws)
    # One row: a global aggregate, safe to broadcast.
    overall = exact_quantiles(first, [value], [0.5], ws).select(F.col(value)[0].alias("_overall"))
    return first.crossJoin(F.broadcast(overall)).select(
        *[F.coalesce(F.col(c), F.col("_overall")).alias(c) if c == value else F.col(c) for c in df.columns]
    )


def fill_with_latest(df: DataFrame, value: str) -> DataFrame:
    """Fill a null ``value`` with the largest value of the column (all null: stays null).

    Same result as sorting on the column with nulls last and filling forward
    then backward, without the sort.
    """
    # One row: a global aggregate, safe to broadcast.
    latest = df.agg(F.max(value).alias("_latest"))
    return df.crossJoin(F.broadcast(latest)).select(
        *[F.coalesce(F.col(c), F.col("_latest")).alias(c) if c == value else F.col(c) for c in df.columns]
    )
