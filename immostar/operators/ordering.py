"""Global order without a single-partition window.

A window with an ORDER BY and no PARTITION BY sends every row to one task.
Instead, rows are range-partitioned on the sort key, sorted inside each range,
and numbered locally; a tiny table of per-range counts then gives each range
its offset. Range bounds come from sampling, so the locally numbered rows are
written once before the counts are taken: both then see the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostar.workspace import Workspace


def _range_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_positions(
    df: DataFrame,
    order: Sequence[Column],
    ws: Workspace,
    out_col: str = "position",
) -> DataFrame:
    """Add ``out_col``: 1..n without gaps in ``order``, which must be a total order (unique key)."""
    pid = F.spark_partition_id()
    local = (
        df.repartitionByRange(_range_partitions(df), *order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            pid.alias("_pid"),
            (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_local"),
        )
    )
    stored = ws.materialize(local, "ranked")
    # One row per range partition: bounded by the partition count, so broadcast is safe.
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return stored.join(F.broadcast(offsets), "_pid").select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_local") + 1).cast("long").alias(out_col),
    )


def ordered_fill(
    df: DataFrame,
    key: str,
    value: str,
    ws: Workspace,
    direction: str = "forward",
) -> DataFrame:
    """Replace a null ``value`` by the nearest non-null one before (forward) or after (backward) in ``key`` order.

    Each range partition fills inside itself with a running window, then takes
    the carry-in from the last (or first) non-null value of the ranges before
    (or after) it, from a table with one row per range.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    pid = F.spark_partition_id()
    stored = ws.materialize(
        df.select(key, value).repartitionByRange(_range_partitions(df), F.col(key)).select(
            key, value, pid.alias("_pid")
        ),
        f"{direction}_fill_ranges",
    )
    if direction == "forward":
        inner = Window.partitionBy("_pid").orderBy(F.col(key).asc()).rowsBetween(Window.unboundedPreceding, 0)
        edge = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(key)))
        carry_frame = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        carry = F.last("_edge", ignorenulls=True).over(carry_frame)
    else:
        inner = Window.partitionBy("_pid").orderBy(F.col(key).desc()).rowsBetween(Window.unboundedPreceding, 0)
        edge = F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(key)))
        carry_frame = Window.orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
        carry = F.last("_edge", ignorenulls=True).over(carry_frame)
    # One row per range partition: bounded by the partition count, so broadcast is safe.
    edges = stored.groupBy("_pid").agg(edge.alias("_edge")).select("_pid", carry.alias("_carry"))
    filled = stored.withColumn("_inside", F.last(F.col(value), ignorenulls=True).over(inner))
    return filled.join(F.broadcast(edges), "_pid").select(
        key, F.coalesce(F.col(value), F.col("_inside"), F.col("_carry")).alias(value)
    )
