"""Versions of a value over time: runs of equal neighbours per key, each with its period of validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostar.workspace import Workspace


def value_versions(df: DataFrame, key: str, order: Sequence[str], value: str, ws: Workspace) -> DataFrame:
    """One row per run of equal neighbouring values of a key, in ``order``.

    Columns: ``key``, ``version`` (1, 2, ... within the key), ``value``,
    ``previous`` (the value before, null for the first version),
    ``valid_from`` (first ``order`` column of the run's first row) and
    ``valid_to`` (the next version's ``valid_from``, null for the last). A
    return to an earlier value is a new version. ``key`` and the ``order``
    columns must not be null and together identify a row.

    Rows are dealt out by range of (key, order), so that the history of one key
    may span many tasks. What a range must know of its neighbours comes from
    tables with one row per range.
    """
    place = [key, *order]
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Range bounds come from sampling: the ranges are written once, so that every read sees the same ones.
    rows = ws.materialize(
        df.select(*place, value).repartitionByRange(parts, *place).select("*", F.spark_partition_id().alias("_pid")), "history_ranges"
    )
    inside, ranges = Window.partitionBy("_pid").orderBy(*place), Window.orderBy("_pid")

    last = rows.groupBy("_pid").agg(F.max(F.struct(*place, value)).alias("_last"))
    carried = last.select("_pid", F.lag("_last").over(ranges).alias("_carried"))
    before = F.coalesce(F.lag(F.struct(*place, value)).over(inside), F.col("_carried"))
    seen = rows.join(F.broadcast(carried), "_pid").withColumn("_before", before)
    same_key = F.coalesce(F.col(f"_before.{key}") == F.col(key), F.lit(False))
    starts = ws.materialize(
        seen.where(~same_key | ~F.col(f"_before.{value}").eqNullSafe(F.col(value))).select(
            *place, value, "_pid", F.when(same_key, F.col(f"_before.{value}")).alias("previous")
        ),
        "history_starts",
    )

    since = order[0]
    per_key = starts.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*place)).alias("_first"))
    edges = per_key.groupBy("_pid").agg(F.max(F.struct(F.col(key), F.col("_n"))).alias("_end"), F.min("_first").alias("_first"))
    so_far = F.sum("_end._n").over(Window.partitionBy(f"_end.{key}").orderBy("_pid"))
    edges = edges.withColumn("_open", F.struct(F.col(f"_end.{key}").alias("key"), so_far.alias("n")))
    edges = edges.select("_pid", F.lag("_open").over(ranges).alias("_open"), F.lead("_first").over(ranges).alias("_next_range"))

    following = F.coalesce(F.lead(F.struct(*place)).over(inside), F.col("_next_range"))
    rank = F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order))
    numbered = starts.join(F.broadcast(edges), "_pid").select("*", following.alias("_following"), rank.alias("_rank"))
    earlier = F.when(F.col("_open.key") == F.col(key), F.col("_open.n")).otherwise(F.lit(0))
    return numbered.select(
        key,
        (F.col("_rank") + earlier).cast("int").alias("version"),
        value,
        "previous",
        F.col(since).alias("valid_from"),
        F.when(F.col(f"_following.{key}") == F.col(key), F.col(f"_following.{since}")).alias("valid_to"),
    )
