"""Keep-first deduplication and duplicate flags, in an explicit row order.

``dropDuplicates`` keeps an arbitrary row, and a row_number window puts every
row of a key in one task. Taking the minimum of a struct that starts with the
order column is one aggregation with map-side partial aggregation: copies of a
hot key collapse inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, key: Column | str, order: str = "_row_id") -> DataFrame:
    """Keep, per value of ``key``, the whole row with the smallest ``order``; null keys form one group.

    ``order`` must be unique and non-null. Columns keep their stored values and order.
    A ``key`` that is given as a column's name is shuffled once, not again with the row.
    """
    name = key if isinstance(key, str) else None
    others = [c for c in df.columns if c not in (order, name)]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    firsts = df.groupBy((F.col(key) if name else key).alias("_key")).agg(first)
    return firsts.select(*[F.col("_key" if c == name else f"_first.{c}").alias(c) for c in df.columns])


def drop_exact_copies(df: DataFrame, order: str = "_row_id") -> DataFrame:
    """Drop every row that equals an earlier one in all columns but ``order`` (nulls equal nulls)."""
    content = [c for c in df.columns if c != order]
    return df.groupBy(*content).agg(F.min(order).alias(order)).select(*df.columns)


def first_row_ids(df: DataFrame, key: Column, order: str = "_row_id") -> DataFrame:
    """One row per key (null one key): the smallest ``order`` value, as ``_first_id``."""
    return df.groupBy(key.alias("_key")).agg(F.min(order).alias("_first_id")).select("_first_id")


def flag_duplicates(df: DataFrame, key: Column, order: str = "_row_id") -> DataFrame:
    """``order`` and ``is_duplicate``: true when an earlier row (smaller ``order``) has the same key.

    Joined back on the unique ``order`` column, so no key is ever shuffled as a
    whole into one task.
    """
    firsts = first_row_ids(df, key, order)
    rows = df.select(order)
    return rows.join(firsts, rows[order] == firsts["_first_id"], "left").select(
        rows[order], F.col("_first_id").isNull().alias("is_duplicate")
    )


def duplicate_kinds(df: DataFrame, key: Column, order: str = "_row_id") -> DataFrame:
    """``kind``, ``row_count``: rows after the first of their key, as exact copies or as changed re-posts.

    An exact copy equals the key's first row in every column but ``order``.
    Computed by grouping on (key, content) and then on the key, with partial
    aggregation at both levels: no row is joined back, and a hot key is
    combined map-side.
    """
    content = [c for c in df.columns if c != order]
    groups = df.groupBy(key.alias("_k"), *content).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first")
    )
    per_key = groups.groupBy("_k").agg(
        F.sum("_n").alias("_total"), F.min(F.struct(F.col("_first"), F.col("_n"))).alias("_head")
    )
    totals = per_key.agg(
        F.sum(F.col("_head._n") - 1).alias("exact_copy"), F.sum(F.col("_total") - F.col("_head._n")).alias("repost")
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("exact_copy").alias("kind"), F.coalesce(F.col("exact_copy"), F.lit(0)).cast("long").alias("row_count")),
                F.struct(F.lit("repost").alias("kind"), F.coalesce(F.col("repost"), F.lit(0)).cast("long").alias("row_count")),
            )
        )
    )
