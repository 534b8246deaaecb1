"""Profiling: first and last rows, column profiles, summaries, frequencies and orderings.

Everything returns a DataFrame and stays distributed: limits become top-k
operators (each task keeps k rows), summaries are single aggregations, and the
only driver-side knowledge used is the schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from immostar.functions.tokens import is_missing
from immostar.operators.ordering import dense_positions
from immostar.operators.outliers import exact_quantiles
from immostar.workspace import Workspace


def head_rows(df: DataFrame, n: int = 5, order: str = "_row_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order``."""
    return df.orderBy(F.col(order).asc()).limit(n)


def tail_rows(df: DataFrame, n: int = 5, order: str = "_row_id") -> DataFrame:
    """The ``n`` rows with the largest ``order``, returned in ascending order."""
    return df.orderBy(F.col(order).desc()).limit(n).orderBy(F.col(order).asc())


def column_profile(df: DataFrame, missing_tokens: bool = True) -> DataFrame:
    """``position``, ``column_name``, ``data_type``, ``non_null`` for every column, from one aggregation.

    With ``missing_tokens``, text equal to a missing token counts as missing.
    """
    fields = df.schema.fields
    counts = []
    for i, f in enumerate(fields):
        present = ~is_missing(F.col(f.name)) if missing_tokens and isinstance(f.dataType, StringType) else F.col(f.name).isNotNull()
        counts.append(F.count_if(present).alias(f"_n{i}"))
    agg = df.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").cast("long").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.inline(rows))


def table_shape(df: DataFrame) -> DataFrame:
    """``row_count`` and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str],
    ws: Workspace | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Quartiles are exact with a workspace to rank the values in, otherwise
    approximate with a bounded rank error.
    """
    aggs, probs = [], [0.25, 0.5, 0.75]
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"_c{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            *([] if ws else [F.percentile_approx(x, F.array(*map(F.lit, probs)), accuracy).alias(f"_q{i}")]),
            F.max(x).alias(f"_hi{i}"),
        ]
    agg = df.agg(*aggs)
    if ws:
        ranked = exact_quantiles(df, columns, probs, ws)
        agg = agg.crossJoin(ranked.select(*[F.col(c).alias(f"_q{i}") for i, c in enumerate(columns)]))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_c{i}").cast("long").alias("count"),
                F.col(f"_m{i}").cast("double").alias("mean"),
                F.col(f"_s{i}").cast("double").alias("std"),
                F.col(f"_lo{i}").cast("double").alias("min"),
                F.col(f"_q{i}")[0].cast("double").alias("q25"),
                F.col(f"_q{i}")[1].cast("double").alias("q50"),
                F.col(f"_q{i}")[2].cast("double").alias("q75"),
                F.col(f"_hi{i}").cast("double").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(F.inline(rows))


def distinct_values(df: DataFrame, column: str, order: str = "_row_id") -> DataFrame:
    """Each distinct value (null included) and ``first_row_id``, the smallest ``order`` holding it."""
    return df.groupBy(column).agg(F.min(order).alias("first_row_id"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value and ``row_count``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def top_frequent(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """``rank``, value, ``row_count`` of the ``k`` most frequent values; ties by value ascending."""
    order = [F.col("row_count").desc(), F.col(column).asc()]
    top = value_counts(df, column).orderBy(*order).limit(k)
    # At most k rows: numbering them in one task is bounded by k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "row_count")


def bottom_values(df: DataFrame, column: str, k: int = 30, order: str = "_row_id") -> DataFrame:
    """The last ``k`` rows of a sort on ``column`` descending with nulls last, ties by ``order`` ascending.

    Taken as the first ``k`` rows of the reversed order, so it is a top-k.
    """
    return df.orderBy(F.col(column).asc_nulls_first(), F.col(order).desc()).limit(k).select(order, column)


def sort_positions(
    df: DataFrame, column: Column, ws: Workspace, order: str = "_row_id", out_col: str = "position"
) -> DataFrame:
    """``order`` and ``out_col``: the 1-based position in ``column`` ascending, nulls last, ties by ``order``."""
    keyed = df.select(F.col(order), column.alias("_sort"))
    ranked = dense_positions(keyed, [F.col("_sort").asc_nulls_last(), F.col(order).asc()], ws, out_col)
    return ranked.select(order, out_col)
