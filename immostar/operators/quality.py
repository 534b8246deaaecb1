"""Data-quality checks and constraint enforcement for tables without constraints.

Parquet tables enforce no NOT NULL, primary or foreign key, so each constraint
is an operator that splits rows into accepted and refused ones, with reasons.
Counts are fused into one aggregation per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_reasons(columns: Sequence[str]) -> Column:
    """Array of the names of the null columns among ``columns``, in that order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``key_column``, ``null_count``: one row per column, from a single aggregation."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "key_column", "null_count").select(
        "key_column", F.col("null_count").cast("long")
    )


def count_invalid_measure(df: DataFrame, column: str) -> DataFrame:
    """``violations``: rows whose measure is null or negative; zero passes."""
    return df.agg(F.count_if(F.col(column).isNull() | (F.col(column) < 0)).cast("long").alias("violations"))


def count_surplus_keys(df: DataFrame, key: str) -> DataFrame:
    """``violations``: rows beyond one per distinct non-null key."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.col(key))).cast("long").alias("violations"))


def count_null_attribute(df: DataFrame, column: str) -> DataFrame:
    """``violations``: rows whose attribute is null (empty text is not null)."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias("violations"))


def report(checks: DataFrame) -> DataFrame:
    """``check_name``, ``violations``, ``passed`` (true exactly when there is no violation)."""
    return checks.select("check_name", F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """``table_name``, ``key_value`` (as text), ``row_count``: non-null keys held by two or more rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count"
    )


def orphan_flags(
    facts: DataFrame,
    references: Sequence[tuple[str, DataFrame, str]],
    reasons: str = "missing_keys",
) -> DataFrame:
    """``facts`` plus ``reasons``: the foreign-key columns whose non-null value has no dimension row.

    ``references`` lists (fact column, dimension, dimension key). Each dimension
    is reduced to its distinct keys, so a repeated key never multiplies facts.
    """
    out = facts
    flags = []
    for fk, dim, dim_key in references:
        keys = dim.select(F.col(dim_key).alias(f"_ref_{fk}")).where(F.col(f"_ref_{fk}").isNotNull()).distinct()
        hits = keys.withColumn(f"_hit_{fk}", F.lit(True))
        out = out.join(hits, F.col(fk) == F.col(f"_ref_{fk}"), "left")
        out = out.drop(f"_ref_{fk}")
        flags.append(F.when(F.col(fk).isNotNull() & F.col(f"_hit_{fk}").isNull(), F.lit(fk)))
    return out.select(*facts.columns, F.array_compact(F.array(*flags)).alias(reasons))


def keys_held_once(df: DataFrame, key: str) -> DataFrame:
    """``df`` plus ``_key_rows``: the number of rows holding the row's key (null keys: their count)."""
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_key_rows"))
    joined = df.join(counts, F.col(key).eqNullSafe(F.col("_k")), "left")
    return joined.drop("_k")
