"""Relational databases over JDBC: replace a table, and read it back in parallel key ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace ``table`` with the rows of ``df``."""
    df.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of the integer ``column``.

    Spark's range split covers every value: the first range is open below and
    the last open above, so no row is missed at a boundary or read twice.
    When ``bounds`` is not given, the database computes min and max itself.
    """
    props = dict(properties or {})
    if bounds is None:
        q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, q, properties=props).select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
        bounds = (row[0] or 0, row[1] or 0)
    lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
