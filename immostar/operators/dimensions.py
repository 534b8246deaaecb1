"""Dimension building (distinct members with dense surrogate ids) and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.operators.ordering import dense_positions
from immostar.workspace import Workspace


def member_order(attrs: Sequence[str]):
    """Ascending on every attribute in turn, nulls last: reproducible ids."""
    return [F.col(a).asc_nulls_last() for a in attrs]


def build_dimension(
    rows: DataFrame, attrs: Sequence[str], id_col: str, ws: Workspace, name: str
) -> DataFrame:
    """Distinct ``attrs`` combinations of ``rows`` (nulls equal nulls), numbered 1..n in ``attrs`` order.
    """
    members = ws.materialize(rows.select(*attrs).distinct(), f"{name}_members")
    return dense_positions(members, member_order(attrs), ws, out_col=id_col).select(id_col, *attrs)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    id_col: str,
    null_safe: bool = True,
    how: str = "left",
    unique: bool = False,
) -> DataFrame:
    """Add ``id_col`` from ``dim`` where every (row column, dimension column) pair matches.

    Nulls match nulls when ``null_safe``. When the pairs do not cover a unique
    key of the dimension, it is first reduced to the smallest id per key, so
    the lookup never multiplies rows; ``unique`` says the pairs already are a
    unique key. Spark broadcasts a dimension whose size is under its limit.
    """
    dim_cols = [b for _, b in pairs]
    reduced = dim if unique else dim.groupBy(*dim_cols).agg(F.min(id_col).alias(id_col))
    right = reduced.select(*[F.col(b).alias(f"_d_{b}") for b in dim_cols], F.col(id_col).alias(f"_d_{id_col}"))
    cond = None
    for a, b in pairs:
        c = df[a].eqNullSafe(right[f"_d_{b}"]) if null_safe else (df[a] == right[f"_d_{b}"])
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, how)
    return joined.select(*[df[c] for c in df.columns], F.col(f"_d_{id_col}").alias(id_col))
