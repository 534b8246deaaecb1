"""Missing-value tokens of delimited listing files.

Listing exports mark an absent value either with an empty field or with one of
the spellings below. They are turned into real nulls as soon as text enters the
engine, so every later step only has to reason about null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The standard missing-value spellings of CSV readers (empty field included), in
# natural order. Matching is exact: case and surrounding white space matter.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(c: Column) -> Column:
    """True when the text is null or exactly one of the missing tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def nullify_missing(c: Column) -> Column:
    """The text itself, or null when it is a missing token."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def nullify_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace missing tokens by null in the given (default: all) text columns.

    The column order and every non-text column are kept as they are.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    targets = text if columns is None else set(columns) & text
    return df.select(
        *[nullify_missing(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )
