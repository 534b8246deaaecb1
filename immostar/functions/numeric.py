"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immostar.functions.text import strip_unicode
from immostar.functions.tokens import nullify_missing

# A decimal number: optional sign, digits with an optional fraction or a fraction
# alone, then an optional exponent. Anything else ('12d', '1 200 000', '850,000',
# '-') is unreadable. A plain cast would accept some of those, hence the guard.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What most numbers look like. Such text is always finite and needs no stripping.
PLAIN_NUMBER_PATTERN = r"^[0-9]{1,15}(\.[0-9]{1,15})?\z"


def coerce_numeric(c: Column) -> Column:
    """Text to double; missing tokens and unreadable text give null, never NaN or infinity."""
    text = strip_unicode(nullify_missing(c))
    value = text.try_cast("double")
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double")).when(
        text.rlike(NUMBER_PATTERN) & (F.abs(value) != F.lit(float("inf"))), value
    ).otherwise(F.lit(None).cast("double"))


def round_half_even_int(c: Column) -> Column:
    """Round to the nearest integer, exact halves to the even neighbour; null stays null."""
    return F.rint(c).try_cast("int")


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double on its scaled binary value, halves to even: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
