"""Row-level fill and feature expressions, parameterised by column names and thresholds.

Every function returns a Column, so callers compose them into one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from immostar.functions.numeric import round_half_even
from immostar.functions.text import SPACE_RUN, strip_unicode


def leading_words(c: Column, n: int) -> Column:
    """Strip, lower-case, split on white-space runs and join the first ``n`` words with single spaces."""
    words = F.split(F.lower(strip_unicode(c)), SPACE_RUN)
    return F.array_join(F.slice(words, 1, n), " ")


def fill_from_keywords(
    value: Column, text: Column, keywords: Sequence[tuple[str, str]], words: int = 3
) -> Column:
    """Keep ``value``; if null, the label of the first keyword (in list order) found in the leading words.

    Keywords match as substrings, so list priority beats position in the text.
    No match, or null text, leaves null.
    """
    head = leading_words(text, words)
    guess = None
    for keyword, label in keywords:
        cond = head.contains(keyword)
        guess = F.when(cond, F.lit(label)) if guess is None else guess.when(cond, F.lit(label))
    return F.coalesce(value, guess)


def fill_by_threshold(value: Column, measure: Column, threshold: float, at_or_above: str, below: str) -> Column:
    """Keep ``value``; if null, ``at_or_above`` when measure >= threshold, else ``below`` (null measure included)."""
    return F.coalesce(value, F.when(measure >= F.lit(threshold), F.lit(at_or_above)).otherwise(F.lit(below)))


def ratio_rounded(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """numerator / denominator rounded half-to-even on the scaled double; null for a zero or null divisor."""
    q = F.try_divide(numerator, F.when(denominator != 0, denominator))
    return round_half_even(q, digits)


def age_from_year(year: Column, reference_year: int) -> Column:
    """reference_year - year, as int; a fixed parameter, never the clock."""
    return (F.lit(reference_year) - year).cast("int")


def tier(value: Column, bounds: Sequence[tuple[float, str]], top: str) -> Column:
    """Left-closed tiers: the label of the first bound the value is below, else ``top``; null gives null."""
    expr = None
    for bound, label in bounds:
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(top)))


def price_tier(
    price: Column,
    transaction: Column,
    sale_label: str,
    sale_bounds: Sequence[tuple[float, str]],
    other_bounds: Sequence[tuple[float, str]],
    top: str,
) -> Column:
    """Sale scale when the transaction equals ``sale_label`` exactly; the other scale otherwise (null included)."""
    return F.when(transaction == F.lit(sale_label), tier(price, sale_bounds, top)).otherwise(
        tier(price, other_bounds, top)
    )


def right_closed_band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Band i covers (edges[i], edges[i+1]]; values outside every band, and null, give null."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (value > F.lit(lo)) & (value <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
