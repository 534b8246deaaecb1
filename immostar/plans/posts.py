"""One record per listing from all its posts.

A listing is often posted again with other gaps than before. Keeping only the
first post throws the later values away, and cleaning then has to guess them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostar.functions.numeric import coerce_numeric
from immostar.functions.tokens import is_missing
from immostar.plans import rules as R

ATTRIBUTES: tuple[str, ...] = tuple(c for c in R.LISTING_COLUMNS if c != "annonce_id")


def is_known(name: str) -> Column:
    """Whether a feed column holds a value: no missing token and, in a numeric column, readable as a number."""
    return coerce_numeric(F.col(name)).isNotNull() if name in R.NUMERIC_COLUMNS else ~is_missing(F.col(name))


def consolidate_listings(feed: DataFrame) -> DataFrame:
    """One row per listing id, each attribute with the value of the latest post that knows it.

    Latest means the largest ``recu_le``, then the largest ``_row_id``. ``posts``
    counts rows delivered twice once, ``first_seen`` and ``last_seen`` bound the
    listing's time in the feed, and ``recovered`` is the number of attributes that
    its first row lacks. Posts without an id are left out.

    Equal rows are merged first, then each id is one aggregation with partial
    results in every task, so an id with very many posts stays cheap.
    """
    content = [c for c in feed.columns if c != "_row_id"]
    posts = feed.where(~is_missing(F.col("annonce_id"))).groupBy(*content).agg(
        F.min("_row_id").alias("_first"), F.max("_row_id").alias("_last")
    )
    known = sum((is_known(c).cast("int") for c in ATTRIBUTES), F.lit(0))
    latest = [F.max(F.when(is_known(c), F.struct("recu_le", "_last", F.col(c).alias("value")))).alias(c) for c in ATTRIBUTES]
    merged = posts.groupBy("annonce_id").agg(
        *latest,
        F.count(F.lit(1)).alias("posts"),
        F.min("recu_le").alias("first_seen"),
        F.max("recu_le").alias("last_seen"),
        F.min(F.struct(F.col("_first"), known.alias("known"))).alias("_head"),
    )
    filled = sum((F.col(c).isNotNull().cast("int") for c in ATTRIBUTES), F.lit(0))
    return merged.select(
        "annonce_id", *[F.col(c)["value"].alias(c) for c in ATTRIBUTES], "posts", "first_seen", "last_seen",
        (filled - F.col("_head.known")).cast("int").alias("recovered"),
    )
