"""Prices over time: history of a listing's price, and current prices carried into the warehouse.

Deduplication keeps the first post of a listing and throws its later prices
away. These jobs read them from the re-posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.functions.numeric import coerce_numeric
from immostar.functions.tokens import is_missing
from immostar.operators.dedup import drop_exact_copies
from immostar.operators.history import value_versions
from immostar.operators.outliers import fences, inside
from immostar.plans import listings as L
from immostar.plans import rules as R
from immostar.plans.warehouse import Warehouse
from immostar.workspace import Workspace


def priced_posts(feed: DataFrame) -> DataFrame:
    """``annonce_id``, ``recu_le``, ``_row_id`` and numeric ``prix`` of the posts that state a price of 0 or more.

    Rows delivered twice count once; posts without a listing id are left out.
    """
    price = coerce_numeric(F.col("prix"))
    posts = drop_exact_copies(feed.where(~is_missing(F.col("annonce_id")) & (price >= 0)))
    return posts.select("annonce_id", "recu_le", "_row_id", price.alias("prix"))


def listing_price_history(feed: DataFrame, ws: Workspace) -> DataFrame:
    """One row per price that a listing has had, with its period of validity and its change from the price before."""
    versions = value_versions(priced_posts(feed), "annonce_id", ["recu_le", "_row_id"], "prix", ws)
    return versions.select(
        "annonce_id", "version", "prix", (F.col("prix") - F.col("previous")).alias("change"), "valid_from", "valid_to"
    )


def current_prices(feed: DataFrame, ws: Workspace) -> DataFrame:
    """``annonce_id`` and ``current``: the price of each listing's latest post inside the price fences of the whole feed."""
    # One row: the fences are a global aggregate, safe to broadcast.
    limits = fences(feed.select(coerce_numeric(F.col("prix")).alias("prix")), ["prix"], R.IQR_FACTOR, ws)
    posts = priced_posts(feed).crossJoin(F.broadcast(limits)).where(inside("prix"))
    latest = F.max(F.struct("recu_le", "_row_id", "prix")).alias("_latest")
    return posts.groupBy("annonce_id").agg(latest).select("annonce_id", F.col("_latest.prix").alias("current"))


def update_prices(wh: Warehouse, current: DataFrame) -> DataFrame:
    """The fact table with the ``current`` price of every listing that has one; all other facts stay as stored.

    Price per m² follows from the stored area and the price tier from the stored
    transaction type. A key without a dimension row counts as unknown area or
    type. Facts that share a listing id all take its price, and updating twice
    gives the same table as updating once.
    """
    tiers = wh.dim_prix.groupBy("categorie_prix").agg(F.min("prix_id").alias("_tier_id"))
    types = wh.dim_transaction.select("transaction_id", "type_transaction")
    df = wh.fact.join(current, "annonce_id", "left")
    df = df.join(wh.dim_bien.select("bien_id", "surface"), "bien_id", "left").join(types, "transaction_id", "left")
    tier = L.listing_price_tier(F.col("current"), F.col("type_transaction"))
    df = df.withColumn("_tier", tier).join(tiers, F.col("_tier") == F.col("categorie_prix"), "left")
    changed = F.col("current").isNotNull()
    new = {
        "prix": F.col("current"),
        "prix_m2": L.price_per_m2(F.col("current"), F.col("surface")),
        "prix_id": F.col("_tier_id"),
    }
    return df.select(*[F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in wh.fact.columns])
