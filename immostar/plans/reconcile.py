"""The stored warehouse against the feed: which facts are missing, surplus or out of date?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.plans import listings as L
from immostar.plans.warehouse import Warehouse, star_flat_view


def loaded_view(cleaned: DataFrame) -> DataFrame:
    """The flat view of the star that ``cleaned`` would give, without building the star.

    Each accepted listing gets back the very attributes that its dimension
    members were made of, so the dimensions can be left out.
    """
    accepted = L.accepted_rows(cleaned)
    return accepted.withColumns({"type_transaction": F.col("transaction"), "prix_m2": F.col("prix_par_m2")})


def reconcile(wh: Warehouse, cleaned: DataFrame) -> DataFrame:
    """One row per listing id of the warehouse or of the cleaned feed: ``annonce_id``, ``facts``, ``status``, ``differences``.

    ``status`` is ``missing`` (not stored), ``surplus`` (stored only), ``ambiguous``
    (several facts share the id), ``different`` or ``equal``. ``differences`` names
    the attributes whose stored value is not the feed's, nulls being equal. It is
    empty unless the status is ``different``.
    """
    view = star_flat_view(wh)
    columns = [c for c in view.columns if c != "annonce_id"]
    stored = view.groupBy("annonce_id").agg(F.count(F.lit(1)).alias("facts"), F.min(F.struct(*columns)).alias("_stored"))
    feed = loaded_view(cleaned).select("annonce_id", F.struct(*columns).alias("_feed"))
    both = stored.join(feed, "annonce_id", "full")

    named = F.array_compact(F.array(*[F.when(~F.col(f"_stored.{c}").eqNullSafe(F.col(f"_feed.{c}")), F.lit(c)) for c in columns]))
    comparable = F.col("_feed").isNotNull() & (F.col("facts") == 1)
    found = both.select(
        "annonce_id", F.coalesce("facts", F.lit(0)).cast("long").alias("facts"), F.col("_feed").isNotNull().alias("_in_feed"),
        F.when(comparable, named).otherwise(F.array().cast("array<string>")).alias("differences"),
    )
    status = (
        F.when(F.col("facts") == 0, "missing").when(~F.col("_in_feed"), "surplus").when(F.col("facts") > 1, "ambiguous")
        .when(F.size("differences") > 0, "different").otherwise("equal")
    )
    return found.select("annonce_id", status.alias("status"), "facts", "differences")
