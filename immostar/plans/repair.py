"""Repair of a star that was loaded without constraints.

Members that a dimension holds twice are merged, facts follow the surviving
ids, and facts that cannot be saved are set aside with their reasons. The
repaired tables satisfy the schema's constraints, so a second repair changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.functions.tokens import nullify_missing
from immostar.operators.dimensions import lookup_key
from immostar.operators.quality import keys_held_once, null_reasons
from immostar.plans import listings as L
from immostar.plans import rules as R
from immostar.plans.warehouse import FACT_REQUIRED, Warehouse, earliest_dates
from immostar.workspace import Workspace


def merge_members(dim: DataFrame, id_col: str, attrs: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(one row per distinct ``attrs`` under its smallest id, old id -> surviving id as ``_old`` and ``_new``)."""
    renamed = dim.select(F.col(id_col).alias("_old"), *attrs)
    merged = dim.groupBy(*attrs).agg(F.min(id_col).alias(id_col)).select(id_col, *attrs)
    ids = lookup_key(renamed, merged, [(a, a) for a in attrs], id_col, unique=True)
    return merged, ids.select("_old", F.col(id_col).alias("_new"))


def sound_members(wh: Warehouse) -> dict[str, tuple[DataFrame, str, Sequence[str]]]:
    """The usable members of each dimension with its id column and the attributes that tell members apart.

    A date id used for several dates keeps the earliest. City names are
    standardised; a location without a city and a property without a type are
    dropped.
    """
    city = nullify_missing(L.standardize_city(nullify_missing(F.col("ville"))))
    return {
        "dim_date": (earliest_dates(wh.dim_date), "date_id", ("date_publication",)),
        "dim_localisation": (wh.dim_localisation.withColumn("ville", city).where("ville IS NOT NULL"), "localisation_id", R.LOCATION_ATTRS),
        "dim_bien": (wh.dim_bien.where("type_bien IS NOT NULL"), "bien_id", R.PROPERTY_ATTRS),
        "dim_transaction": (wh.dim_transaction, "transaction_id", ("type_transaction",)),
        "dim_prix": (wh.dim_prix, "prix_id", ("categorie_prix",)),
    }


def repair(wh: Warehouse, ws: Workspace) -> tuple[dict[str, DataFrame], DataFrame]:
    """(the five merged dimensions and ``fait_annonce``, the refused facts with ``reasons``).

    A fact is refused for a null required value, for a key whose member is gone
    (``orphan:<key>``) and for a negative price. Of the others, exact copies
    count once, and a listing id that still has several facts loses them all,
    since nothing tells which is right.
    """
    tables, facts, orphans = {}, wh.fact, []
    for name, (members, id_col, attrs) in sound_members(wh).items():
        merged, ids = merge_members(members, id_col, attrs)
        if name == "dim_date":
            merged = merged.join(members.drop("date_publication"), "date_id").select("date_id", *R.DATE_ATTRS)
        tables[name] = ws.materialize(merged, name)
        new = f"_new_{id_col}"
        facts = facts.join(ids.select(F.col("_old").alias(id_col), F.col("_new").alias(new)), id_col, "left")
        orphans.append(F.when(F.col(id_col).isNotNull() & F.col(new).isNull(), F.lit(f"orphan:{id_col}")))
    reasons = F.concat(
        null_reasons(FACT_REQUIRED),
        F.array_compact(F.array(*orphans, F.when(F.col("prix") < 0, F.lit("negative:prix")))),
    )
    # A refused fact keeps the key that could not be moved.
    moved = {k: F.coalesce(F.col(f"_new_{k}"), F.col(k)).alias(k) for k in R.FACT_KEYS}
    tagged = ws.materialize(facts.select(*[moved.get(c, F.col(c)) for c in wh.fact.columns], reasons.alias("reasons")), "repair_tagged")
    counted = ws.materialize(keys_held_once(tagged.where(F.size("reasons") == 0).drop("reasons").distinct(), "annonce_id"), "repair_counted")
    tables["fait_annonce"] = counted.where("_key_rows = 1").drop("_key_rows")
    repeated = counted.where("_key_rows > 1").drop("_key_rows").withColumn("reasons", F.array(F.lit("duplicate:annonce_id")))
    return tables, tagged.where(F.size("reasons") > 0).unionByName(repeated)
