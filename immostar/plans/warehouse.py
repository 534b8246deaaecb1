"""Checks, constraint enforcement and dashboard reports over an existing star schema.

The star is given as DataFrames named like the loaded tables (fact and five
dimensions). Reports join the fact with its dimensions in one plan and write
nothing. Spark broadcasts the dimensions whose size is under its limit and
shuffles the property dimension, which can be as large as the fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostar.operators.quality import (
    count_invalid_measure,
    count_null_attribute,
    count_nulls,
    count_surplus_keys,
    duplicate_keys,
    keys_held_once,
    null_reasons,
    orphan_flags,
)
from immostar.plans import rules as R
from immostar.plans.listings import quality_checks
from immostar.workspace import Workspace

FACT_REQUIRED: tuple[str, ...] = ("annonce_id", *R.FACT_KEYS, "prix")


@dataclass
class Warehouse:
    """An existing star: the fact table and its five dimensions."""

    fact: DataFrame
    dim_date: DataFrame
    dim_localisation: DataFrame
    dim_bien: DataFrame
    dim_transaction: DataFrame
    dim_prix: DataFrame

    @classmethod
    def read(cls, spark, paths: dict[str, str]) -> Warehouse:
        """Read the six tables from ``paths`` (keys: fact, dim_date, dim_localisation, dim_bien, dim_transaction, dim_prix)."""
        return cls(**{k: spark.read.parquet(v) for k, v in paths.items()})

    def references(self):
        """(fact key, dimension, dimension key) for the five foreign keys, in fact-column order."""
        return [
            ("date_id", self.dim_date, "date_id"),
            ("localisation_id", self.dim_localisation, "localisation_id"),
            ("bien_id", self.dim_bien, "bien_id"),
            ("transaction_id", self.dim_transaction, "transaction_id"),
            ("prix_id", self.dim_prix, "prix_id"),
        ]

    def primary_keys(self):
        return [
            ("dw_annonce", self.fact, "annonce_id"),
            ("dw_date", self.dim_date, "date_id"),
            ("dw_localisation", self.dim_localisation, "localisation_id"),
            ("dw_bien", self.dim_bien, "bien_id"),
            ("dw_transaction", self.dim_transaction, "transaction_id"),
            ("dw_prix", self.dim_prix, "prix_id"),
        ]


# --- checks and constraints ---------------------------------------------------------------


def check_null_foreign_keys(wh: Warehouse) -> DataFrame:
    return count_nulls(wh.fact, list(R.FACT_KEYS))


def check_invalid_measure(wh: Warehouse) -> DataFrame:
    return count_invalid_measure(wh.fact, "prix")


def check_duplicate_keys(wh: Warehouse) -> DataFrame:
    return count_surplus_keys(wh.dim_date, "date_id")


def check_null_attribute(wh: Warehouse) -> DataFrame:
    return count_null_attribute(wh.dim_localisation, "ville")


def warehouse_quality_report(wh: Warehouse) -> DataFrame:
    return quality_checks(wh.fact, wh.dim_date, wh.dim_localisation)


def enforce_not_null(wh: Warehouse) -> DataFrame:
    """Facts lacking a required value, with ``reasons``."""
    tagged = wh.fact.withColumn("reasons", null_reasons(FACT_REQUIRED))
    return tagged.where(F.size("reasons") > 0)


def enforce_primary_key(wh: Warehouse) -> DataFrame:
    """Non-null primary-key values held by two or more rows, in any of the six tables."""
    out = None
    for table, df, key in wh.primary_keys():
        d = duplicate_keys(df, key, table)
        out = d if out is None else out.unionByName(d)
    return out


def enforce_foreign_keys(wh: Warehouse) -> DataFrame:
    """Facts with at least one non-null key that matches no dimension row, with ``missing_keys``."""
    flagged = orphan_flags(wh.fact, wh.references(), "missing_keys")
    return flagged.where(F.size("missing_keys") > 0)


def validate_facts(wh: Warehouse, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """(accepted facts, refused facts with ``reasons``) under all constraints of the fact table.

    Refused: a null required value, an orphaned key, or an id held by more than
    one row (every row of such an id is refused).
    """
    flagged = orphan_flags(wh.fact, wh.references(), "_orphans")
    counted = keys_held_once(flagged, "annonce_id")
    reasons = F.concat(
        null_reasons(FACT_REQUIRED),
        F.transform(F.col("_orphans"), lambda k: F.concat(F.lit("orphan:"), k)),
        F.when(F.col("_key_rows") > 1, F.array(F.lit("duplicate:annonce_id"))).otherwise(F.array().cast("array<string>")),
    )
    # Written once: both halves would otherwise run all the joins.
    tagged = ws.materialize(counted.select(*wh.fact.columns, reasons.alias("reasons")), "tagged")
    return tagged.where(F.size("reasons") == 0).drop("reasons"), tagged.where(F.size("reasons") > 0)


# --- reports ------------------------------------------------------------------------------


def earliest_dates(dim_date: DataFrame) -> DataFrame:
    """One row per date_id: its earliest date and that date's parts."""
    first = F.min(F.struct("date_publication", "annee", "mois", "trimestre")).alias("_d")
    return dim_date.groupBy("date_id").agg(first).select("date_id", "_d.*")


def kpi_overview(wh: Warehouse) -> DataFrame:
    """Listing count, mean price and mean area per transaction type, plus a total over all facts."""
    df = wh.fact.join(wh.dim_transaction.select("transaction_id", "type_transaction"), "transaction_id", "left")
    df = df.join(wh.dim_bien.select("bien_id", "surface"), "bien_id", "left")
    agg = df.rollup("type_transaction").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("prix").alias("mean_price"),
        F.avg("surface").alias("mean_area"),
        F.grouping_id().alias("_g"),
    )
    return agg.where((F.col("_g") == 1) | F.col("type_transaction").isNotNull()).select(
        F.when(F.col("_g") == 0, F.col("type_transaction")).alias("type_transaction"),
        (F.col("_g") == 1).alias("is_total"),
        "listings",
        F.col("mean_price").cast("double"),
        F.col("mean_area").cast("double"),
    )


def located_facts(wh: Warehouse) -> DataFrame:
    return wh.fact.join(wh.dim_localisation.select("localisation_id", "ville", "quartier"), "localisation_id", "inner")


def listings_by_city(wh: Warehouse) -> DataFrame:
    """Count and share per city and per (city, district) over located facts."""
    agg = located_facts(wh).rollup("ville", "quartier").agg(F.count(F.lit(1)).alias("listings"), F.grouping_id().alias("_g"))
    total = F.sum(F.when(F.col("_g") == 3, F.col("listings"))).over(Window.partitionBy())
    # The rolled-up table has one row per location plus one per city: small, so one window is fine.
    out = agg.select("*", total.alias("_total")).where(F.col("_g") != 3)
    return out.select(
        F.when(F.col("_g") == 1, F.lit("city")).otherwise(F.lit("district")).alias("level"),
        "ville",
        F.when(F.col("_g") == 0, F.col("quartier")).alias("quartier"),
        "listings",
        (F.col("listings") / F.col("_total")).alias("share"),
    )


def listings_by_region(wh: Warehouse, regions: DataFrame) -> DataFrame:
    """Count and share per region; cities missing from ``regions`` (or null) form the null region."""
    located = located_facts(wh)
    df = located.join(regions.select("ville", "region"), "ville", "left")
    counts = df.groupBy("region").agg(F.count(F.lit(1)).alias("listings"))
    # One row per region: small enough for a single-task total.
    return counts.select("region", "listings", (F.col("listings") / F.sum("listings").over(Window.partitionBy())).alias("share"))


def price_distribution(wh: Warehouse, sale_width: float = 100_000, other_width: float = 1_000) -> DataFrame:
    """Counts per transaction type, price tier and equal-width price bucket."""
    df = wh.fact.where(F.col("prix").isNotNull())
    df = df.join(wh.dim_transaction.select("transaction_id", "type_transaction"), "transaction_id", "inner")
    df = df.join(wh.dim_prix.select("prix_id", "categorie_prix"), "prix_id", "inner")
    width = F.when(F.col("type_transaction") == R.SALE, F.lit(float(sale_width))).otherwise(F.lit(float(other_width)))
    bucket = (F.floor(F.col("prix") / width) * width).cast("double")
    return df.groupBy("type_transaction", "categorie_prix", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("listings"))


def dated_facts(wh: Warehouse) -> DataFrame:
    return wh.fact.join(earliest_dates(wh.dim_date), "date_id", "inner")


def price_trend(wh: Warehouse) -> DataFrame:
    """Monthly mean price per transaction type and its change from the previous observed month."""
    df = dated_facts(wh).join(wh.dim_transaction.select("transaction_id", "type_transaction"), "transaction_id", "inner")
    monthly = df.groupBy("type_transaction", "annee", "mois").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("prix").alias("mean_price")
    )
    prev = F.lag("mean_price").over(Window.partitionBy("type_transaction").orderBy("annee", "mois"))
    return monthly.select("type_transaction", "annee", "mois", "listings", "mean_price", (F.col("mean_price") - prev).alias("change"))


def price_per_m2_by_city(wh: Warehouse) -> DataFrame:
    """Count, priced count and mean price per m² per (city, transaction type)."""
    df = located_facts(wh)
    df = df.join(wh.dim_transaction.select("transaction_id", "type_transaction"), "transaction_id", "inner")
    return df.groupBy("ville", "type_transaction").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("prix_m2").alias("priced"),
        F.avg("prix_m2").alias("mean_price_m2"),
    )


def price_per_m2_by_region(wh: Warehouse, regions: DataFrame) -> DataFrame:
    """Count, priced count and mean price per m² per (region, transaction type); unknown cities form the null region."""
    df = located_facts(wh).join(regions.select("ville", "region"), "ville", "left")
    df = df.join(wh.dim_transaction.select("transaction_id", "type_transaction"), "transaction_id", "inner")
    return df.groupBy("region", "type_transaction").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("prix_m2").alias("priced"),
        F.avg("prix_m2").alias("mean_price_m2"),
    )


def property_type_mix(wh: Warehouse) -> DataFrame:
    """Count and share per property type over facts with a property row."""
    df = wh.fact.join(wh.dim_bien.select("bien_id", "type_bien"), "bien_id", "inner")
    counts = df.groupBy("type_bien").agg(F.count(F.lit(1)).alias("listings"))
    # One row per property type: small enough for a single-task total.
    return counts.select("type_bien", "listings", (F.col("listings") / F.sum("listings").over(Window.partitionBy())).alias("share"))


def listing_trend(wh: Warehouse) -> DataFrame:
    """Listing counts per year, per quarter and per month."""
    agg = dated_facts(wh).rollup("annee", "trimestre", "mois").agg(
        F.count(F.lit(1)).alias("listings"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 3, "year").when(F.col("_g") == 1, "quarter").when(F.col("_g") == 0, "month")
    return agg.where(F.col("_g").isin(0, 1, 3)).select(
        level.alias("level"),
        "annee",
        F.when(F.col("_g") <= 1, F.col("trimestre")).alias("trimestre"),
        F.when(F.col("_g") == 0, F.col("mois")).alias("mois"),
        "listings",
    )


def star_flat_view(wh: Warehouse) -> DataFrame:
    """One wide row per fact with every dimension attribute; unmatched keys give nulls."""
    df = wh.fact.join(earliest_dates(wh.dim_date), "date_id", "left")
    df = df.join(wh.dim_localisation.select("localisation_id", "ville", "quartier"), "localisation_id", "left")
    df = df.join(wh.dim_bien, "bien_id", "left")
    df = df.join(wh.dim_transaction.select("transaction_id", "type_transaction"), "transaction_id", "left")
    df = df.join(wh.dim_prix.select("prix_id", "categorie_prix"), "prix_id", "left")
    return df.select(
        "annonce_id",
        "date_publication",
        "annee",
        "mois",
        "trimestre",
        "ville",
        "quartier",
        *R.PROPERTY_ATTRS,
        "type_transaction",
        "categorie_prix",
        "prix",
        "prix_m2",
    )
