"""The listings job: raw feed -> cleaned listings -> star schema -> checks.

Each step is a plain function of DataFrames. The order of the cleaning steps is
part of the result (statistics are taken on the values as they stand at that
step), so :func:`clean_listings` fixes it. The full feed is shuffled once, for
deduplication, and written; every statistic after that is a small aggregate
joined back by broadcast, and the standardisation and feature steps collapse
into a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.functions.dates import date_parts, parse_date
from immostar.functions.features import (
    age_from_year,
    fill_by_threshold,
    fill_from_keywords,
    price_tier,
    ratio_rounded,
    right_closed_band,
)
from immostar.functions.numeric import coerce_numeric, round_half_even_int
from immostar.functions.text import capitalize_first, standardize_label, title_case
from immostar.functions.tokens import nullify_missing, nullify_text_columns
from immostar.operators.dedup import dedup_first
from immostar.operators.dimensions import build_dimension, lookup_key
from immostar.operators.fill import fill_group_median, fill_group_mode, fill_median_cascade, fill_with_latest
from immostar.operators.outliers import iqr_filter
from immostar.operators.quality import (
    count_invalid_measure,
    count_null_attribute,
    count_nulls,
    count_surplus_keys,
    null_reasons,
    report,
)
from immostar.plans import rules as R
from immostar.workspace import Workspace

CLEANED_COLUMNS: tuple[str, ...] = (
    "_row_id",
    "annonce_id",
    "date_publication",
    "titre",
    "ville",
    "quartier",
    "type_bien",
    "transaction",
    "prix",
    "surface",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "annee_construction",
    "recu_le",
    "prix_par_m2",
    "age_estime",
    "categorie_prix",
    "cat_surface",
    "annee",
    "mois",
    "trimestre",
)


# --- row-level steps -------------------------------------------------------------------------


def prepare_feed(raw: DataFrame) -> DataFrame:
    """Missing tokens become null in every text column; the six numeric columns become doubles."""
    df = nullify_text_columns(raw)
    return df.select(
        *[coerce_numeric(F.col(c)).alias(c) if c in R.NUMERIC_COLUMNS else F.col(c) for c in df.columns]
    )


def standardize_city(c):
    return standardize_label(c, R.CITY_SYNONYMS, title_case)


def standardize_property_type(c):
    return standardize_label(c, R.TYPE_SYNONYMS, capitalize_first)


def standardize_transaction(c):
    return standardize_label(c, R.TRANSACTION_SYNONYMS, capitalize_first)


def type_from_title(type_col, title_col):
    return fill_from_keywords(type_col, title_col, R.TYPE_KEYWORDS, R.TITLE_WORDS)


def transaction_from_price(transaction_col, price_col):
    return fill_by_threshold(transaction_col, price_col, R.SALE_THRESHOLD, R.SALE, R.RENTAL)


def listing_price_tier(price_col, transaction_col):
    return price_tier(price_col, transaction_col, R.SALE, R.SALE_TIERS, R.RENTAL_TIERS, R.TOP_TIER)


def listing_area_band(surface_col):
    return right_closed_band(surface_col, R.AREA_EDGES, R.AREA_LABELS)


def listing_age(year_col):
    return age_from_year(year_col, R.REFERENCE_YEAR)


def price_per_m2(price_col, surface_col):
    return ratio_rounded(price_col, surface_col, 2)


# --- cleaning -----------------------------------------------------------------------------


def deduplicate(feed: DataFrame) -> DataFrame:
    """The first row of each listing id in feed order; all missing ids are one id."""
    return dedup_first(feed, nullify_missing(F.col("annonce_id")), "_row_id")


def first_listings(feed: DataFrame) -> DataFrame:
    """The prepared first row of each listing id. Rows are prepared before they are shuffled: numbers take less room than text."""
    return dedup_first(prepare_feed(feed), "annonce_id", "_row_id")


def impute(deduped: DataFrame, ws: Workspace) -> DataFrame:
    """District, type, transaction, counts, year and date filled, in that order, on deduplicated rows.

    The latest date is attached last, so that no other statistic has to look for it again.
    """
    df = deduped.withColumn("date_publication", parse_date(F.col("date_publication")))
    df = fill_group_mode(df, "ville", "quartier", ws)
    df = df.withColumn("type_bien", type_from_title(F.col("type_bien"), F.col("titre")))
    df = df.withColumn("transaction", transaction_from_price(F.col("transaction"), F.col("prix")))
    df = fill_group_median(df, "type_bien", list(R.TYPE_MEDIAN_COLUMNS), ws)
    df = fill_median_cascade(df, "ville", "annee_construction", ws)
    return fill_with_latest(df, "date_publication")


def remove_outliers(imputed: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """Rows inside all three fences, computed once over the same imputed rows."""
    return iqr_filter(imputed, list(R.FENCE_COLUMNS), R.IQR_FACTOR, ws)


def finish(kept: DataFrame) -> DataFrame:
    """Standardise labels, then round counts and derive the features."""
    kept = kept.withColumns({
        "ville": standardize_city(F.col("ville")),
        "type_bien": standardize_property_type(F.col("type_bien")),
        "transaction": standardize_transaction(F.col("transaction")),
    })
    year = round_half_even_int(F.col("annee_construction"))
    cols = {
        "nb_chambres": round_half_even_int(F.col("nb_chambres")),
        "nb_salles_bain": round_half_even_int(F.col("nb_salles_bain")),
        "etage": round_half_even_int(F.col("etage")),
        "annee_construction": year,
        "prix_par_m2": price_per_m2(F.col("prix"), F.col("surface")),
        "age_estime": listing_age(year),
        "categorie_prix": listing_price_tier(F.col("prix"), F.col("transaction")),
        "cat_surface": listing_area_band(F.col("surface")),
        **date_parts(F.col("date_publication")),
    }
    out = []
    for name in CLEANED_COLUMNS:
        if name in cols:
            out.append(cols[name].alias(name))
        elif name in kept.columns:
            out.append(F.col(name))
    return kept.select(*out)


def clean_listings(raw: DataFrame, ws: Workspace) -> DataFrame:
    """Raw feed rows to cleaned listings: dedup, imputation, outlier removal, labels and features.

    The deduplicated and the imputed rows are written once each: every statistic
    and the final projection read them instead of computing them again.
    """
    deduped = ws.materialize(first_listings(raw), "deduplicated")
    return finish(remove_outliers(ws.materialize(impute(deduped, ws), "imputed"), ws))


# --- star schema ------------------------------------------------------------------------------


@dataclass
class Star:
    """The five dimensions, the fact and the refused rows of one load."""

    dim_date: DataFrame
    dim_localisation: DataFrame
    dim_bien: DataFrame
    dim_transaction: DataFrame
    dim_prix: DataFrame
    fait_annonce: DataFrame
    rejects: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_localisation": self.dim_localisation,
            "dim_bien": self.dim_bien,
            "dim_transaction": self.dim_transaction,
            "dim_prix": self.dim_prix,
            "fait_annonce": self.fait_annonce,
            "rejects": self.rejects,
        }


def star_rejects(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows lacking a value the star requires: ``_row_id``, ``annonce_id``, ``reasons``."""
    tagged = cleaned.select("_row_id", "annonce_id", null_reasons(R.STAR_REQUIRED).alias("reasons"))
    return tagged.where(F.size("reasons") > 0)


def accepted_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows holding every value the star requires."""
    cond = None
    for c in R.STAR_REQUIRED:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cleaned.where(cond)


def loaded_columns(cleaned: DataFrame) -> DataFrame:
    """Only the columns that dimensions and fact are made of, among them all that the star requires."""
    return cleaned.select(
        "annonce_id", *R.DATE_ATTRS, *R.LOCATION_ATTRS, *R.PROPERTY_ATTRS, "transaction", "categorie_prix", "prix", "prix_par_m2"
    )


def build_dimensions(accepted: DataFrame, ws: Workspace, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The five dimensions of the accepted rows, or those in ``names``, each numbered 1..n in attribute order."""
    specs = {
        "dim_date": (accepted, R.DATE_ATTRS, "date_id"),
        "dim_localisation": (accepted, R.LOCATION_ATTRS, "localisation_id"),
        "dim_bien": (accepted, R.PROPERTY_ATTRS, "bien_id"),
        "dim_transaction": (accepted.select(F.col("transaction").alias("type_transaction")), ("type_transaction",), "transaction_id"),
        "dim_prix": (accepted, ("categorie_prix",), "prix_id"),
    }
    dims = {}
    for name in names or specs:
        rows, attrs, id_col = specs[name]
        dims[name] = build_dimension(rows, attrs, id_col, ws, name)
    return dims


def lookup_date(df, dim, unique=False):
    return lookup_key(df, dim, [("date_publication", "date_publication")], "date_id", unique=unique)


def lookup_location(df, dim, unique=False):
    pairs = [("ville", "ville"), ("quartier", "quartier")]
    return lookup_key(df, dim, pairs, "localisation_id", unique=unique)


def lookup_property(df, dim, unique=False):
    pairs = [(a, a) for a in R.PROPERTY_ATTRS]
    return lookup_key(df, dim, pairs, "bien_id", unique=unique)


def lookup_transaction(df, dim, unique=False):
    pairs = [("transaction", "type_transaction")]
    return lookup_key(df, dim, pairs, "transaction_id", unique=unique)


def lookup_price_tier(df, dim, unique=False):
    pairs = [("categorie_prix", "categorie_prix")]
    return lookup_key(df, dim, pairs, "prix_id", unique=unique)


def build_fact(
    accepted: DataFrame, dims: dict[str, DataFrame], unique: bool = False
) -> DataFrame:
    """One fact per accepted listing: the five dimension keys, the price and the price per m².

    ``unique`` says that the dimensions hold each member once, as those of
    :func:`build_dimensions` do. Otherwise each is first reduced to one id per key.
    """
    df = lookup_date(accepted, dims["dim_date"], unique)
    df = lookup_location(df, dims["dim_localisation"], unique)
    df = lookup_property(df, dims["dim_bien"], unique)
    df = lookup_transaction(df, dims["dim_transaction"], unique)
    df = lookup_price_tier(df, dims["dim_prix"], unique)
    return df.select("annonce_id", *R.FACT_KEYS, "prix", F.col("prix_par_m2").alias("prix_m2"))


def build_star(cleaned: DataFrame, ws: Workspace) -> Star:
    """Refuse incomplete rows, then build the dimensions and the fact from the accepted ones."""
    accepted = accepted_rows(cleaned)
    dims = build_dimensions(accepted, ws)
    fact = build_fact(accepted, dims, unique=True)
    return Star(fait_annonce=fact, rejects=star_rejects(cleaned), **dims)


# --- checks --------------------------------------------------------------------------------


def quality_checks(fact: DataFrame, dim_date: DataFrame, dim_localisation: DataFrame) -> DataFrame:
    """The eight consistency checks: one aggregation for the fact, one for each dimension."""
    labels = R.CHECK_LABELS
    keys = count_nulls(fact, list(R.FACT_KEYS)).select(
        F.create_map(*[F.lit(x) for k in R.FACT_KEYS for x in (k, labels[k])])[F.col("key_column")].alias("check_name"),
        F.col("null_count").alias("violations"),
    )
    price = count_invalid_measure(fact, "prix").select(F.lit(labels["prix"]).alias("check_name"), "violations")
    dup = count_surplus_keys(dim_date, "date_id").select(F.lit(labels["dim_date"]).alias("check_name"), "violations")
    city = count_null_attribute(dim_localisation, "ville").select(
        F.lit(labels["dim_localisation"]).alias("check_name"), "violations"
    )
    return report(keys.unionByName(price).unionByName(dup).unionByName(city))


def star_quality_report(star: Star) -> DataFrame:
    return quality_checks(star.fait_annonce, star.dim_date, star.dim_localisation)
