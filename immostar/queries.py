"""Ready-made jobs over a folder of listing tables.

Each function takes a SparkSession and the folder that holds the tables
(``annonces_raw``, the ``dw_*`` star of an earlier load, ``villes_regions``)
and returns a DataFrame. Jobs that write tables do so under the cluster's
shared folder (see :mod:`immostar.workspace`). Each run has a sub-folder of its
own, so earlier results stay readable.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.functions.dates import date_parts, date_to_string, parse_date, utc_day
from immostar.functions.numeric import round_half_even_int
from immostar.functions.tokens import nullify_missing, nullify_text_columns
from immostar.operators import profiling as P
from immostar.operators.dedup import dedup_first, duplicate_kinds, flag_duplicates
from immostar.operators.fill import fill_group_median, fill_group_mode, fill_median_cascade, fill_with_latest
from immostar.operators.ordering import dense_positions, ordered_fill
from immostar.operators.outliers import fences, inside, iqr_filter, iqr_flags
from immostar.plans import listings as L
from immostar.plans import drift, market, posts, prices
from immostar.plans import rules as R
from immostar.plans import warehouse as W
from immostar.plans.jobs import (
    QualityGateError,
    gate_and_publish,
    incremental_load,
    listing_job,
    publish_star,
    star_counts,
)
from immostar.plans.price_index import price_index
from immostar.plans.reconcile import reconcile
from immostar.plans.repair import repair
from immostar.sources.csv import read_csv, write_csv
from immostar.sources.tables import StarStore, overwrite_table, scan_table
from immostar.workspace import Workspace

FEED = "annonces_raw"
REGIONS = "villes_regions"
DW_TABLES = {
    "fact": "dw_annonce",
    "dim_date": "dw_date",
    "dim_localisation": "dw_localisation",
    "dim_bien": "dw_bien",
    "dim_transaction": "dw_transaction",
    "dim_prix": "dw_prix",
}


# --- inputs -----------------------------------------------------------------------------------


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, FEED))


def prepared_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return L.prepare_feed(read_feed(spark, sf_dir))


def read_warehouse(spark: SparkSession, sf_dir: str) -> W.Warehouse:
    return W.Warehouse.read(spark, {k: table_path(sf_dir, v) for k, v in DW_TABLES.items()})


def workspace(spark: SparkSession, job: str) -> Workspace:
    """A folder of its own for this run of ``job``, so that no other run or input changes what it returned."""
    return Workspace.from_session(spark, "jobs", job, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def cleaned_feed(spark: SparkSession, sf_dir: str, ws: Workspace) -> DataFrame:
    """The cleaned listings of the feed as it is now, written once."""
    return ws.materialize(L.clean_listings(read_feed(spark, sf_dir), ws), "cleaned")


def accepted_feed(spark: SparkSession, sf_dir: str, ws: Workspace) -> DataFrame:
    """The cleaned listings that the star accepts."""
    return L.accepted_rows(cleaned_feed(spark, sf_dir, ws))


# --- feed: parsing, standardisation and features ----------------------------------------------


def coerce_numeric_job(spark, sf_dir):
    """The six numeric text columns as doubles; missing tokens and unreadable text give null."""
    return prepared_feed(spark, sf_dir).select("_row_id", *R.NUMERIC_COLUMNS)


def parse_date_job(spark, sf_dir):
    """Publication dates parsed at day grain; unparsable text fails the job."""
    return read_feed(spark, sf_dir).select("_row_id", parse_date(F.col("date_publication")).alias("date_publication"))


def standardize_city_job(spark, sf_dir):
    """City names trimmed, mapped through known spellings and title-cased."""
    feed = read_feed(spark, sf_dir)
    return feed.select("_row_id", L.standardize_city(nullify_missing(F.col("ville"))).alias("ville"))


def standardize_property_type_job(spark, sf_dir):
    """Property types trimmed, abbreviations mapped, first character capitalised."""
    feed = read_feed(spark, sf_dir)
    return feed.select("_row_id", L.standardize_property_type(nullify_missing(F.col("type_bien"))).alias("type_bien"))


def standardize_transaction_job(spark, sf_dir):
    """Transactions mapped to Vente or Location; unknown labels capitalised."""
    feed = read_feed(spark, sf_dir)
    return feed.select("_row_id", L.standardize_transaction(nullify_missing(F.col("transaction"))).alias("transaction"))


def round_to_int_job(spark, sf_dir):
    """The four count columns rounded half to even into nullable integers."""
    df = prepared_feed(spark, sf_dir)
    return df.select("_row_id", *[round_half_even_int(F.col(c)).alias(c) for c in R.COUNT_COLUMNS])


def price_per_area_job(spark, sf_dir):
    """Price per m², two decimals; null for a zero or unknown area."""
    df = prepared_feed(spark, sf_dir)
    return df.select("_row_id", L.price_per_m2(F.col("prix"), F.col("surface")).alias("prix_par_m2"))


def age_from_year_job(spark, sf_dir):
    """Building age against the fixed reference year, from the rounded year built."""
    df = prepared_feed(spark, sf_dir)
    return df.select("_row_id", L.listing_age(round_half_even_int(F.col("annee_construction"))).alias("age_estime"))


def price_tier_job(spark, sf_dir):
    """Price tier on the sale scale for Vente and the rental scale otherwise."""
    df = prepared_feed(spark, sf_dir)
    return df.select(
        "_row_id", L.listing_price_tier(F.col("prix"), L.standardize_transaction(F.col("transaction"))).alias("categorie_prix")
    )


def area_band_job(spark, sf_dir):
    """Area band Petit, Moyen or Grand, closed on the right."""
    df = prepared_feed(spark, sf_dir)
    return df.select("_row_id", L.listing_area_band(F.col("surface")).alias("cat_surface"))


def date_parts_job(spark, sf_dir):
    """Calendar year, month and quarter of the publication date."""
    feed = read_feed(spark, sf_dir)
    parts = date_parts(parse_date(F.col("date_publication")))
    return feed.select("_row_id", *[c.alias(n) for n, c in parts.items()])


# --- feed: deduplication and imputation -------------------------------------------------------


def dedup_first_job(spark, sf_dir):
    """The first row of each listing id in feed order, values as stored; missing ids are one id."""
    feed = read_feed(spark, sf_dir)
    return dedup_first(feed, nullify_missing(F.col("annonce_id")), "_row_id")


def flag_duplicates_job(spark, sf_dir):
    """Each feed row flagged when an earlier row has the same listing id."""
    return flag_duplicates(read_feed(spark, sf_dir), nullify_missing(F.col("annonce_id")), "_row_id")


def duplicate_kinds_job(spark, sf_dir):
    """How many feed rows repeat an earlier listing id: exact copies versus re-posts with changes."""
    return duplicate_kinds(read_feed(spark, sf_dir), nullify_missing(F.col("annonce_id")), "_row_id")


def fill_latest_date_job(spark, sf_dir):
    """Deduplicated listings with missing dates set to the latest date among them."""
    deduped = L.deduplicate(prepared_feed(spark, sf_dir))
    dated = deduped.select("_row_id", parse_date(F.col("date_publication")).alias("date_publication"))
    return fill_with_latest(dated, "date_publication")


def _dates_in_feed_order(spark, sf_dir):
    return read_feed(spark, sf_dir).select("_row_id", parse_date(F.col("date_publication")).alias("date_publication"))


def fill_forward_job(spark, sf_dir):
    """Missing dates filled with the last present date of an earlier row in feed order."""
    ws = workspace(spark, "fill_forward")
    return ordered_fill(_dates_in_feed_order(spark, sf_dir), "_row_id", "date_publication", ws, "forward")


def fill_backward_job(spark, sf_dir):
    """Missing dates filled with the next present date of a later row in feed order."""
    ws = workspace(spark, "fill_backward")
    return ordered_fill(_dates_in_feed_order(spark, sf_dir), "_row_id", "date_publication", ws, "backward")


def fill_group_mode_job(spark, sf_dir):
    """Missing districts filled with the most frequent district of the same raw city text."""
    feed = nullify_text_columns(read_feed(spark, sf_dir).select("_row_id", "ville", "quartier"))
    return fill_group_mode(feed, "ville", "quartier").select("_row_id", "quartier")


def fill_from_keywords_job(spark, sf_dir):
    """Missing property types taken from a keyword in the title's first three words."""
    feed = nullify_text_columns(read_feed(spark, sf_dir).select("_row_id", "type_bien", "titre"))
    return feed.select("_row_id", L.type_from_title(F.col("type_bien"), F.col("titre")).alias("type_bien"))


def fill_by_threshold_job(spark, sf_dir):
    """Missing transactions set from the price: sale from 50,000 up, rental below."""
    df = prepared_feed(spark, sf_dir)
    return df.select("_row_id", L.transaction_from_price(F.col("transaction"), F.col("prix")).alias("transaction"))


def fill_group_median_job(spark, sf_dir):
    """Missing bedrooms, bathrooms and floor filled with the median of the same raw property type."""
    df = prepared_feed(spark, sf_dir).select("_row_id", "type_bien", *R.TYPE_MEDIAN_COLUMNS)
    ws = workspace(spark, "fill_group_median")
    return fill_group_median(df, "type_bien", list(R.TYPE_MEDIAN_COLUMNS), ws).select("_row_id", *R.TYPE_MEDIAN_COLUMNS)


def fill_median_cascade_job(spark, sf_dir):
    """Missing years filled with the city median, then with the overall median of the filled column."""
    df = prepared_feed(spark, sf_dir).select("_row_id", "ville", "annee_construction")
    ws = workspace(spark, "fill_median_cascade")
    return fill_median_cascade(df, "ville", "annee_construction", ws).select("_row_id", "annee_construction")


# --- feed: outliers -----------------------------------------------------------------------------


def iqr_flag_job(spark, sf_dir):
    """Per feed row, whether price, area and bedrooms lie inside their interquartile fences."""
    ws = workspace(spark, "iqr_flag")
    df = ws.materialize(prepared_feed(spark, sf_dir).select("_row_id", *R.FENCE_COLUMNS), "parsed")
    flagged = iqr_flags(df, list(R.FENCE_COLUMNS), R.IQR_FACTOR, ws=ws)
    return flagged.select("_row_id", *[f"{c}_ok" for c in R.FENCE_COLUMNS])


def iqr_filter_job(spark, sf_dir):
    """Feed rows whose price, area and bedrooms all lie inside fences computed over all rows."""
    ws = workspace(spark, "iqr_filter")
    df = ws.materialize(prepared_feed(spark, sf_dir).select("_row_id", *R.FENCE_COLUMNS), "parsed")
    return iqr_filter(df, list(R.FENCE_COLUMNS), R.IQR_FACTOR, ws=ws)


def iqr_filter_approx_job(spark, sf_dir):
    """Fences from approximate quartiles, per column, with the number of rows they keep."""
    ws = workspace(spark, "iqr_filter_approx")
    df = prepared_feed(spark, sf_dir).select(*R.FENCE_COLUMNS)
    # Written first: approximate quartiles may differ between two computations of them.
    f = ws.materialize(fences(df, list(R.FENCE_COLUMNS), R.IQR_FACTOR), "fences")
    keep = None
    for c in R.FENCE_COLUMNS:
        keep = inside(c) if keep is None else keep & inside(c)
    # One-row fence table: a broadcast of one row.
    kept = df.crossJoin(F.broadcast(f)).agg(F.count_if(keep).alias("rows_kept"))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}_q1").alias("q1"),
                F.col(f"{c}_q3").alias("q3"),
                F.col(f"{c}_lower").alias("lower"),
                F.col(f"{c}_upper").alias("upper"),
                F.col("rows_kept").cast("long").alias("rows_kept"),
            )
            for c in R.FENCE_COLUMNS
        ]
    )
    return f.crossJoin(kept).select(F.inline(rows))


# --- feed: profiling -----------------------------------------------------------------------------


def head_rows_job(spark, sf_dir):
    """The first five feed rows in feed order."""
    return P.head_rows(read_feed(spark, sf_dir), 5)


def tail_rows_job(spark, sf_dir):
    """The last five feed rows in feed order."""
    return P.tail_rows(read_feed(spark, sf_dir), 5)


def column_profile_job(spark, sf_dir):
    """Position, name, type and non-missing count of every feed column."""
    return P.column_profile(read_feed(spark, sf_dir))


def table_shape_job(spark, sf_dir):
    """Row and column counts of the feed."""
    return P.table_shape(read_feed(spark, sf_dir))


def describe_numeric_job(spark, sf_dir):
    """Count, mean, deviation, min, exact quartiles and max of each numeric column."""
    ws = workspace(spark, "describe_numeric")
    parsed = ws.materialize(prepared_feed(spark, sf_dir).select(*R.NUMERIC_COLUMNS), "parsed")
    return P.describe_numeric(parsed, list(R.NUMERIC_COLUMNS), ws=ws)


def describe_numeric_approx_job(spark, sf_dir):
    """As describe_numeric, with approximate quartiles."""
    return P.describe_numeric(prepared_feed(spark, sf_dir), list(R.NUMERIC_COLUMNS))


def distinct_values_job(spark, sf_dir):
    """Distinct floor values (missing included) with the row where each first appears."""
    return P.distinct_values(prepared_feed(spark, sf_dir), "etage")


def value_counts_job(spark, sf_dir):
    """Rows per bathroom count, missing excluded."""
    return P.value_counts(prepared_feed(spark, sf_dir), "nb_salles_bain")


def top_frequent_job(spark, sf_dir):
    """The 20 most frequent prices with their counts."""
    return P.top_frequent(prepared_feed(spark, sf_dir), "prix", 20)


def bottom_values_job(spark, sf_dir):
    """The last 30 rows of a descending sort on area, missing areas last."""
    return P.bottom_values(prepared_feed(spark, sf_dir), "surface", 30)


def sort_by_date_job(spark, sf_dir):
    """Each feed row's position in publication-date order, undated rows last."""
    ws = workspace(spark, "sort_by_date")
    return P.sort_positions(_dates_in_feed_order(spark, sf_dir), F.col("date_publication"), ws)


def surrogate_keys_job(spark, sf_dir):
    """A dense id 1..n per feed row in reception order."""
    ws = workspace(spark, "surrogate_keys")
    rows = read_feed(spark, sf_dir).select("_row_id", "recu_le")
    numbered = dense_positions(rows, [F.col("recu_le").asc(), F.col("_row_id").asc()], ws, "seq")
    return numbered.select("_row_id", "seq")


# --- cleaned listings ---------------------------------------------------------------------------


def clean_listings_job(spark, sf_dir):
    """Cleaned listings, written as the cleaned table and exported as CSV."""
    ws = workspace(spark, "clean_listings")
    cleaned = overwrite_table(L.clean_listings(read_feed(spark, sf_dir), ws), ws.path("cleaned_annonces"))
    write_csv(cleaned, ws.path("cleaned_annonces_csv"))
    return cleaned


def csv_sink_job(spark, sf_dir):
    """The cleaned listings exported as CSV and read back."""
    ws = workspace(spark, "csv_sink")
    cleaned = cleaned_feed(spark, sf_dir, ws)
    write_csv(cleaned, ws.path("cleaned_annonces_csv"))
    return read_csv(spark, ws.path("cleaned_annonces_csv"), cleaned.schema)


def table_overwrite_job(spark, sf_dir):
    """The cleaned-listings table replaced, schema included, and read back."""
    ws = workspace(spark, "table_overwrite")
    return overwrite_table(cleaned_feed(spark, sf_dir, ws), ws.path("cleaned_annonces"))


def date_to_string_job(spark, sf_dir):
    """Cleaned publication dates as ISO text."""
    ws = workspace(spark, "date_to_string")
    return cleaned_feed(spark, sf_dir, ws).select("_row_id", date_to_string(F.col("date_publication")).alias("date_text"))


def select_rename_job(spark, sf_dir):
    """Cleaned listings projected onto the fact's measures, renamed."""
    ws = workspace(spark, "select_rename")
    return cleaned_feed(spark, sf_dir, ws).select(
        "_row_id",
        "annonce_id",
        F.col("transaction").alias("type_transaction"),
        "prix",
        F.col("prix_par_m2").alias("prix_m2"),
    )


def price_per_m2_quick_job(spark, sf_dir):
    """Mean price per m² by standardised city and transaction, straight from the feed."""
    ws = workspace(spark, "price_per_m2_quick")
    needed = ["_row_id", "annonce_id", "ville", "transaction", *R.FENCE_COLUMNS]
    deduped = ws.materialize(L.first_listings(read_feed(spark, sf_dir).select(*needed)), "deduplicated")
    df = deduped.withColumn("transaction", L.transaction_from_price(F.col("transaction"), F.col("prix")))
    kept = iqr_filter(df, list(R.FENCE_COLUMNS), R.IQR_FACTOR, ws=ws)
    out = kept.select(
        L.standardize_city(F.col("ville")).alias("ville"),
        L.standardize_transaction(F.col("transaction")).alias("transaction"),
        L.price_per_m2(F.col("prix"), F.col("surface")).alias("prix_par_m2"),
    )
    return out.groupBy("ville", "transaction").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("prix_par_m2").alias("mean_price_m2")
    )


# --- star load ----------------------------------------------------------------------------------


def estimate_prices_job(spark, sf_dir):
    """Each cleaned listing's price beside the price that comparable listings suggest."""
    ws = workspace(spark, "estimate_prices")
    return market.estimate_prices(cleaned_feed(spark, sf_dir, ws), ws)


def star_rejects_job(spark, sf_dir):
    """Cleaned listings the star refuses, with the required values they lack; written as a table."""
    ws = workspace(spark, "star_rejects")
    return overwrite_table(L.star_rejects(cleaned_feed(spark, sf_dir, ws)), ws.path("rejects"))


def rejects_by_reason_job(spark, sf_dir):
    """Refused cleaned listings per missing required value (a row lacking two values counts under both)."""
    ws = workspace(spark, "rejects_by_reason")
    rejects = L.star_rejects(cleaned_feed(spark, sf_dir, ws))
    return rejects.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))


def _dimension_job(spark, sf_dir, name):
    ws = workspace(spark, name)
    return overwrite_table(L.build_dimensions(accepted_feed(spark, sf_dir, ws), ws, [name])[name], ws.path(name))


def dim_date_job(spark, sf_dir):
    """The date dimension of the loaded listings, written as a table."""
    return _dimension_job(spark, sf_dir, "dim_date")


def dim_location_job(spark, sf_dir):
    """The location dimension of the loaded listings, written as a table."""
    return _dimension_job(spark, sf_dir, "dim_localisation")


def dim_property_job(spark, sf_dir):
    """The property dimension of the loaded listings, written as a table."""
    return _dimension_job(spark, sf_dir, "dim_bien")


def dim_transaction_job(spark, sf_dir):
    """The transaction dimension of the loaded listings, written as a table."""
    return _dimension_job(spark, sf_dir, "dim_transaction")


def dim_price_tier_job(spark, sf_dir):
    """The price-tier dimension of the loaded listings, written as a table."""
    return _dimension_job(spark, sf_dir, "dim_prix")


def lookup_single_key_job(spark, sf_dir):
    """Date key by date and price-tier key by tier, per loaded listing."""
    ws = workspace(spark, "lookup_single_key")
    accepted = accepted_feed(spark, sf_dir, ws)
    dims = L.build_dimensions(accepted, ws, ["dim_date", "dim_prix"])
    df = L.lookup_date(accepted, dims["dim_date"], unique=True)
    df = L.lookup_price_tier(df, dims["dim_prix"], unique=True)
    return df.select("_row_id", "annonce_id", "date_id", "prix_id")


def lookup_null_safe_job(spark, sf_dir):
    """Location key by city and possibly null district, per loaded listing."""
    ws = workspace(spark, "lookup_null_safe")
    accepted = accepted_feed(spark, sf_dir, ws)
    df = L.lookup_location(accepted, L.build_dimensions(accepted, ws, ["dim_localisation"])["dim_localisation"], unique=True)
    return df.select("_row_id", "annonce_id", "localisation_id")


def lookup_property_job(spark, sf_dir):
    """Property key by all eight property attributes, per loaded listing."""
    ws = workspace(spark, "lookup_property")
    accepted = accepted_feed(spark, sf_dir, ws)
    df = L.lookup_property(accepted, L.build_dimensions(accepted, ws, ["dim_bien"])["dim_bien"], unique=True)
    return df.select("_row_id", "annonce_id", "bien_id")


def lookup_renamed_key_job(spark, sf_dir):
    """Transaction key across differently named columns, per loaded listing."""
    ws = workspace(spark, "lookup_renamed_key")
    accepted = accepted_feed(spark, sf_dir, ws)
    df = L.lookup_transaction(accepted, L.build_dimensions(accepted, ws, ["dim_transaction"])["dim_transaction"], unique=True)
    return df.select("_row_id", "annonce_id", "transaction_id")


def build_fact_job(spark, sf_dir):
    """The listing fact: five dimension keys, price and price per m² per accepted listing."""
    ws = workspace(spark, "build_fact")
    accepted = accepted_feed(spark, sf_dir, ws)
    fact = L.build_fact(accepted, L.build_dimensions(accepted, ws), unique=True)
    return overwrite_table(fact, ws.path("fait_annonce"))


def build_star_job(spark, sf_dir):
    """Validate, then write the five dimensions, the fact and the rejects; one row count per table."""
    ws = workspace(spark, "build_star")
    store = StarStore(spark, ws.path("star"))
    version = publish_star(L.build_star(cleaned_feed(spark, sf_dir, ws), ws), store)
    return star_counts(store, version, include_rejects=True)


def quality_report_job(spark, sf_dir):
    """The eight checks over the star the load writes."""
    ws = workspace(spark, "quality_report")
    store = StarStore(spark, ws.path("star"))
    version = publish_star(L.build_star(cleaned_feed(spark, sf_dir, ws), ws), store)
    t = store.tables(["fait_annonce", "dim_date", "dim_localisation"], version)
    return L.quality_checks(t["fait_annonce"], t["dim_date"], t["dim_localisation"])


def quality_gate_job(spark, sf_dir):
    """The eight checks run before the write; a failing check blocks the load (the report is returned)."""
    ws = workspace(spark, "quality_gate")
    store = StarStore(spark, ws.path("star"))
    try:
        return gate_and_publish(L.build_star(cleaned_feed(spark, sf_dir, ws), ws), store, ws.path("gate_report"), ws)
    except QualityGateError as blocked:
        return blocked.report


def star_full_refresh_job(spark, sf_dir):
    """The star rebuilt from scratch twice; row counts of the six tables after the second run."""
    ws = workspace(spark, "star_full_refresh")
    store = StarStore(spark, ws.path("star"))
    cleaned = cleaned_feed(spark, sf_dir, ws)
    publish_star(L.build_star(cleaned, ws), store)
    version = publish_star(L.build_star(cleaned, ws), store)
    return star_counts(store, version, include_rejects=False)


def listings_end_to_end_job(spark, sf_dir):
    """Stage, clean, load and check: the eight checks over the written star."""
    ws = workspace(spark, "listings_end_to_end")
    return listing_job(read_feed(spark, sf_dir), ws).report


def row_count_audit_job(spark, sf_dir):
    """Rows held by each stage: raw, deduplicated, removed as outliers, cleaned, facts, rejects."""
    ws = workspace(spark, "row_count_audit")
    return listing_job(read_feed(spark, sf_dir), ws).audit


def incremental_load_job(spark, sf_dir):
    """The earlier warehouse plus the feed's new members and new facts; existing rows unchanged.

    The earlier tables are first copied to a writable warehouse folder; the
    load then only appends to it.
    """
    ws = workspace(spark, "incremental_load")
    wh = read_warehouse(spark, sf_dir)
    existing = {
        "dim_date": wh.dim_date,
        "dim_localisation": wh.dim_localisation,
        "dim_bien": wh.dim_bien,
        "dim_transaction": wh.dim_transaction,
        "dim_prix": wh.dim_prix,
        "fait_annonce": wh.fact,
    }
    paths = {name: ws.path("warehouse", name) for name in existing}
    for name, df in existing.items():
        df.write.mode("overwrite").parquet(paths[name])
    cleaned = ws.materialize(L.loaded_columns(L.clean_listings(read_feed(spark, sf_dir), ws)), "cleaned")
    incremental_load(paths, L.accepted_rows(cleaned), ws)
    return spark.read.parquet(paths["fait_annonce"])


def stage_raw_job(spark, sf_dir):
    """The staging table replaced with the raw feed rows, missing tokens as null, and read back."""
    ws = workspace(spark, "stage_raw")
    return overwrite_table(nullify_text_columns(read_feed(spark, sf_dir)), ws.path("staging_annonces"))


# --- existing warehouse: checks and constraints ---------------------------------------------------


def check_null_foreign_keys_job(spark, sf_dir):
    """Null counts of the five fact keys."""
    return W.check_null_foreign_keys(read_warehouse(spark, sf_dir))


def check_invalid_measure_job(spark, sf_dir):
    """Facts whose price is null or negative."""
    return W.check_invalid_measure(read_warehouse(spark, sf_dir))


def check_duplicate_keys_job(spark, sf_dir):
    """Surplus rows of the date dimension."""
    return W.check_duplicate_keys(read_warehouse(spark, sf_dir))


def check_null_attribute_job(spark, sf_dir):
    """Location rows with a null city."""
    return W.check_null_attribute(read_warehouse(spark, sf_dir))


def warehouse_quality_report_job(spark, sf_dir):
    """The eight checks over the existing warehouse tables."""
    return W.warehouse_quality_report(read_warehouse(spark, sf_dir))


def enforce_not_null_job(spark, sf_dir):
    """Facts lacking a required value, with reasons; written as a rejects table."""
    ws = workspace(spark, "enforce_not_null")
    return overwrite_table(W.enforce_not_null(read_warehouse(spark, sf_dir)), ws.path("rejects"))


def enforce_primary_key_job(spark, sf_dir):
    """Primary-key values held by more than one row, in the six tables."""
    return W.enforce_primary_key(read_warehouse(spark, sf_dir))


def enforce_foreign_keys_job(spark, sf_dir):
    """Facts with an orphaned key, with the orphaned columns; written as a rejects table."""
    ws = workspace(spark, "enforce_foreign_keys")
    return overwrite_table(W.enforce_foreign_keys(read_warehouse(spark, sf_dir)), ws.path("rejects"))


def validate_warehouse_facts_job(spark, sf_dir):
    """Facts satisfying every constraint; accepted and refused rows are both written."""
    ws = workspace(spark, "validate_warehouse_facts")
    accepted, refused = W.validate_facts(read_warehouse(spark, sf_dir), ws)
    overwrite_table(refused, ws.path("refused"))
    return overwrite_table(accepted, ws.path("accepted"))


def repair_warehouse_job(spark, sf_dir):
    """The facts of the earlier load after repair; dimensions, facts and refused facts are published together."""
    ws = workspace(spark, "repair_warehouse")
    tables, refused = repair(read_warehouse(spark, sf_dir), ws)
    store = StarStore(spark, ws.path("star"))
    return store.read("fait_annonce", store.publish({**tables, "rejects": refused}))


def update_warehouse_prices_job(spark, sf_dir):
    """The fact table with the current price of every listing that the feed re-posts."""
    ws = workspace(spark, "update_warehouse_prices")
    updated = prices.update_prices(read_warehouse(spark, sf_dir), prices.current_prices(read_feed(spark, sf_dir), ws))
    return overwrite_table(updated, ws.path("fait_annonce"))


def listing_price_history_job(spark, sf_dir):
    """Every price that a listing has had, with its period of validity."""
    ws = workspace(spark, "listing_price_history")
    return overwrite_table(prices.listing_price_history(read_feed(spark, sf_dir), ws), ws.path("price_history"))


def reconcile_warehouse_job(spark, sf_dir):
    """Every listing of the earlier load or of today's feed, with what the stored warehouse gets wrong."""
    ws = workspace(spark, "reconcile_warehouse")
    return overwrite_table(reconcile(read_warehouse(spark, sf_dir), cleaned_feed(spark, sf_dir, ws)), ws.path("reconciliation"))


def consolidate_listings_job(spark, sf_dir):
    """One record per listing with the latest known value of each attribute from all its posts."""
    return posts.consolidate_listings(read_feed(spark, sf_dir))


def delivery_drift_job(spark, sf_dir):
    """Each month's delivery against the one before, column by column."""
    return drift.delivery_drift(read_feed(spark, sf_dir), workspace(spark, "delivery_drift"))


def table_scan_job(spark, sf_dir):
    """Chosen columns of the property dimension, as stored."""
    return scan_table(spark, table_path(sf_dir, DW_TABLES["dim_bien"]), ["bien_id", "type_bien", "surface", "nb_chambres"])


# --- existing warehouse: reports ----------------------------------------------------------------


def kpi_overview_job(spark, sf_dir):
    """Listing count, mean price and mean area per transaction type and overall."""
    return W.kpi_overview(read_warehouse(spark, sf_dir))


def listings_by_city_job(spark, sf_dir):
    """Count and share per city, with district detail."""
    return W.listings_by_city(read_warehouse(spark, sf_dir))


def listings_by_region_job(spark, sf_dir):
    """Count and share per region from the city-to-region table."""
    regions = spark.read.parquet(table_path(sf_dir, REGIONS))
    return W.listings_by_region(read_warehouse(spark, sf_dir), regions)


def price_per_m2_by_region_job(spark, sf_dir):
    """Count and mean price per m² by region and transaction type."""
    regions = spark.read.parquet(table_path(sf_dir, REGIONS))
    return W.price_per_m2_by_region(read_warehouse(spark, sf_dir), regions)


def arrival_delay_job(spark, sf_dir):
    """Per publication month of the deduplicated feed: listings, mean days from publication to reception, and late arrivals (over 30 days)."""
    deduped = L.deduplicate(read_feed(spark, sf_dir))
    day = parse_date(F.col("date_publication"))
    delay = F.datediff(utc_day(F.col("recu_le")), day)
    rows = deduped.select(F.year(day).cast("int").alias("annee"), F.month(day).cast("int").alias("mois"), delay.alias("_d"))
    return rows.groupBy("annee", "mois").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("_d").alias("mean_delay_days"),
        F.count_if(F.col("_d") > 30).alias("late_listings"),
    )


def price_distribution_job(spark, sf_dir):
    """Counts per transaction type, price tier and equal-width price bucket."""
    return W.price_distribution(read_warehouse(spark, sf_dir))


def price_trend_job(spark, sf_dir):
    """Monthly mean price per transaction type and its change from the previous month."""
    return W.price_trend(read_warehouse(spark, sf_dir))


def price_per_m2_by_city_job(spark, sf_dir):
    """Count and mean price per m² by city and transaction type."""
    return W.price_per_m2_by_city(read_warehouse(spark, sf_dir))


def price_index_job(spark, sf_dir):
    """Monthly price index per transaction type, free of changes in the mix of listings."""
    return price_index(W.star_flat_view(read_warehouse(spark, sf_dir)))


def property_type_mix_job(spark, sf_dir):
    """Count and share per property type."""
    return W.property_type_mix(read_warehouse(spark, sf_dir))


def listing_trend_job(spark, sf_dir):
    """Listing counts per year, quarter and month."""
    return W.listing_trend(read_warehouse(spark, sf_dir))


def star_flat_view_job(spark, sf_dir):
    """One wide row per fact with all its dimension attributes."""
    return W.star_flat_view(read_warehouse(spark, sf_dir))
