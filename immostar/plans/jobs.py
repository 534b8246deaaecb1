"""Jobs that write: star publication, the blocking quality gate, the end-to-end run, incremental loads.

Writes follow one rule: validate first, then write dimensions before the fact.
Full refreshes go through :class:`~immostar.sources.tables.StarStore`, so a
rerun or a restart after a stop leaves the same tables and readers never mix
versions. Incremental loads only append, and only what is new, so replaying a
batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostar.operators.dimensions import member_order
from immostar.operators.ordering import dense_positions
from immostar.plans import listings as L
from immostar.plans import rules as R
from immostar.sources.csv import write_csv
from immostar.sources.tables import StarStore, append_table, overwrite_table
from immostar.functions.tokens import nullify_text_columns
from immostar.workspace import Workspace

DIMENSION_ORDER = ("dim_date", "dim_localisation", "dim_bien", "dim_transaction", "dim_prix")
STAR_ORDER = (*DIMENSION_ORDER, "fait_annonce", "rejects")

# name -> (id column, attributes, cleaned column of each attribute when it is named differently)
DIMENSIONS = {
    "dim_date": ("date_id", R.DATE_ATTRS, {}),
    "dim_localisation": ("localisation_id", R.LOCATION_ATTRS, {}),
    "dim_bien": ("bien_id", R.PROPERTY_ATTRS, {}),
    "dim_transaction": ("transaction_id", ("type_transaction",), {"type_transaction": "transaction"}),
    "dim_prix": ("prix_id", ("categorie_prix",), {}),
}


class QualityGateError(RuntimeError):
    """A check failed before the load; nothing was written. ``report`` holds the recorded checks."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__(f"load blocked by failing checks: {', '.join(failed)}")
        self.report = report
        self.failed = failed


def publish_star(star: L.Star, store: StarStore) -> str:
    """Write dimensions, fact and rejects as one new version, then commit it."""
    return store.publish(star.tables(), STAR_ORDER)


def star_counts(store: StarStore, version: str, include_rejects: bool = True) -> DataFrame:
    """``table_name``, ``row_count`` of each table of a committed version."""
    names = STAR_ORDER if include_rejects else STAR_ORDER[:-1]
    out = None
    for name in names:
        c = store.read(name, version).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out


def republish_star(feed: DataFrame, store: StarStore, ws: Workspace) -> tuple[str, DataFrame]:
    """Rebuild the star from a feed that replaced the one before: (new version, its ``table_name`` and ``row_count``).

    The superseded star and all intermediate tables are deleted once the new
    star is committed, so readers find a complete star at any time. The counts
    are written too and outlive the star.
    """
    run = ws.child("rebuild")
    version = publish_star(L.build_star(run.materialize(L.clean_listings(feed, run), "cleaned"), run), store)
    counts = overwrite_table(star_counts(store, version), ws.path("loads", version))
    store.drop_superseded()
    run.drop_scratch()
    return version, counts


def gate_and_publish(star: L.Star, store: StarStore, report_path: str, ws: Workspace | None = None) -> DataFrame:
    """Run the eight checks on the star before writing it; publish only when all pass.

    The report is recorded at ``report_path`` either way. A failing check
    raises :class:`QualityGateError` and leaves the store exactly as it was.
    """
    fact = ws.materialize(star.fait_annonce, "gate_fact") if ws is not None else star.fait_annonce
    report = overwrite_table(L.quality_checks(fact, star.dim_date, star.dim_localisation), report_path)
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityGateError(report, failed)
    tables = star.tables()
    tables["fait_annonce"] = fact
    store.publish(tables, STAR_ORDER)
    return report


@dataclass
class ListingRun:
    """What one end-to-end run leaves: its tables and the two reports."""

    staging: DataFrame
    deduplicated: DataFrame
    cleaned: DataFrame
    store: StarStore
    version: str
    report: DataFrame
    audit: DataFrame


def row_count_audit(raw: DataFrame, deduped: DataFrame, cleaned: DataFrame, fact: DataFrame, rejects: DataFrame) -> DataFrame:
    """``stage``, ``row_count`` for raw, deduplicated, outliers_removed, cleaned, facts and rejects."""

    def count(df, name):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")

    d, c = count(deduped, "deduplicated"), count(cleaned, "cleaned")
    removed = d.crossJoin(c.select(F.col("row_count").alias("_c"))).select(
        F.lit("outliers_removed").alias("stage"), (F.col("row_count") - F.col("_c")).alias("row_count")
    )
    parts = [count(raw, "raw"), d, removed, c, count(fact, "facts"), count(rejects, "rejects")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def listing_job(raw: DataFrame, ws: Workspace) -> ListingRun:
    """Stage the feed, clean it, publish the star and check what was written.

    Writes, in order: the staging table, the cleaned table and its CSV export,
    then the star (dimensions, fact, rejects) as one committed version. Any
    failing step raises before the next one starts.
    """
    staging = overwrite_table(nullify_text_columns(raw), ws.path("staging_annonces"))
    deduped = ws.materialize(L.first_listings(staging), "deduplicated")
    cleaned = overwrite_table(L.finish(L.remove_outliers(ws.materialize(L.impute(deduped, ws), "imputed"), ws)), ws.path("cleaned_annonces"))
    write_csv(cleaned, ws.path("cleaned_annonces_csv"))
    store = StarStore(ws.spark, ws.path("star"))
    version = publish_star(L.build_star(cleaned, ws), store)
    t = store.tables(["fait_annonce", "dim_date", "dim_localisation", "rejects"], version)
    report = L.quality_checks(t["fait_annonce"], t["dim_date"], t["dim_localisation"])
    audit = row_count_audit(staging, deduped, cleaned, t["fait_annonce"], t["rejects"])
    return ListingRun(staging, deduped, cleaned, store, version, report, audit)


def same_member(left: DataFrame, right: DataFrame, attrs) -> Column:
    """Equality on every attribute, nulls equal nulls."""
    return reduce(and_, (left[a].eqNullSafe(right[a]) for a in attrs))


def new_members(
    batch: DataFrame, existing: DataFrame, id_col: str, attrs, ws: Workspace, name: str
) -> DataFrame:
    """Batch members absent from ``existing`` (all attributes equal, nulls equal), numbered after its max id."""
    members = batch.select(*attrs).distinct()
    fresh = members.join(existing, same_member(members, existing, attrs), "left_anti")
    numbered = dense_positions(fresh, member_order(attrs), ws, "_pos")
    # One row: a global aggregate, safe to broadcast.
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_top"))
    return numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_pos")).cast("long").alias(id_col), *attrs
    )


def incremental_load(paths: Mapping[str, str], accepted: DataFrame, ws: Workspace) -> None:
    """Append the batch's new dimension members, then its new facts, to the tables at ``paths``.

    ``paths`` names the five dimension tables and ``fait_annonce``. Existing
    ids and facts never change; a listing whose id is already a fact is
    skipped, and replaying the same batch appends nothing. The batch is reduced to
    its new listings and their members first. The warehouse tables are only read
    against those, so what a load writes follows the batch, not the warehouse.
    """
    spark = accepted.sparkSession
    for name in DIMENSION_ORDER:
        id_col, attrs, source = DIMENSIONS[name]
        existing = spark.read.parquet(paths[name])
        batch = accepted.select(*[F.col(source.get(a, a)).alias(a) for a in attrs])
        fresh = ws.materialize(new_members(batch, existing, id_col, attrs, ws, name), f"{name}_append")
        append_table(fresh, paths[name])
    dims = {name: spark.read.parquet(paths[name]) for name in DIMENSION_ORDER}
    facts = spark.read.parquet(paths["fait_annonce"]).select("annonce_id")
    fresh_rows = ws.materialize(accepted.join(facts, "annonce_id", "left_anti"), "new_listings")
    for name in DIMENSION_ORDER:
        _, attrs, source = DIMENSIONS[name]
        members = fresh_rows.select(*[F.col(source.get(a, a)).alias(a) for a in attrs]).distinct()
        dims[name] = dims[name].join(members, same_member(dims[name], members, attrs), "left_semi")
    new_facts = ws.materialize(L.build_fact(fresh_rows, dims), "fact_append")
    append_table(new_facts, paths["fait_annonce"])
