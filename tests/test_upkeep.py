"""Keeping a warehouse right over time, against results known by hand.

All listings, prices and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from immostar.operators.fill import group_medians
from immostar.operators.history import value_versions
from immostar.plans import market, prices
from immostar.plans import rules as R
from immostar.plans.listings import build_star, clean_listings, quality_checks
from immostar.plans.posts import consolidate_listings
from immostar.plans.reconcile import reconcile
from immostar.plans.repair import repair
from immostar.plans.warehouse import Warehouse
from immostar.sources.deliveries import DeliveryStore
from immostar.sources.tables import StarStore
from immostar.workspace import Workspace

FACT = "annonce_id string, date_id bigint, localisation_id bigint, bien_id bigint, transaction_id bigint, prix_id bigint, prix double, prix_m2 double"
BIEN = "bien_id bigint, type_bien string, surface double, cat_surface string, nb_chambres int, nb_salles_bain int, etage int, annee_construction int, age_estime int"


@pytest.fixture
def ws(spark, request):
    return Workspace.from_session(spark, "tests", request.node.name.replace("[", "-").replace("]", ""))


def _star(spark, facts):
    day = dt.date
    return Warehouse(
        fact=spark.createDataFrame(facts, FACT),
        dim_date=spark.createDataFrame(
            [(1, day(2024, 1, 1), 2024, 1, 1), (1, day(2024, 1, 9), 2024, 1, 1), (2, day(2024, 1, 1), 2024, 1, 1), (3, day(2024, 5, 1), 2024, 5, 2)],
            "date_id bigint, date_publication date, annee int, mois int, trimestre int",
        ),
        dim_localisation=spark.createDataFrame(
            [(1, "Fès", None), (2, "fez", None), (3, None, "Atlas"), (4, "Fès", "Atlas"), (5, " ", "Atlas")],
            "localisation_id bigint, ville string, quartier string",
        ),
        dim_bien=spark.createDataFrame(
            [(1, "Villa", 100.0, "Moyen", 3, 2, None, 2000, 26), (7, "Villa", 100.0, "Moyen", 3, 2, None, 2000, 26), (8, None, 50.0, "Petit", 1, 1, 1, 2001, 25)], BIEN
        ),
        dim_transaction=spark.createDataFrame([(1, "Vente"), (2, "Location")], "transaction_id bigint, type_transaction string"),
        dim_prix=spark.createDataFrame([(1, "Économique"), (2, "Moyen"), (3, "Moyen")], "prix_id bigint, categorie_prix string"),
    )


def test_repair_merges_members_and_refuses_lost_facts(spark, ws):
    facts = [
        ("merged", 2, 2, 7, 1, 3, 900.0, 9.0),
        ("copied", 3, 1, 1, 1, 1, 5.0, None),
        ("copied", 3, 2, 7, 1, 1, 5.0, None),  # equal to the one before once its keys have moved
        ("twice", 3, 1, 1, 1, 1, 5.0, None),
        ("twice", 3, 1, 1, 1, 1, 6.0, None),
        ("no city", 3, 3, 1, 1, 1, 5.0, None),
        ("no type", 3, 1, 8, 1, 1, 5.0, None),
        ("negative", 3, 1, 1, 1, 1, -1.0, None),
        (None, 3, 1, 99, 1, 1, 5.0, None),
    ]
    tables, refused = repair(_star(spark, facts), ws)
    kept = {tuple(r) for r in tables["fait_annonce"].collect()}
    assert kept == {("merged", 1, 1, 1, 1, 2, 900.0, 9.0), ("copied", 3, 1, 1, 1, 1, 5.0, None)}
    reasons = sorted((r["annonce_id"] or "", r["reasons"]) for r in refused.collect())
    assert reasons == [
        ("", ["annonce_id", "orphan:bien_id"]),
        ("negative", ["negative:prix"]),
        ("no city", ["orphan:localisation_id"]),
        ("no type", ["orphan:bien_id"]),
        ("twice", ["duplicate:annonce_id"]),
        ("twice", ["duplicate:annonce_id"]),
    ]
    # A blank city is text as stored, but missing once standardised.
    assert sorted(tuple(r) for r in tables["dim_localisation"].na.fill("").collect()) == [(1, "Fès", ""), (4, "Fès", "Atlas")]

    fact = tables["fait_annonce"]
    again, none = repair(Warehouse(fact=fact, **{k: v for k, v in tables.items() if k != "fait_annonce"}), ws)
    assert none.count() == 0
    for name, table in tables.items():
        assert {tuple(r) for r in again[name].collect()} == {tuple(r) for r in table.collect()}, name
    report = quality_checks(fact, tables["dim_date"], tables["dim_localisation"]).collect()
    assert len(report) == 8 and all(r["passed"] for r in report)


def _posts(spark, rows):
    """Feed rows from (_row_id, listing, price text, hour of reception)."""
    data = [(i, a, p, dt.datetime(2024, 1, 1, h)) for i, a, p, h in rows]
    return spark.createDataFrame(data, "_row_id bigint, annonce_id string, prix string, recu_le timestamp")


def test_price_history_follows_real_changes_only(spark, ws):
    feed = _posts(spark, [(1, "A", "100", 1), (2, "A", "100.0", 2), (3, "A", "90", 3), (4, "A", "100", 4), (5, "B", "7", 1), (6, "A", "90", 3), (7, "A", "-1", 5), (8, None, "5", 1), (9, "B", "abc", 2)])
    hour = {h: dt.datetime(2024, 1, 1, h) for h in range(6)}
    got = sorted(tuple(r) for r in prices.listing_price_history(feed, ws).collect())
    assert got == [
        ("A", 1, 100.0, None, hour[1], hour[3]),
        ("A", 2, 90.0, -10.0, hour[3], hour[4]),
        ("A", 3, 100.0, 10.0, hour[4], None),
        ("B", 1, 7.0, None, hour[1], None),
    ]


@pytest.mark.parametrize("period", [1, 3, 500])
def test_versions_of_a_key_that_spans_many_ranges(spark, ws, period):
    rows = [("hot", i, float(i // period % 2)) for i in range(1500)] + [(f"k{i % 40}", i, float(i % 3)) for i in range(400)]
    expected = []
    for key in sorted({r[0] for r in rows}):
        runs = []
        for _, i, v in sorted(r for r in rows if r[0] == key):
            if not runs or runs[-1][1] != v:
                runs.append((i, v))
        for n, (i, v) in enumerate(runs):
            expected.append((key, n + 1, v, runs[n - 1][1] if n else None, i, runs[n + 1][0] if n + 1 < len(runs) else None))
    df = spark.createDataFrame(rows, "k string, i long, v double").repartition(5)
    assert sorted(tuple(r) for r in value_versions(df, "k", ["i"], "v", ws).collect()) == sorted(expected)


def test_price_update_touches_listings_with_a_new_price_only(spark, ws):
    facts = [("A", 1, 1, 1, 1, 1, 10.0, 0.1), ("A", 1, 1, 99, 2, 1, 11.0, None), ("B", 1, 1, 1, 1, 1, 12.0, 77.0), (None, 1, 1, 1, 1, 1, 13.0, 1.0)]
    wh = _star(spark, facts)
    current = prices.current_prices(_posts(spark, [(1, "A", "700000", 1), (2, "A", "650000", 2), (3, "A", "700000", 2), (4, "C", "640000", 1), (5, "A", "99000000", 3), (6, "B", "-5", 3), (7, "D", "660000", 1)]), ws)
    updated = ws.materialize(prices.update_prices(wh, current), "updated")
    expected = {
        ("A", 1, 1, 1, 1, 2, 700000.0, 7000.0),
        ("A", 1, 1, 99, 2, None, 700000.0, None),  # no area, and no tier id for a luxury rental
        ("B", 1, 1, 1, 1, 1, 12.0, 77.0),
        (None, 1, 1, 1, 1, 1, 13.0, 1.0),
    }
    assert {tuple(r) for r in updated.collect()} == expected
    wh.fact = updated
    assert {tuple(r) for r in prices.update_prices(wh, current).collect()} == expected


def test_group_medians_equal_the_exact_median(spark, ws):
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 7 > 0, F.concat(F.lit("k"), F.col("id") % 11)).alias("k"),
        F.when(F.col("id") % 5 > 0, F.pmod(F.xxhash64("id"), F.lit(1000)) / 8).alias("a"),
        F.when(F.col("k") != "k3", F.pmod(F.hash("id"), F.lit(4)).cast("double")).alias("b"),
    )
    want = df.where("k IS NOT NULL").groupBy("k").agg(F.median("a"), F.median("b"))
    assert {tuple(r) for r in group_medians(df, "k", ["a", "b"], ws).collect()} == {tuple(r) for r in want.collect()}


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_deliveries_with_different_headers(spark, ws):
    folder = ws.path("arriving")
    schema = spark.createDataFrame([], "id bigint, titre string, prix string").schema
    _write(folder, "2024-01.csv", 'id,titre,prix\n1,"Villa\nvue mer",10\n2,short\n3,N/A, 7 \n4,"a ""b"", c",1,extra\n')
    _write(folder, "2024-02.csv", " PRIX , TITRE , ID \n20,Riad,5\n21,Riad,x6\n")
    store = DeliveryStore(spark, ws.path("store"), schema)
    assert store.rows().count() == 0
    assert sorted(store.import_folder(folder)) == ["2024-01.csv", "2024-02.csv"]
    sound = {("2024-01", 1, "Villa\nvue mer", "10"), ("2024-01", 3, None, " 7 "), ("2024-02", 5, "Riad", "20")}
    assert {tuple(r) for r in store.rows().collect()} == sound
    aside = sorted((r["file"], r["reason"]) for r in store.quarantine().collect())
    assert aside == [("2024-01.csv", "number of fields"), ("2024-01.csv", "number of fields"), ("2024-02.csv", "value: id")]

    _write(folder, "2024-03.csv", "id\n9\n")
    assert store.import_folder(folder) == ["2024-03.csv"]
    assert store.import_folder(folder) == []
    assert {tuple(r) for r in store.rows().collect()} == sound | {("2024-03", 9, None, None)}
    _write(folder, "2024-04.csv", "id,loyer\n9,1\n")
    with pytest.raises(ValueError, match="loyer"):
        store.import_folder(folder)


def test_store_drops_only_its_own_superseded_versions(spark, ws):
    table = spark.range(3)
    foreign = StarStore(spark, ws.path("star")).publish({"t": table})
    store = StarStore(spark, ws.path("star"))
    old = store.publish({"t": table})
    new = store.publish({"t": table.limit(1)})
    assert store.drop_superseded() == [old]
    assert [store.holds(v, "t") for v in (foreign, old, new)] == [True, False, True]
    assert store.read("t").count() == 1


def test_estimate_ignores_the_listings_own_price(spark, ws):
    rows = [
        (i, f"A{i}", "Vente", None if i % 9 == 0 else "Fès", "Villa", None if i % 13 == 0 else i % 4, 1, None, 10, 1000.0 * (50 + i % 100) * (1 + i % 7 / 10), 0.0 if i % 17 == 0 else 50.0 + i % 100)
        for i in range(400)
    ]
    schema = "_row_id bigint, annonce_id string, transaction string, ville string, type_bien string, nb_chambres int, nb_salles_bain int, etage int, age_estime int, prix double, surface double"
    cleaned = spark.createDataFrame(rows, schema)
    first = {r["_row_id"]: r for r in market.estimate_prices(cleaned, ws).collect()}
    assert len(first) == 400 and all(r["estimate"] > 0 for r in first.values())
    changed = cleaned.withColumn("prix", F.when(F.col("_row_id") == 23, 5e8).otherwise(F.col("prix")))
    second = {r["_row_id"]: r for r in market.estimate_prices(changed, ws).collect()}
    assert second[23]["estimate"] == pytest.approx(first[23]["estimate"], rel=1e-6)
    errors = sorted(abs(r["deviation"]) for r in first.values())
    assert errors[200] < 0.25
    alone = market.estimate_prices(cleaned.limit(1), ws).collect()
    assert [r["estimate"] for r in alone] == [1.0]


def test_reconciling_a_fresh_star_finds_no_difference(spark, ws, sf_small):
    cleaned = ws.materialize(clean_listings(spark.read.parquet(os.path.join(sf_small, "annonces_raw.parquet")), ws), "cleaned")
    star = build_star(cleaned, ws)
    fact = ws.materialize(star.fait_annonce, "fact")
    wh = Warehouse(fact, star.dim_date, star.dim_localisation, star.dim_bien, star.dim_transaction, star.dim_prix)
    assert {tuple(r) for r in reconcile(wh, cleaned).select("status", F.size("differences")).distinct().collect()} == {("equal", 0)}

    # One fact lost, one dearer, one stored twice and one that the feed never had.
    ids = [r[0] for r in fact.select("annonce_id").orderBy("annonce_id").limit(3).collect()]
    lost, dearer, twice = ids
    changed = fact.where(F.col("annonce_id") != lost).withColumn("prix", F.when(F.col("annonce_id") == dearer, F.col("prix") + 1).otherwise(F.col("prix")))
    one = fact.where(F.col("annonce_id") == twice)
    wh.fact = changed.unionByName(one).unionByName(one.withColumn("annonce_id", F.lit("made up")))
    found = {r["annonce_id"]: (r["status"], r["facts"], r["differences"]) for r in reconcile(wh, cleaned).where("status != 'equal'").collect()}
    assert found == {
        lost: ("missing", 0, []), dearer: ("different", 1, ["prix"]), twice: ("ambiguous", 2, []), "made up": ("surplus", 1, []),
    }


def test_posts_of_a_listing_complete_each_other(spark):
    def post(row_id, day, **values):
        return (row_id, "a", *[values.get(c) for c in R.LISTING_COLUMNS[1:]], dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc))

    schema = "_row_id long, " + ", ".join(f"`{c}` string" for c in R.LISTING_COLUMNS) + ", recu_le timestamp"
    feed = spark.createDataFrame(
        [
            post(1, 5, ville="Fès", prix="100"), post(2, 6, ville="N/A", prix="call us", quartier="Atlas"),
            post(3, 6, ville="Rabat"), post(4, 6, ville="Salé"), post(5, 6, ville="Rabat"), post(6, 2, ville="Agadir", etage="3"),
        ],
        schema,
    )
    row = consolidate_listings(feed).first()
    # Of the posts of the 6th, the last one names Rabat; it repeats an earlier one and counts once.
    assert (row["ville"], row["prix"], row["quartier"], row["etage"], row["titre"]) == ("Rabat", "100", "Atlas", "3", None)
    assert (row["posts"], row["recovered"]) == (5, 2)
