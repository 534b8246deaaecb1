"""Warehouse checks, constraints, reports and profiles on a tiny star whose results are known by hand.

The rows are made up for the test. The star has a fact without a date key, one
whose property does not exist, one without a price, an id held twice, a date id
with two dates, and a location without a city.
"""

from __future__ import annotations

import datetime

import pytest

from immostar.operators import profiling as P
from immostar.plans import rules as R
from immostar.plans import warehouse as W
from immostar.workspace import Workspace

FACTS = [
    ("A1", 1, 1, 1, 1, 1, 300000.0, 3000.0),
    ("A2", 1, 2, 2, 1, 1, 100000.0, 2000.0),
    ("A3", 2, 1, 9, 2, 2, 5000.0, 50.0),
    ("A4", None, 1, 1, 2, 2, 7000.0, 70.0),
    ("A5", 2, 2, 2, 1, 1, None, None),
    ("A6", 2, 2, 2, 2, 2, -1000.0, None),
    ("A6", 2, 1, 1, 2, 2, 9000.0, None),
]
JANUARY, FEBRUARY, APRIL = datetime.date(2024, 1, 5), datetime.date(2024, 2, 5), datetime.date(2024, 4, 10)


@pytest.fixture(scope="module")
def star(spark) -> W.Warehouse:
    def table(rows, schema):
        return spark.createDataFrame(rows, schema).coalesce(1)

    keys = ", ".join(f"{k} long" for k in R.FACT_KEYS)
    return W.Warehouse(
        fact=table(FACTS, f"annonce_id string, {keys}, prix double, prix_m2 double"),
        dim_date=table(
            [(1, FEBRUARY, 2024, 2, 1), (1, JANUARY, 2024, 1, 1), (2, APRIL, 2024, 4, 2)],
            "date_id long, date_publication date, annee int, mois int, trimestre int",
        ),
        dim_localisation=table([(1, "Rabat", "Agdal"), (2, None, "Centre")], "localisation_id long, ville string, quartier string"),
        dim_bien=table(
            [(1, "Villa", 100.0, "Moyen", 3, 2, 0, 2000, 26), (2, "Appartement", 40.0, "Petit", 1, 1, None, 2010, 16)],
            "bien_id long, type_bien string, surface double, cat_surface string, nb_chambres int, nb_salles_bain int, etage int, annee_construction int, age_estime int",
        ),
        dim_transaction=table([(1, "Vente"), (2, "Location")], "transaction_id long, type_transaction string"),
        dim_prix=table([(1, "Moyen"), (2, "Luxe")], "prix_id long, categorie_prix string"),
    )


def same(df, expected: list[tuple]) -> None:
    """The same rows in any order, repeats counted."""
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


def test_checks(star):
    labels = R.CHECK_LABELS
    found = {"date_id": 1, "prix": 2, "dim_date": 1, "dim_localisation": 1}
    same(W.warehouse_quality_report(star), [(label, found.get(k, 0), k not in found) for k, label in labels.items()])
    same(W.check_null_foreign_keys(star), [(k, int(k == "date_id")) for k in R.FACT_KEYS])
    same(W.check_invalid_measure(star), [(2,)])
    same(W.check_duplicate_keys(star), [(1,)])
    same(W.check_null_attribute(star), [(1,)])


def test_constraints(spark, star):
    same(W.enforce_not_null(star).select("annonce_id", "reasons"), [("A4", ["date_id"]), ("A5", ["prix"])])
    same(W.enforce_primary_key(star), [("dw_annonce", "A6", 2), ("dw_date", "1", 2)])
    same(W.enforce_foreign_keys(star).select("annonce_id", "missing_keys"), [("A3", ["bien_id"])])
    accepted, refused = W.validate_facts(star, Workspace.from_session(spark, "tests", "warehouse_golden"))
    same(accepted, FACTS[:2])
    same(
        refused.select("annonce_id", "reasons"),
        [("A3", ["orphan:bien_id"]), ("A4", ["date_id"]), ("A5", ["prix"]), *[("A6", ["duplicate:annonce_id"])] * 2],
    )


def test_place_and_type_reports(spark, star):
    same(W.kpi_overview(star), [("Vente", False, 3, 200000.0, 60.0), ("Location", False, 4, 5000.0, 80.0), (None, True, 7, 70000.0, 70.0)])
    same(
        W.listings_by_city(star),
        [("city", "Rabat", None, 4, 4 / 7), ("district", "Rabat", "Agdal", 4, 4 / 7), ("city", None, None, 3, 3 / 7), ("district", None, "Centre", 3, 3 / 7)],
    )
    regions = spark.createDataFrame([("Rabat", "Nord"), ("Agadir", "Sud")], "ville string, region string")
    same(W.listings_by_region(star, regions), [("Nord", 4, 4 / 7), (None, 3, 3 / 7)])
    per_m2 = [("Vente", 1, 1, 3000.0), ("Location", 3, 2, 60.0)], [("Vente", 2, 1, 2000.0), ("Location", 1, 0, None)]
    same(W.price_per_m2_by_city(star), [("Rabat", *r) for r in per_m2[0]] + [(None, *r) for r in per_m2[1]])
    same(W.price_per_m2_by_region(star, regions), [("Nord", *r) for r in per_m2[0]] + [(None, *r) for r in per_m2[1]])
    same(W.property_type_mix(star), [("Villa", 3, 0.5), ("Appartement", 3, 0.5)])


def test_price_and_time_reports(star):
    same(
        W.price_distribution(star),
        [("Vente", "Moyen", b, 1) for b in (100000.0, 300000.0)] + [("Location", "Luxe", b, 1) for b in (-1000.0, 5000.0, 7000.0, 9000.0)],
    )
    same(
        W.price_trend(star),
        [("Vente", 2024, 1, 2, 200000.0, None), ("Vente", 2024, 4, 1, None, None), ("Location", 2024, 4, 3, 13000 / 3, None)],
    )
    same(
        W.listing_trend(star),
        [("year", 2024, None, None, 6), ("quarter", 2024, 1, None, 2), ("quarter", 2024, 2, None, 4), ("month", 2024, 1, 1, 2), ("month", 2024, 2, 4, 4)],
    )
    flat = W.star_flat_view(star).select("annonce_id", "date_publication", "ville", "type_bien", "type_transaction", "categorie_prix")
    same(
        flat,
        [
            ("A1", JANUARY, "Rabat", "Villa", "Vente", "Moyen"), ("A2", JANUARY, None, "Appartement", "Vente", "Moyen"),
            ("A3", APRIL, "Rabat", None, "Location", "Luxe"), ("A4", None, "Rabat", "Villa", "Location", "Luxe"),
            ("A5", APRIL, None, "Appartement", "Vente", "Moyen"), ("A6", APRIL, None, "Appartement", "Location", "Luxe"),
            ("A6", APRIL, "Rabat", "Villa", "Location", "Luxe"),
        ],
    )


def test_profiles(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 1.0), (4, 3.0), (5, None)], "_row_id long, x double")
    ws = Workspace.from_session(spark, "tests", "profiles_golden")
    assert [r[0] for r in P.head_rows(df, 2).collect()] == [1, 2]
    assert [r[0] for r in P.tail_rows(df, 2).collect()] == [4, 5]
    same(P.column_profile(df), [(1, "_row_id", "bigint", 5), (2, "x", "double", 4)])
    same(P.table_shape(df), [(5, 2)])
    same(P.distinct_values(df, "x"), [(5.0, 1), (1.0, 3), (3.0, 4), (None, 5)])
    same(P.value_counts(df, "x"), [(5.0, 2), (1.0, 1), (3.0, 1)])
    same(P.top_frequent(df, "x", 2), [(1, 5.0, 2), (2, 1.0, 1)])
    same(P.bottom_values(df, "x", 2), [(3, 1.0), (5, None)])
    same(P.sort_positions(df, df.x, ws), [(3, 1), (4, 2), (1, 3), (2, 4), (5, 5)])
    name, count, mean, deviation, *rest = P.describe_numeric(df, ["x"], ws).first()
    assert (name, count, mean, rest) == ("x", 4, 3.5, [1.0, 2.5, 4.0, 5.0, 5.0]) and deviation == pytest.approx((11 / 3) ** 0.5)
