"""The price index against a plain regression, and its laws. All prices are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from immostar import queries as Q
from immostar.plans.price_index import price_index
from immostar.plans.warehouse import star_flat_view

VIEW = "type_transaction string, ville string, type_bien string, date_publication date, prix_m2 double"


def _by_month(index):
    return {(r["type_transaction"], r["annee"], r["mois"]): (r["listings"], r["price_index"]) for r in index.collect()}


def test_index_equals_a_regression_with_one_column_per_effect(spark, sf_small):
    view = star_flat_view(Q.read_warehouse(spark, sf_small))
    rows = view.where("prix_m2 > 0").dropna(subset=["date_publication", "type_transaction", "ville", "type_bien"]).toPandas()
    found = _by_month(price_index(view))
    for kind, part in rows.groupby("type_transaction"):
        days = part["date_publication"].astype("datetime64[ns]")
        months = days.dt.year * 12 + days.dt.month - 1
        names, month = np.unique(months, return_inverse=True)
        segments = part.groupby(["ville", "type_bien"]).ngroup().to_numpy()
        columns = np.zeros((len(part), len(names) + segments.max() + 1))
        columns[np.arange(len(part)), month] = 1
        columns[np.arange(len(part)), len(names) + segments] = 1
        effects = np.linalg.lstsq(columns, np.log(part["prix_m2"]), rcond=None)[0]
        for i, name in enumerate(names):
            listings, value = found.pop((kind, name // 12, name % 12 + 1))
            assert listings == (month == i).sum()
            assert value is None or value == pytest.approx(100 * np.exp(effects[i] - effects[0]), rel=1e-8)
    assert not found


def test_mix_and_level_leave_the_index_alone(spark):
    day = dt.date
    rows = [
        ("Vente", "Fès", "Villa", day(2024, 1, 3), 10.0), ("Vente", "Fès", "Villa", day(2024, 2, 3), 11.0),
        # Dearer segment, only in the later months: the mix changes, prices rise by a tenth a month.
        ("Vente", "Rabat", "Villa", day(2024, 2, 9), 100.0), ("Vente", "Rabat", "Villa", day(2024, 3, 9), 110.0),
        ("Vente", "Agadir", "Studio", day(2024, 5, 1), 7.0),  # no segment links May to the others
        ("Location", "Fès", "Villa", day(2024, 2, 1), 3.0),
        ("Vente", "Fès", "Villa", day(2024, 4, 1), 0.0), ("Vente", None, "Villa", day(2024, 4, 1), 5.0), ("Vente", "Fès", "Villa", None, 5.0),
        ("Vente", "Fès", "Villa", day(2024, 4, 1), float("inf")), ("Vente", "Fès", "Villa", day(2024, 4, 1), float("nan")),
    ]
    view = spark.createDataFrame(rows, VIEW)
    found = _by_month(price_index(view))
    assert found[("Vente", 2024, 5)] == (1, None)
    assert {k: (n, pytest.approx(v)) for k, (n, v) in found.items() if v is not None} == {
        ("Vente", 2024, 1): (1, 100.0), ("Vente", 2024, 2): (2, 110.0), ("Vente", 2024, 3): (1, 121.0), ("Location", 2024, 2): (1, 100.0),
    }
    dearer = view.withColumn("prix_m2", F.col("prix_m2") * F.when(F.col("ville") == "Rabat", 7.0).otherwise(2.0))
    assert {k: v and pytest.approx(v) for k, (_, v) in found.items()} == {k: v for k, (_, v) in _by_month(price_index(dearer)).items()}


def test_no_rows_give_no_index(spark):
    assert price_index(spark.createDataFrame([], VIEW)).count() == 0
