"""An eleven-row feed whose cleaned result and star are known by hand.

The rows are made up for the test; each pins down one rule (first duplicate
wins, latest-date fill, mode ties, raw-text grouping, keyword priority,
half-even rounding, zero areas, shared price fence, refused rows).
"""

from __future__ import annotations

import csv
import io

import pytest

from immostar.plans import listings as L
from immostar.workspace import Workspace

FEED = """_row_id,annonce_id,date_publication,titre,ville,quartier,type_bien,transaction,prix,surface,nb_chambres,nb_salles_bain,etage,annee_construction
1,A1,2024-01-10,Appartement centre,casa,Maarif,Appartement,sale,500000,80,2,1,2,2000
2,A2,2024-03-31,Appartement calme,casa,Anfa,Appartement,Vente,499999,80,2,2,3,2005
3,A1,2024-09-09,Doublon,Rabat,Agdal,Villa,Vente,1,10,1,1,0,1990
4,A3,,Bel appartement neuf,casa,,,,50000,81,,,,
5,A4,2024-04-01,Duplex ou villa,Casablanca,,,,49999,150,4,2,0,
6,A5,2024-07-15,Villa jardin,FEZ,Atlas,Villa,Vente,1500000,151,3,3,1,2010
7,A6,2024-10-01,Local,ksar el-kebir,Centre,local commercial,louer,3000,0,1,1,0,1995
8,A7,2024-02-29,Bureau,sale,Tabriquet,Bureau,rent,8120,160,2,1,4,2020
9,A8,2024-12-31,Villa de luxe,FEZ,Atlas,Villa,Vente,90000000,200,4,3,0,2015
10,A9,2024-05-05,Terrain nu,sale,Tabriquet,Terrain,Vente,,120,2,1,0,2001
11,A10,2024-06-06,A voir vite villa,sale,Tabriquet,,Vente,900000,100,3,1,1,2002
"""

EXPECTED = """annonce_id,date_publication,ville,quartier,type_bien,transaction,prix,surface,nb_chambres,nb_salles_bain,etage,annee_construction,prix_par_m2,age_estime,categorie_prix,cat_surface
A1,2024-01-10,Casablanca,Maarif,Appartement,Vente,500000.0,80.0,2,1,2,2000,6250.0,26,Moyen,Petit
A2,2024-03-31,Casablanca,Anfa,Appartement,Vente,499999.0,80.0,2,2,3,2005,6249.99,21,Économique,Petit
A3,2024-12-31,Casablanca,Anfa,Appartement,Vente,50000.0,81.0,2,2,2,2002,617.28,24,Économique,Moyen
A4,2024-04-01,Casablanca,,Villa,Location,49999.0,150.0,4,2,0,2002,333.33,24,Luxe,Moyen
A5,2024-07-15,Fès,Atlas,Villa,Vente,1500000.0,151.0,3,3,1,2010,9933.77,16,Haut standing,Grand
A6,2024-10-01,Ksar El-Kebir,Centre,Local commercial,Location,3000.0,0.0,1,1,0,1995,,31,Moyen,
A7,2024-02-29,Salé,Tabriquet,Bureau,Location,8120.0,160.0,2,1,4,2020,50.75,6,Haut standing,Grand
A10,2024-06-06,Salé,Tabriquet,,Vente,900000.0,100.0,3,1,1,2002,9000.0,24,Moyen,Moyen
"""


def _feed(spark):
    rows = list(csv.DictReader(io.StringIO(FEED)))
    cols = list(rows[0])
    data = [tuple(int(r[c]) if c == "_row_id" else r[c] for c in cols) for r in rows]
    schema = ", ".join(f"{c} {'bigint' if c == '_row_id' else 'string'}" for c in cols)
    return spark.createDataFrame(data, schema)


def _text(v):
    if v is None:
        return ""
    return v.isoformat() if hasattr(v, "isoformat") else str(v)


@pytest.fixture(scope="module")
def cleaned(spark):
    ws = Workspace.from_session(spark, "tests", "golden")
    return ws.materialize(L.clean_listings(_feed(spark), ws), "cleaned")


def test_cleaned_rows(cleaned):
    expected = list(csv.DictReader(io.StringIO(EXPECTED)))
    cols = list(expected[0])
    got = sorted(
        ({c: _text(r[c]) for c in cols} for r in cleaned.select(*cols).collect()), key=lambda r: r["annonce_id"]
    )
    assert got == sorted(expected, key=lambda r: r["annonce_id"])


def test_star(spark, cleaned):
    ws = Workspace.from_session(spark, "tests", "golden_star")
    star = L.build_star(cleaned, ws)
    counts = {k: v.count() for k, v in star.tables().items()}
    assert counts == {
        "dim_date": 7,
        "dim_localisation": 6,
        "dim_bien": 7,
        "dim_transaction": 2,
        "dim_prix": 4,
        "fait_annonce": 7,
        "rejects": 1,
    }
    assert [r["reasons"] for r in star.rejects.collect()] == [["type_bien"]]
    ids = {r["annonce_id"]: r["bien_id"] for r in star.fait_annonce.collect()}
    # Same type, area and bedrooms, different floor: two property members.
    assert ids["A1"] != ids["A2"]
