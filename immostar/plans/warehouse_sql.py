"""Reference SQL (DuckDB dialect) for the checks and reports over an existing star.

Tables are registered as views under their stored names (``dw_annonce``,
``dw_date`` ...). Used to check the distributed versions.
"""

from __future__ import annotations

from immostar.plans import rules as R
from immostar.plans.listings_sql import checks_sql

_KEYS = R.FACT_KEYS

CHECK_NULL_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS key_column, CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_count FROM dw_annonce" for k in _KEYS
)
CHECK_INVALID_MEASURE_SQL = "SELECT CAST(count(*) FILTER (WHERE prix IS NULL OR prix < 0) AS BIGINT) AS violations FROM dw_annonce"
CHECK_DUPLICATE_KEYS_SQL = "SELECT CAST(count(*) - count(DISTINCT date_id) AS BIGINT) AS violations FROM dw_date"
CHECK_NULL_ATTRIBUTE_SQL = "SELECT CAST(count(*) FILTER (WHERE ville IS NULL) AS BIGINT) AS violations FROM dw_localisation"
WAREHOUSE_QUALITY_REPORT_SQL = checks_sql("dw_annonce", "dw_date", "dw_localisation")

_REQ = ("annonce_id", *_KEYS, "prix")
ENFORCE_NOT_NULL_SQL = (
    "SELECT * FROM (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REQ)
    + "], lambda x: x IS NOT NULL) AS reasons FROM dw_annonce) WHERE len(reasons) > 0"
)
_PK = [
    ("dw_annonce", "annonce_id"),
    ("dw_date", "date_id"),
    ("dw_localisation", "localisation_id"),
    ("dw_bien", "bien_id"),
    ("dw_transaction", "transaction_id"),
    ("dw_prix", "prix_id"),
]
ENFORCE_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in _PK
)
_FK = [
    ("date_id", "dw_date"),
    ("localisation_id", "dw_localisation"),
    ("bien_id", "dw_bien"),
    ("transaction_id", "dw_transaction"),
    ("prix_id", "dw_prix"),
]
_ORPHANS = (
    "list_filter(["
    + ", ".join(f"CASE WHEN f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL) THEN '{k}' END" for k, t in _FK)
    + "], lambda x: x IS NOT NULL)"
)
ENFORCE_FOREIGN_KEYS_SQL = f"SELECT * FROM (SELECT f.*, {_ORPHANS} AS missing_keys FROM dw_annonce f) WHERE len(missing_keys) > 0"
VALIDATE_WAREHOUSE_FACTS_SQL = (
    f"SELECT * EXCLUDE (o, n) FROM (SELECT f.*, {_ORPHANS} AS o, count(*) OVER (PARTITION BY annonce_id) AS n FROM dw_annonce f) "
    "WHERE len(o) = 0 AND n = 1 AND " + " AND ".join(f"{c} IS NOT NULL" for c in _REQ)
)
TABLE_SCAN_SQL = "SELECT bien_id, type_bien, surface, nb_chambres FROM dw_bien"

KPI_OVERVIEW_SQL = (
    "WITH j AS (SELECT f.prix, t.type_transaction, b.surface FROM dw_annonce f "
    "LEFT JOIN dw_transaction t ON f.transaction_id = t.transaction_id LEFT JOIN dw_bien b ON f.bien_id = b.bien_id) "
    "SELECT type_transaction, false AS is_total, count(*) AS listings, avg(prix) AS mean_price, avg(surface) AS mean_area "
    "FROM j WHERE type_transaction IS NOT NULL GROUP BY type_transaction "
    "UNION ALL SELECT NULL, true, count(*), avg(prix), avg(surface) FROM j"
)
_LOCATED = "SELECT f.*, l.ville, l.quartier FROM dw_annonce f JOIN dw_localisation l ON f.localisation_id = l.localisation_id"
LISTINGS_BY_CITY_SQL = (
    f"WITH j AS ({_LOCATED}), n AS (SELECT count(*) AS total FROM j) "
    "SELECT 'city' AS level, ville, NULL AS quartier, count(*) AS listings, count(*) / (SELECT total FROM n) AS share FROM j GROUP BY ville "
    "UNION ALL SELECT 'district', ville, quartier, count(*), count(*) / (SELECT total FROM n) FROM j GROUP BY ville, quartier"
)
LISTINGS_BY_REGION_SQL = (
    f"WITH j AS ({_LOCATED}) SELECT r.region, count(*) AS listings, count(*) / (SELECT count(*) FROM j) AS share "
    "FROM j LEFT JOIN villes_regions r ON j.ville = r.ville GROUP BY r.region"
)
PRICE_DISTRIBUTION_SQL = (
    "SELECT t.type_transaction, p.categorie_prix, "
    "CAST(floor(f.prix / CASE WHEN t.type_transaction = 'Vente' THEN 100000 ELSE 1000 END) "
    "* CASE WHEN t.type_transaction = 'Vente' THEN 100000 ELSE 1000 END AS DOUBLE) AS bucket_start, count(*) AS listings "
    "FROM dw_annonce f JOIN dw_transaction t ON f.transaction_id = t.transaction_id JOIN dw_prix p ON f.prix_id = p.prix_id "
    "WHERE f.prix IS NOT NULL GROUP BY ALL"
)
_EARLIEST = (
    "SELECT date_id, date_publication, annee, mois, trimestre FROM (SELECT *, row_number() OVER "
    "(PARTITION BY date_id ORDER BY date_publication) AS rn FROM dw_date) WHERE rn = 1"
)
PRICE_TREND_SQL = (
    f"WITH d AS ({_EARLIEST}), m AS (SELECT t.type_transaction, d.annee, d.mois, count(*) AS listings, avg(f.prix) AS mean_price "
    "FROM dw_annonce f JOIN d ON f.date_id = d.date_id JOIN dw_transaction t ON f.transaction_id = t.transaction_id GROUP BY ALL) "
    "SELECT *, mean_price - lag(mean_price) OVER (PARTITION BY type_transaction ORDER BY annee, mois) AS change FROM m"
)
PRICE_PER_M2_BY_CITY_SQL = (
    f"WITH j AS ({_LOCATED}) SELECT j.ville, t.type_transaction, count(*) AS listings, count(j.prix_m2) AS priced, "
    "avg(j.prix_m2) AS mean_price_m2 FROM j JOIN dw_transaction t ON j.transaction_id = t.transaction_id GROUP BY ALL"
)
PROPERTY_TYPE_MIX_SQL = (
    "WITH j AS (SELECT b.type_bien FROM dw_annonce f JOIN dw_bien b ON f.bien_id = b.bien_id) "
    "SELECT type_bien, count(*) AS listings, count(*) / (SELECT count(*) FROM j) AS share FROM j GROUP BY type_bien"
)
LISTING_TREND_SQL = (
    f"WITH j AS (SELECT d.* FROM dw_annonce f JOIN ({_EARLIEST}) d ON f.date_id = d.date_id) "
    "SELECT 'year' AS level, annee, NULL::INTEGER AS trimestre, NULL::INTEGER AS mois, count(*) AS listings FROM j GROUP BY annee "
    "UNION ALL SELECT 'quarter', annee, trimestre, NULL, count(*) FROM j GROUP BY annee, trimestre "
    "UNION ALL SELECT 'month', annee, trimestre, mois, count(*) FROM j GROUP BY annee, trimestre, mois"
)
STAR_FLAT_VIEW_SQL = (
    f"SELECT f.annonce_id, d.date_publication, d.annee, d.mois, d.trimestre, l.ville, l.quartier, "
    + ", ".join(f"b.{a}" for a in R.PROPERTY_ATTRS)
    + ", t.type_transaction, p.categorie_prix, f.prix, f.prix_m2 FROM dw_annonce f "
    f"LEFT JOIN ({_EARLIEST}) d ON f.date_id = d.date_id "
    "LEFT JOIN dw_localisation l ON f.localisation_id = l.localisation_id LEFT JOIN dw_bien b ON f.bien_id = b.bien_id "
    "LEFT JOIN dw_transaction t ON f.transaction_id = t.transaction_id LEFT JOIN dw_prix p ON f.prix_id = p.prix_id"
)
PRICE_PER_M2_BY_REGION_SQL = (
    f"WITH j AS ({_LOCATED}) SELECT r.region, t.type_transaction, count(*) AS listings, count(j.prix_m2) AS priced, "
    "avg(j.prix_m2) AS mean_price_m2 FROM j LEFT JOIN villes_regions r ON j.ville = r.ville "
    "JOIN dw_transaction t ON j.transaction_id = t.transaction_id GROUP BY ALL"
)
