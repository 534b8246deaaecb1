"""Reference SQL (DuckDB dialect) for the jobs that keep a warehouse right over time.

Repair of a stored star, price updates and price histories, over tables
registered as views under their own names.
"""

from __future__ import annotations

from immostar.plans import listings_sql as LS
from immostar.plans import rules as R
from immostar.plans import warehouse_sql as WS

_CONTENT = ", ".join(f'"{c}"' for c in (*R.LISTING_COLUMNS, "recu_le"))
# Posts with a listing id and a price of 0 or more, exact copies counted once.
_POSTS = (
    f"SELECT annonce_id, recu_le, min(_row_id) AS _row_id, {LS.num('prix')} AS p FROM annonces_raw "
    f"WHERE {LS.nz('annonce_id')} IS NOT NULL AND {LS.num('prix')} >= 0 GROUP BY {_CONTENT}"
)

LISTING_PRICE_HISTORY_SQL = (
    f"WITH posts AS ({_POSTS}), marked AS (SELECT *, lag(p) OVER w AS q, row_number() OVER w AS rn FROM posts "
    "WINDOW w AS (PARTITION BY annonce_id ORDER BY recu_le, _row_id)), "
    "starts AS (SELECT * FROM marked WHERE rn = 1 OR p <> q) "
    "SELECT annonce_id, CAST(row_number() OVER w AS INTEGER) AS version, p AS prix, p - lag(p) OVER w AS change, "
    "recu_le AS valid_from, lead(recu_le) OVER w AS valid_to FROM starts WINDOW w AS (PARTITION BY annonce_id ORDER BY recu_le, _row_id)"
)

UPDATE_WAREHOUSE_PRICES_SQL = (
    f"WITH posts AS ({_POSTS}), q AS (SELECT quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.75) AS q3 FROM "
    f"(SELECT {LS.num('prix')} AS p FROM annonces_raw)), "
    "latest AS (SELECT annonce_id, p FROM (SELECT *, row_number() OVER (PARTITION BY annonce_id ORDER BY recu_le DESC, _row_id DESC) AS rn "
    f"FROM posts, q WHERE p BETWEEN q1 - {R.IQR_FACTOR} * (q3 - q1) AND q3 + {R.IQR_FACTOR} * (q3 - q1)) WHERE rn = 1), "
    "wide AS (SELECT f.*, l.p, b.surface, t.type_transaction FROM dw_annonce f LEFT JOIN latest l ON f.annonce_id = l.annonce_id "
    "LEFT JOIN dw_bien b ON f.bien_id = b.bien_id LEFT JOIN dw_transaction t ON f.transaction_id = t.transaction_id) "
    "SELECT annonce_id, date_id, localisation_id, bien_id, transaction_id, "
    f"CASE WHEN p IS NULL THEN prix_id ELSE (SELECT min(d.prix_id) FROM dw_prix d WHERE d.categorie_prix = {LS.tier('p', 'type_transaction')}) END AS prix_id, "
    f"coalesce(p, prix) AS prix, CASE WHEN p IS NULL THEN prix_m2 ELSE {LS.per_m2('p', 'surface')} END AS prix_m2 FROM wide"
)


def _members(name: str, source: str, id_col: str, attrs) -> str:
    """Old id -> surviving id of one dimension."""
    return f"{name} AS (SELECT {id_col} AS old, min({id_col}) OVER (PARTITION BY {', '.join(attrs)}) AS new FROM {source})"


_CITY = LS.nz(LS.city(LS.nz("ville")))
REPAIR_WAREHOUSE_SQL = (
    "WITH "
    + ", ".join(
        [
            _members("md", "(SELECT date_id, min(date_publication) AS date_publication FROM dw_date GROUP BY date_id)", "date_id", ["date_publication"]),
            _members("ml", f"(SELECT localisation_id, {_CITY} AS v, quartier FROM dw_localisation WHERE {_CITY} IS NOT NULL)", "localisation_id", ["v", "quartier"]),
            _members("mb", "(SELECT * FROM dw_bien WHERE type_bien IS NOT NULL)", "bien_id", R.PROPERTY_ATTRS),
            _members("mt", "dw_transaction", "transaction_id", ["type_transaction"]),
            _members("mp", "dw_prix", "prix_id", ["categorie_prix"]),
        ]
    )
    + ", moved AS (SELECT DISTINCT f.annonce_id, md.new AS date_id, ml.new AS localisation_id, mb.new AS bien_id, "
    "mt.new AS transaction_id, mp.new AS prix_id, f.prix, f.prix_m2 FROM dw_annonce f JOIN md ON f.date_id = md.old "
    "JOIN ml ON f.localisation_id = ml.old JOIN mb ON f.bien_id = mb.old JOIN mt ON f.transaction_id = mt.old "
    "JOIN mp ON f.prix_id = mp.old WHERE f.annonce_id IS NOT NULL AND f.prix >= 0) "
    "SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY annonce_id) AS n FROM moved) WHERE n = 1"
)

# The flat view over the star of the feed, built table by table, against that of the stored one.
_VIEW = ("date_publication", "annee", "mois", "trimestre", "ville", "quartier", *R.PROPERTY_ATTRS, "type_transaction", "categorie_prix", "prix", "prix_m2")
_LOADED = (
    "SELECT f.annonce_id, d.date_publication, d.annee, d.mois, d.trimestre, l.ville, l.quartier, "
    + ", ".join(f"b.{a}" for a in R.PROPERTY_ATTRS)
    + ", t.type_transaction, p.categorie_prix, f.prix, f.prix_m2 FROM fact f JOIN dim_date d USING (date_id) "
    "JOIN dim_localisation l USING (localisation_id) JOIN dim_bien b USING (bien_id) "
    "JOIN dim_transaction t USING (transaction_id) JOIN dim_prix p USING (prix_id)"
)
RECONCILE_WAREHOUSE_SQL = (
    f"WITH {LS.STAR_CTES}, loaded AS ({_LOADED}), stored AS ({WS.STAR_FLAT_VIEW_SQL}), "
    "sizes AS (SELECT annonce_id, count(*) AS facts FROM stored GROUP BY ALL), "
    "alone AS (SELECT s.* FROM stored s JOIN sizes z ON s.annonce_id = z.annonce_id WHERE z.facts = 1), "
    "found AS (SELECT coalesce(z.annonce_id, f.annonce_id) AS annonce_id, coalesce(z.facts, 0) AS facts, f.annonce_id IS NOT NULL AS fed, "
    "CASE WHEN f.annonce_id IS NULL OR s.annonce_id IS NULL THEN [] ELSE list_filter(["
    + ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in _VIEW)
    + "], lambda x: x IS NOT NULL) END AS differences FROM sizes z FULL JOIN loaded f ON z.annonce_id = f.annonce_id "
    "LEFT JOIN alone s ON s.annonce_id = z.annonce_id) "
    "SELECT annonce_id, CASE WHEN facts = 0 THEN 'missing' WHEN NOT fed THEN 'surplus' WHEN facts > 1 THEN 'ambiguous' "
    "WHEN len(differences) > 0 THEN 'different' ELSE 'equal' END AS status, facts, differences FROM found"
)

_ATTRIBUTES = R.LISTING_COLUMNS[1:]


def _known(c: str) -> str:
    return f"({LS.num(c) if c in R.NUMERIC_COLUMNS else LS.nz(chr(34) + c + chr(34))} IS NOT NULL)"


CONSOLIDATE_LISTINGS_SQL = (
    "WITH merged AS (SELECT annonce_id, "
    + ", ".join(f'first("{c}" ORDER BY recu_le DESC, _row_id DESC) FILTER (WHERE {_known(c)}) AS "{c}"' for c in _ATTRIBUTES)
    + f", count(DISTINCT row({_CONTENT})) AS posts, min(recu_le) AS first_seen, max(recu_le) AS last_seen, "
    "first(" + " + ".join(f"{_known(c)}::INTEGER" for c in _ATTRIBUTES) + " ORDER BY _row_id) AS k "
    f"FROM annonces_raw WHERE {LS.nz('annonce_id')} IS NOT NULL GROUP BY annonce_id) "
    "SELECT * EXCLUDE (k), CAST(" + " + ".join(f'("{c}" IS NOT NULL)::INTEGER' for c in _ATTRIBUTES) + " - k AS INTEGER) AS recovered FROM merged"
)

_WATCHED_TEXT = ("ville", "quartier", "type_bien", "transaction")


def _watched(c: str) -> str:
    number = LS.num(c) if c in R.NUMERIC_COLUMNS else "NULL::DOUBLE"
    label = "NULL" if c in R.NUMERIC_COLUMNS else LS.nz(f'"{c}"')
    return (
        f"SELECT strftime(recu_le AT TIME ZONE 'UTC', '%Y-%m') AS delivery, '{c}' AS column_name, {label} AS label, {number} AS x, "
        f"{LS.nz(chr(34) + c + chr(34))} IS NULL AS gone FROM annonces_raw"
    )


# Shares are taken over all values that either delivery holds.
DELIVERY_DRIFT_SQL = (
    "WITH seen AS (" + " UNION ALL ".join(_watched(c) for c in (*_WATCHED_TEXT, *R.NUMERIC_COLUMNS)) + "), "
    "totals AS (SELECT *, lag(delivery) OVER w AS previous, lag(usable) OVER w AS usable_before FROM (SELECT delivery, column_name, count(*) AS row_count, "
    "count(*) FILTER (WHERE gone) AS missing, count(*) FILTER (WHERE NOT gone AND label IS NULL AND x IS NULL) AS unreadable, "
    "count(coalesce(label, CAST(x AS VARCHAR))) AS usable FROM seen GROUP BY ALL) WINDOW w AS (PARTITION BY column_name ORDER BY delivery)), "
    "counts AS (SELECT delivery, column_name, label, x, count(*) AS n FROM seen WHERE label IS NOT NULL OR x IS NOT NULL GROUP BY ALL), "
    "held AS (SELECT t.delivery, t.column_name, t.usable, t.usable_before, v.label, v.x, coalesce(a.n, 0) AS a, coalesce(b.n, 0) AS b FROM totals t "
    "JOIN (SELECT DISTINCT column_name, label, x FROM counts) v ON t.column_name = v.column_name "
    "LEFT JOIN counts a ON a.column_name = t.column_name AND a.delivery = t.delivery AND a.label IS NOT DISTINCT FROM v.label AND a.x IS NOT DISTINCT FROM v.x "
    "LEFT JOIN counts b ON b.column_name = t.column_name AND b.delivery = t.previous AND b.label IS NOT DISTINCT FROM v.label AND b.x IS NOT DISTINCT FROM v.x "
    "WHERE t.usable > 0 AND t.usable_before > 0), "
    "upto AS (SELECT *, sum(a) OVER w AS a_upto, sum(b) OVER w AS b_upto FROM held WINDOW w AS (PARTITION BY delivery, column_name ORDER BY x)), "
    "shifts AS (SELECT delivery, column_name, CASE WHEN max(label) IS NOT NULL THEN sum(abs(a / usable - b / usable_before)) / 2 "
    "ELSE max(abs(a_upto / usable - b_upto / usable_before)) END AS shift FROM upto GROUP BY ALL) "
    "SELECT delivery, column_name, row_count, missing, unreadable, shift FROM totals LEFT JOIN shifts USING (delivery, column_name)"
)
