"""Reference SQL (DuckDB dialect) for the listing jobs, used to check them.

Each constant is a complete query over tables registered as views under their
own names (``annonces_raw`` ...). They restate the rules in plain SQL with
ordered windows and full sorts, the way a single machine would compute them,
so they are independent of the distributed plans they check. Fragments are
assembled from the same rule constants, so a changed synonym or threshold
changes both sides.
"""

from __future__ import annotations

from immostar.functions.numeric import NUMBER_PATTERN
from immostar.functions.tokens import MISSING_TOKENS
from immostar.plans import rules as R


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = "(" + ", ".join(_q(t) for t in MISSING_TOKENS) + ")"
_WS = r"[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\p{Z}]"


def nz(c: str) -> str:
    return f"(CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def num(c: str) -> str:
    s = strip(nz(c))
    return f"(CASE WHEN regexp_matches({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END)"


def mapped(c: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"(CASE {c} {whens} ELSE {c} END)"


def title(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '')"
    )


def cap(c: str) -> str:
    return f"(upper(substring({c}, 1, 1)) || lower(substring({c}, 2)))"


def city(c: str) -> str:
    return title(mapped(f"lower({strip(c)})", R.CITY_SYNONYMS))


def ptype(c: str) -> str:
    return cap(mapped(f"lower({strip(c)})", R.TYPE_SYNONYMS))


def trans(c: str) -> str:
    return cap(mapped(f"lower({strip(c)})", R.TRANSACTION_SYNONYMS))


def rint_int(c: str) -> str:
    return f"TRY_CAST(round_even({c}, 0) AS INTEGER)"


def per_m2(p: str, s: str) -> str:
    return f"(round_even({p} / NULLIF({s}, 0) * 100, 0) / 100)"


def tier(p: str, t: str) -> str:
    def scale(bounds):
        whens = " ".join(f"WHEN {p} < {b} THEN {_q(lab)}" for b, lab in bounds)
        return f"CASE {whens} ELSE {_q(R.TOP_TIER)} END"

    return f"(CASE WHEN {p} IS NULL THEN NULL WHEN {t} = {_q(R.SALE)} THEN {scale(R.SALE_TIERS)} ELSE {scale(R.RENTAL_TIERS)} END)"


def band(s: str) -> str:
    e, lab = R.AREA_EDGES, R.AREA_LABELS
    whens = " ".join(f"WHEN {s} > {lo} AND {s} <= {hi} THEN {_q(x)}" for lo, hi, x in zip(e[:-1], e[1:], lab))
    return f"(CASE {whens} END)"


def keyword_type(t: str, titre: str) -> str:
    head = f"array_to_string(list_slice(string_split_regex(lower({strip(titre)}), '{_WS}+'), 1, {R.TITLE_WORDS}), ' ')"
    whens = " ".join(f"WHEN {head} LIKE {_q('%' + k + '%')} THEN {_q(v)}" for k, v in R.TYPE_KEYWORDS)
    return f"coalesce({t}, CASE {whens} END)"


def parse_day(c: str) -> str:
    return f"CAST({strip(nz(c))} AS DATE)"


_TEXT = ("annonce_id", "date_publication", "titre", "ville", "quartier", "type_bien", "transaction")

# The feed with missing tokens as null and the six numeric columns parsed.
FEED_CTE = "feed AS (SELECT _row_id, " + ", ".join(
    [f'{nz(c)} AS "{c}"' for c in _TEXT] + [f"{num(c)} AS {c}" for c in R.NUMERIC_COLUMNS] + ["recu_le"]
) + " FROM annonces_raw)"

DEDUP_CTE = (
    "dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY annonce_id ORDER BY _row_id) AS rn FROM feed) WHERE rn = 1)"
)

_MODE = (
    "modes AS (SELECT ville, quartier AS mode_q FROM (SELECT ville, quartier, row_number() OVER "
    "(PARTITION BY ville ORDER BY count(*) DESC, quartier) AS rn FROM {src} "
    "WHERE ville IS NOT NULL AND quartier IS NOT NULL GROUP BY ville, quartier) WHERE rn = 1)"
)

# Cleaning, step by step, as the cleaned-listings rules state it.
CLEANED_CTES = ", ".join(
    [
        FEED_CTE,
        DEDUP_CTE,
        f"dated AS (SELECT * REPLACE ({parse_day('date_publication')} AS date_publication) FROM dedup)",
        "d1 AS (SELECT * REPLACE (coalesce(date_publication, (SELECT max(date_publication) FROM dated)) AS date_publication) FROM dated)",
        _MODE.format(src="d1"),
        "d2 AS (SELECT d1.* REPLACE (coalesce(d1.quartier, m.mode_q) AS quartier) FROM d1 LEFT JOIN modes m ON d1.ville = m.ville)",
        f"d3 AS (SELECT * REPLACE ({keyword_type('type_bien', 'titre')} AS type_bien, "
        f"coalesce(\"transaction\", CASE WHEN prix >= {R.SALE_THRESHOLD} THEN {_q(R.SALE)} ELSE {_q(R.RENTAL)} END) AS \"transaction\") FROM d2)",
        "tmed AS (SELECT type_bien, median(nb_chambres) AS m1, median(nb_salles_bain) AS m2, median(etage) AS m3 "
        "FROM d3 WHERE type_bien IS NOT NULL GROUP BY type_bien)",
        "d4 AS (SELECT d3.* REPLACE (coalesce(d3.nb_chambres, t.m1) AS nb_chambres, coalesce(d3.nb_salles_bain, t.m2) AS nb_salles_bain, "
        "coalesce(d3.etage, t.m3) AS etage) FROM d3 LEFT JOIN tmed t ON d3.type_bien = t.type_bien)",
        "cmed AS (SELECT ville, median(annee_construction) AS my FROM d4 WHERE ville IS NOT NULL GROUP BY ville)",
        "d5 AS (SELECT d4.* REPLACE (coalesce(d4.annee_construction, c.my) AS annee_construction) FROM d4 LEFT JOIN cmed c ON d4.ville = c.ville)",
        "d6 AS (SELECT * REPLACE (coalesce(annee_construction, (SELECT median(annee_construction) FROM d5)) AS annee_construction) FROM d5)",
        "q AS (SELECT "
        + ", ".join(
            f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in R.FENCE_COLUMNS
        )
        + " FROM d6)",
        "kept AS (SELECT d6.* FROM d6, q WHERE "
        + " AND ".join(
            f"{c} BETWEEN {c}_q1 - {R.IQR_FACTOR} * ({c}_q3 - {c}_q1) AND {c}_q3 + {R.IQR_FACTOR} * ({c}_q3 - {c}_q1)"
            for c in R.FENCE_COLUMNS
        )
        + ")",
        "cleaned AS (SELECT _row_id, annonce_id, date_publication, titre, "
        f"{city('ville')} AS ville, quartier, {ptype('type_bien')} AS type_bien, {trans('\"transaction\"')} AS \"transaction\", "
        f"prix, surface, {rint_int('nb_chambres')} AS nb_chambres, {rint_int('nb_salles_bain')} AS nb_salles_bain, "
        f"{rint_int('etage')} AS etage, {rint_int('annee_construction')} AS annee_construction, recu_le, "
        f"{per_m2('prix', 'surface')} AS prix_par_m2, {R.REFERENCE_YEAR} - {rint_int('annee_construction')} AS age_estime, "
        f"{tier('prix', trans('\"transaction\"'))} AS categorie_prix, {band('surface')} AS cat_surface, "
        "CAST(year(date_publication) AS INTEGER) AS annee, CAST(month(date_publication) AS INTEGER) AS mois, "
        "CAST(quarter(date_publication) AS INTEGER) AS trimestre FROM kept)",
    ]
)

_REQUIRED = " AND ".join(f'"{c}" IS NOT NULL' for c in R.STAR_REQUIRED)

STAR_CTES = ", ".join(
    [
        CLEANED_CTES,
        f"accepted AS (SELECT * FROM cleaned WHERE {_REQUIRED})",
        "dim_date AS (SELECT row_number() OVER (ORDER BY date_publication) AS date_id, * FROM "
        "(SELECT DISTINCT date_publication, annee, mois, trimestre FROM accepted))",
        "dim_localisation AS (SELECT row_number() OVER (ORDER BY ville, quartier NULLS LAST) AS localisation_id, * FROM "
        "(SELECT DISTINCT ville, quartier FROM accepted))",
        "dim_bien AS (SELECT row_number() OVER (ORDER BY "
        + ", ".join(f"{a} NULLS LAST" for a in R.PROPERTY_ATTRS)
        + ") AS bien_id, * FROM (SELECT DISTINCT "
        + ", ".join(R.PROPERTY_ATTRS)
        + " FROM accepted))",
        "dim_transaction AS (SELECT row_number() OVER (ORDER BY type_transaction) AS transaction_id, * FROM "
        '(SELECT DISTINCT "transaction" AS type_transaction FROM accepted))',
        "dim_prix AS (SELECT row_number() OVER (ORDER BY categorie_prix) AS prix_id, * FROM "
        "(SELECT DISTINCT categorie_prix FROM accepted))",
        "fact AS (SELECT a._row_id, a.annonce_id, d.date_id, l.localisation_id, b.bien_id, t.transaction_id, p.prix_id, "
        "a.prix, a.prix_par_m2 AS prix_m2 FROM accepted a "
        "LEFT JOIN dim_date d ON a.date_publication = d.date_publication "
        "LEFT JOIN dim_localisation l ON a.ville = l.ville AND a.quartier IS NOT DISTINCT FROM l.quartier "
        "LEFT JOIN dim_bien b ON "
        + " AND ".join(f"a.{x} IS NOT DISTINCT FROM b.{x}" for x in R.PROPERTY_ATTRS)
        + ' LEFT JOIN dim_transaction t ON a."transaction" = t.type_transaction '
        "LEFT JOIN dim_prix p ON a.categorie_prix = p.categorie_prix)",
        "rejects AS (SELECT _row_id, annonce_id, list_filter(["
        + ", ".join(f"CASE WHEN \"{c}\" IS NULL THEN {_q(c)} END" for c in R.STAR_REQUIRED)
        + f"], lambda x: x IS NOT NULL) AS reasons FROM cleaned WHERE NOT ({_REQUIRED}))",
    ]
)


def checks_sql(fact: str, dim_date: str, dim_loc: str) -> str:
    L = R.CHECK_LABELS
    parts = [
        f"SELECT {_q(L[k])} AS check_name, count(*) FILTER (WHERE {k} IS NULL) AS violations FROM {fact}" for k in R.FACT_KEYS
    ]
    parts.append(f"SELECT {_q(L['prix'])}, count(*) FILTER (WHERE prix IS NULL OR prix < 0) FROM {fact}")
    parts.append(f"SELECT {_q(L['dim_date'])}, count(*) - count(DISTINCT date_id) FROM {dim_date}")
    parts.append(f"SELECT {_q(L['dim_localisation'])}, count(*) FILTER (WHERE ville IS NULL) FROM {dim_loc}")
    return (
        "SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM ("
        + " UNION ALL ".join(parts)
        + ")"
    )


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes} {body}"


COERCE_NUMERIC_SQL = _with(FEED_CTE, "SELECT _row_id, " + ", ".join(R.NUMERIC_COLUMNS) + " FROM feed")
PARSE_DATE_SQL = f"SELECT _row_id, {parse_day('date_publication')} AS date_publication FROM annonces_raw"
STANDARDIZE_CITY_SQL = f"SELECT _row_id, {city(nz('ville'))} AS ville FROM annonces_raw"
STANDARDIZE_PROPERTY_TYPE_SQL = f"SELECT _row_id, {ptype(nz('type_bien'))} AS type_bien FROM annonces_raw"
STANDARDIZE_TRANSACTION_SQL = f"SELECT _row_id, {trans(nz(chr(34) + 'transaction' + chr(34)))} AS \"transaction\" FROM annonces_raw"
ROUND_TO_INT_SQL = _with(FEED_CTE, "SELECT _row_id, " + ", ".join(f"{rint_int(c)} AS {c}" for c in R.COUNT_COLUMNS) + " FROM feed")
PRICE_PER_AREA_SQL = _with(FEED_CTE, f"SELECT _row_id, {per_m2('prix', 'surface')} AS prix_par_m2 FROM feed")
AGE_FROM_YEAR_SQL = _with(FEED_CTE, f"SELECT _row_id, {R.REFERENCE_YEAR} - {rint_int('annee_construction')} AS age_estime FROM feed")
PRICE_TIER_SQL = _with(FEED_CTE, f"SELECT _row_id, {tier('prix', trans(chr(34) + 'transaction' + chr(34)))} AS categorie_prix FROM feed")
AREA_BAND_SQL = _with(FEED_CTE, f"SELECT _row_id, {band('surface')} AS cat_surface FROM feed")
DATE_PARTS_SQL = (
    f"SELECT _row_id, CAST(year(d) AS INTEGER) AS annee, CAST(month(d) AS INTEGER) AS mois, CAST(quarter(d) AS INTEGER) AS trimestre "
    f"FROM (SELECT _row_id, {parse_day('date_publication')} AS d FROM annonces_raw)"
)
DEDUP_FIRST_SQL = (
    f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {nz('annonce_id')} ORDER BY _row_id) AS rn "
    "FROM annonces_raw) WHERE rn = 1"
)
FLAG_DUPLICATES_SQL = (
    f"SELECT _row_id, row_number() OVER (PARTITION BY {nz('annonce_id')} ORDER BY _row_id) > 1 AS is_duplicate FROM annonces_raw"
)
FILL_LATEST_DATE_SQL = _with(
    FEED_CTE + ", " + DEDUP_CTE,
    f"SELECT _row_id, coalesce(d, max(d) OVER ()) AS date_publication FROM (SELECT _row_id, {parse_day('date_publication')} AS d FROM dedup)",
)
FILL_FORWARD_SQL = (
    "SELECT _row_id, last_value(d IGNORE NULLS) OVER (ORDER BY _row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    f"AS date_publication FROM (SELECT _row_id, {parse_day('date_publication')} AS d FROM annonces_raw)"
)
FILL_BACKWARD_SQL = (
    "SELECT _row_id, first_value(d IGNORE NULLS) OVER (ORDER BY _row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) "
    f"AS date_publication FROM (SELECT _row_id, {parse_day('date_publication')} AS d FROM annonces_raw)"
)
FILL_GROUP_MODE_SQL = _with(
    FEED_CTE + ", " + _MODE.format(src="feed"),
    "SELECT f._row_id, coalesce(f.quartier, m.mode_q) AS quartier FROM feed f LEFT JOIN modes m ON f.ville = m.ville",
)
FILL_FROM_KEYWORDS_SQL = _with(FEED_CTE, f"SELECT _row_id, {keyword_type('type_bien', 'titre')} AS type_bien FROM feed")
FILL_BY_THRESHOLD_SQL = _with(
    FEED_CTE,
    f'SELECT _row_id, coalesce("transaction", CASE WHEN prix >= {R.SALE_THRESHOLD} THEN {_q(R.SALE)} ELSE {_q(R.RENTAL)} END) '
    'AS "transaction" FROM feed',
)
FILL_GROUP_MEDIAN_SQL = _with(
    FEED_CTE
    + ", tmed AS (SELECT type_bien, median(nb_chambres) AS m1, median(nb_salles_bain) AS m2, median(etage) AS m3 FROM feed "
    "WHERE type_bien IS NOT NULL GROUP BY type_bien)",
    "SELECT f._row_id, coalesce(f.nb_chambres, t.m1) AS nb_chambres, coalesce(f.nb_salles_bain, t.m2) AS nb_salles_bain, "
    "coalesce(f.etage, t.m3) AS etage FROM feed f LEFT JOIN tmed t ON f.type_bien = t.type_bien",
)
FILL_MEDIAN_CASCADE_SQL = _with(
    FEED_CTE
    + ", cmed AS (SELECT ville, median(annee_construction) AS my FROM feed WHERE ville IS NOT NULL GROUP BY ville)"
    + ", first AS (SELECT f._row_id, coalesce(f.annee_construction, c.my) AS y FROM feed f LEFT JOIN cmed c ON f.ville = c.ville)",
    "SELECT _row_id, coalesce(y, (SELECT median(y) FROM first)) AS annee_construction FROM first",
)
_FENCES = (
    "q AS (SELECT "
    + ", ".join(f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in R.FENCE_COLUMNS)
    + " FROM feed)"
)


def _inside(c: str) -> str:
    return f"coalesce({c} BETWEEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AND {c}_q3 + 1.5 * ({c}_q3 - {c}_q1), false)"


IQR_FLAG_SQL = _with(
    FEED_CTE + ", " + _FENCES,
    "SELECT _row_id, " + ", ".join(f"{_inside(c)} AS {c}_ok" for c in R.FENCE_COLUMNS) + " FROM feed, q",
)
IQR_FILTER_SQL = _with(
    FEED_CTE + ", " + _FENCES,
    "SELECT _row_id, prix, surface, nb_chambres FROM feed, q WHERE " + " AND ".join(_inside(c) for c in R.FENCE_COLUMNS),
)
HEAD_ROWS_SQL = "SELECT * FROM annonces_raw ORDER BY _row_id LIMIT 5"
TAIL_ROWS_SQL = "SELECT * FROM annonces_raw ORDER BY _row_id DESC LIMIT 5"
_PROFILE_TYPES = {"_row_id": "bigint", "recu_le": "timestamp"}
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, {_q(c)} AS column_name, {_q(_PROFILE_TYPES.get(c, 'string'))} AS data_type, "
    f"CAST(count(*) FILTER (WHERE {nz(chr(34) + c + chr(34)) if c not in _PROFILE_TYPES else c} IS NOT NULL) AS BIGINT) AS non_null "
    "FROM annonces_raw"
    for i, c in enumerate(["_row_id", *R.LISTING_COLUMNS, "recu_le"], 1)
)
TABLE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count, 15 AS column_count FROM annonces_raw"
DESCRIBE_NUMERIC_SQL = _with(
    FEED_CTE,
    " UNION ALL ".join(
        f"SELECT {_q(c)} AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
        f"max({c}) AS max FROM feed"
        for c in R.NUMERIC_COLUMNS
    ),
)
DISTINCT_VALUES_SQL = _with(FEED_CTE, "SELECT etage, min(_row_id) AS first_row_id FROM feed GROUP BY etage")
VALUE_COUNTS_SQL = _with(
    FEED_CTE, "SELECT nb_salles_bain, count(*) AS row_count FROM feed WHERE nb_salles_bain IS NOT NULL GROUP BY nb_salles_bain"
)
TOP_FREQUENT_SQL = _with(
    FEED_CTE,
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, prix) AS INTEGER) AS rank, prix, count(*) AS row_count "
    "FROM feed WHERE prix IS NOT NULL GROUP BY prix ORDER BY rank LIMIT 20",
)
BOTTOM_VALUES_SQL = _with(FEED_CTE, "SELECT _row_id, surface FROM feed ORDER BY surface ASC NULLS FIRST, _row_id DESC LIMIT 30")
SORT_BY_DATE_SQL = (
    "SELECT _row_id, row_number() OVER (ORDER BY d ASC NULLS LAST, _row_id) AS position "
    f"FROM (SELECT _row_id, {parse_day('date_publication')} AS d FROM annonces_raw)"
)
SURROGATE_KEYS_SQL = "SELECT _row_id, row_number() OVER (ORDER BY recu_le, _row_id) AS seq FROM annonces_raw"
STAGE_RAW_SQL = "SELECT _row_id, " + ", ".join(f'{nz(chr(34) + c + chr(34))} AS "{c}"' for c in R.LISTING_COLUMNS) + ", recu_le FROM annonces_raw"

CLEAN_LISTINGS_SQL = _with(CLEANED_CTES, "SELECT * FROM cleaned")
DATE_TO_STRING_SQL = _with(CLEANED_CTES, "SELECT _row_id, strftime(date_publication, '%Y-%m-%d') AS date_text FROM cleaned")
SELECT_RENAME_SQL = _with(
    CLEANED_CTES, 'SELECT _row_id, annonce_id, "transaction" AS type_transaction, prix, prix_par_m2 AS prix_m2 FROM cleaned'
)
STAR_REJECTS_SQL = _with(STAR_CTES, "SELECT * FROM rejects")
DIM_DATE_SQL = _with(STAR_CTES, "SELECT * FROM dim_date")
DIM_LOCATION_SQL = _with(STAR_CTES, "SELECT * FROM dim_localisation")
DIM_PROPERTY_SQL = _with(STAR_CTES, "SELECT * FROM dim_bien")
DIM_TRANSACTION_SQL = _with(STAR_CTES, "SELECT * FROM dim_transaction")
DIM_PRICE_TIER_SQL = _with(STAR_CTES, "SELECT * FROM dim_prix")
LOOKUP_SINGLE_KEY_SQL = _with(STAR_CTES, "SELECT _row_id, annonce_id, date_id, prix_id FROM fact")
LOOKUP_NULL_SAFE_SQL = _with(STAR_CTES, "SELECT _row_id, annonce_id, localisation_id FROM fact")
LOOKUP_PROPERTY_SQL = _with(STAR_CTES, "SELECT _row_id, annonce_id, bien_id FROM fact")
LOOKUP_RENAMED_KEY_SQL = _with(STAR_CTES, "SELECT _row_id, annonce_id, transaction_id FROM fact")
BUILD_FACT_SQL = _with(STAR_CTES, "SELECT * EXCLUDE (_row_id) FROM fact")
_COUNTS = " UNION ALL ".join(
    f"SELECT {_q(n)} AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for n, t in [
        ("dim_date", "dim_date"),
        ("dim_localisation", "dim_localisation"),
        ("dim_bien", "dim_bien"),
        ("dim_transaction", "dim_transaction"),
        ("dim_prix", "dim_prix"),
        ("fait_annonce", "fact"),
    ]
)
STAR_TABLE_COUNTS_SQL = _with(STAR_CTES, _COUNTS)
BUILD_STAR_SQL = _with(STAR_CTES, _COUNTS + " UNION ALL SELECT 'rejects', CAST(count(*) AS BIGINT) FROM rejects")
STAR_QUALITY_REPORT_SQL = _with(STAR_CTES, checks_sql("fact", "dim_date", "dim_localisation"))
ROW_COUNT_AUDIT_SQL = _with(
    STAR_CTES,
    "SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM annonces_raw "
    "UNION ALL SELECT 'deduplicated', count(*) FROM dedup "
    "UNION ALL SELECT 'outliers_removed', (SELECT count(*) FROM dedup) - (SELECT count(*) FROM cleaned) "
    "UNION ALL SELECT 'cleaned', count(*) FROM cleaned "
    "UNION ALL SELECT 'facts', count(*) FROM fact "
    "UNION ALL SELECT 'rejects', count(*) FROM rejects",
)
PRICE_PER_M2_QUICK_SQL = _with(
    FEED_CTE
    + ", "
    + DEDUP_CTE
    + f", t AS (SELECT * REPLACE (coalesce(\"transaction\", CASE WHEN prix >= {R.SALE_THRESHOLD} THEN {_q(R.SALE)} ELSE {_q(R.RENTAL)} END) "
    'AS "transaction") FROM dedup), '
    + _FENCES.replace("FROM feed", "FROM t"),
    f"SELECT {city('ville')} AS ville, {trans(chr(34) + 'transaction' + chr(34))} AS \"transaction\", count(*) AS listings, "
    f"avg({per_m2('prix', 'surface')}) AS mean_price_m2 FROM t, q WHERE "
    + " AND ".join(_inside(c) for c in R.FENCE_COLUMNS)
    + " GROUP BY ALL",
)
DUPLICATE_KINDS_SQL = (
    "WITH r AS (SELECT *, first_value(md5(CAST(struct_pack(annonce_id, date_publication, titre, ville, quartier, type_bien, "
    '"transaction", prix, surface, nb_chambres, nb_salles_bain, etage, annee_construction, recu_le) AS VARCHAR))) '
    f"OVER (PARTITION BY {nz('annonce_id')} ORDER BY _row_id) AS h0, "
    "md5(CAST(struct_pack(annonce_id, date_publication, titre, ville, quartier, type_bien, "
    '"transaction", prix, surface, nb_chambres, nb_salles_bain, etage, annee_construction, recu_le) AS VARCHAR)) AS h, '
    f"row_number() OVER (PARTITION BY {nz('annonce_id')} ORDER BY _row_id) AS rn FROM annonces_raw) "
    "SELECT 'exact_copy' AS kind, CAST(count(*) FILTER (WHERE rn > 1 AND h = h0) AS BIGINT) AS row_count FROM r "
    "UNION ALL SELECT 'repost', CAST(count(*) FILTER (WHERE rn > 1 AND h <> h0) AS BIGINT) FROM r"
)
REJECTS_BY_REASON_SQL = _with(
    STAR_CTES, "SELECT reason, count(*) AS row_count FROM (SELECT unnest(reasons) AS reason FROM rejects) GROUP BY reason"
)
ARRIVAL_DELAY_SQL = (
    "SELECT CAST(year(d) AS INTEGER) AS annee, CAST(month(d) AS INTEGER) AS mois, count(*) AS listings, "
    "avg(datediff('day', d, CAST(recu_le AS DATE))) AS mean_delay_days, "
    "count(*) FILTER (WHERE datediff('day', d, CAST(recu_le AS DATE)) > 30) AS late_listings "
    f"FROM (SELECT {parse_day('date_publication')} AS d, recu_le FROM ({DEDUP_FIRST_SQL})) GROUP BY ALL"
)
