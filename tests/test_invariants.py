"""Laws the jobs must keep, checked on small hand-made rows and on the odd tables.

Made-up rows are invented for the tests, including deliberately broken values.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from immostar import queries as Q
from immostar.functions.dates import parse_date
from immostar.functions.numeric import coerce_numeric
from immostar.functions.text import title_case
from immostar.operators.ordering import dense_positions, ordered_fill
from immostar.operators.outliers import quartiles
from immostar.operators.profiling import describe_numeric
from immostar.plans import listings as L
from immostar.plans.jobs import QualityGateError, gate_and_publish, incremental_load, publish_star
from immostar.sources.csv import read_csv, scan_listing_csv, write_csv
from immostar.sources.tables import StarStore, append_table, overwrite_table
from immostar.workspace import Workspace


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def ws_for(spark, name):
    return Workspace.from_session(spark, "tests", name).child(os.urandom(4).hex())


def test_coerce_numeric_cases(spark):
    texts = ["abc", "12d", "NaN", " 3.0 ", "1.2e6", "-1", "+5", ".5", "1e400", "1 200 000", "850,000", "-", " 42\t", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_numeric(F.col("t"))).collect()]
    assert got == [None, None, None, 3.0, 1200000.0, -1.0, 5.0, 0.5, None, None, None, None, 42.0, None]


def test_invalid_date_fails_the_job(spark):
    df = spark.createDataFrame([("2024-02-30",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_date(F.col("d"))).collect()


def test_labels(spark):
    df = spark.createDataFrame([(" ksar el-kebir ", "Local Commercial", "ÉCHANGE", " villa")], "c string, t string, x string, v string")
    r = df.select(
        L.standardize_city(F.col("c")),
        L.standardize_property_type(F.col("t")),
        L.standardize_transaction(F.col("x")),
        L.standardize_property_type(F.col("v")),
    ).first()
    assert list(r) == ["Ksar El-Kebir", "Local commercial", "Échange", "Villa"]


def test_every_latin_letter_is_title_cased_alike(spark):
    letters = [chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªµºßÿ"]
    texts = [f"{a}{a}  {a}{tail}" for a in letters for tail in ("x", "x-é", "")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", title_case(F.col("t"))).collect()
    assert {t: cased for t, cased in rows} == {t: t.title() for t in texts}


def test_numbers_at_the_edges_of_the_plain_form(spark):
    cases = {"12\n": 12.0, "12\u0085": 12.0, "007.50": 7.5, "9" * 16: 1e16, "1" * 400: None, "1.": None, "12 3": None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", coerce_numeric(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == cases


def test_price_per_m2_rounds_on_the_scaled_double(spark):
    df = spark.createDataFrame([(8120.0, 8000.0), (500000.0, 80.0), (10.0, 0.0)], "p double, s double")
    assert [r[0] for r in df.select(L.price_per_m2(F.col("p"), F.col("s"))).collect()] == [1.01, 6250.0, None]


def _brute_fill(pdf, direction):
    s = pdf.sort_values("k")["v"]
    return (s.ffill() if direction == "forward" else s.bfill()).tolist()


@pytest.mark.parametrize("direction", ["forward", "backward"])
def test_ordered_fill_matches_a_sequential_fill(spark, direction):
    rows = [(k, None if (k % 7 in (0, 1, 2) or k < 5 or k > 390) else f"v{k}") for k in range(0, 400, 1)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(9)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        got = ordered_fill(df, "k", "v", ws_for(spark, "fill"), direction).orderBy("k").toPandas()["v"].tolist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = _brute_fill(pd.DataFrame(rows, columns=["k", "v"]), direction)
    assert [None if pd.isna(x) else x for x in got] == [None if pd.isna(x) else x for x in want]


def test_dense_positions_across_ranges_match_row_number(spark, odd):
    feed = Q.read_feed(spark, odd).select("_row_id", "recu_le")
    order = [F.col("recu_le").asc(), F.col("_row_id").asc()]
    ranged = dense_positions(feed.repartition(5), order, ws_for(spark, "ids"), "seq")
    single = feed.withColumn("seq", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert sorted(ranged.collect()) == sorted(single.collect())
    n = feed.count()
    assert sorted(r["seq"] for r in ranged.collect()) == list(range(1, n + 1))


def test_dedup_does_not_depend_on_partitioning(spark, odd):
    feed = Q.read_feed(spark, odd)
    a = L.deduplicate(feed).select("_row_id").collect()
    b = L.deduplicate(feed.repartition(17, "ville")).select("_row_id").collect()
    assert sorted(a) == sorted(b)


def test_imputation_keeps_known_values_and_star_splits_rows(spark, odd):
    ws = ws_for(spark, "laws")
    raw = Q.read_feed(spark, odd)
    cleaned = ws.materialize(L.clean_listings(raw, ws), "cleaned")
    prepared = L.prepare_feed(raw).alias("p")
    joined = cleaned.alias("c").join(prepared, "_row_id")
    for c in ("prix", "surface"):
        assert joined.where(F.col(f"p.{c}").isNotNull() & (F.col(f"p.{c}") != F.col(f"c.{c}"))).count() == 0
    assert joined.where(F.col("p.quartier").isNotNull() & (F.col("p.quartier") != F.col("c.quartier"))).count() == 0
    star = L.build_star(cleaned, ws)
    assert star.fait_annonce.count() + star.rejects.count() == cleaned.count()
    located = star.dim_localisation.select("localisation_id", F.col("ville").alias("dim_ville"))
    flat = star.fait_annonce.join(located, "localisation_id").join(cleaned.select("annonce_id", "ville"), "annonce_id")
    assert flat.count() == star.fait_annonce.count()
    assert flat.where(~F.col("ville").eqNullSafe(F.col("dim_ville"))).count() == 0


def test_full_refresh_is_idempotent(spark, odd):
    ws = ws_for(spark, "refresh")
    cleaned = ws.materialize(L.clean_listings(Q.read_feed(spark, odd), ws), "cleaned")
    store = StarStore(spark, ws.path("star"))
    v1 = publish_star(L.build_star(cleaned, ws), store)
    v2 = publish_star(L.build_star(cleaned, ws), store)
    assert store.current_version() == v2
    for name in ("dim_date", "dim_bien", "fait_annonce", "rejects"):
        assert sorted(store.read(name, v1).collect()) == sorted(store.read(name, v2).collect())


def test_quality_gate_blocks_and_leaves_earlier_tables(spark, odd):
    ws = ws_for(spark, "gate")
    cleaned = ws.materialize(L.clean_listings(Q.read_feed(spark, odd), ws), "cleaned")
    store = StarStore(spark, ws.path("star"))
    good = cleaned.where(F.col("prix") >= 0)
    gate_and_publish(L.build_star(good, ws), store, ws.path("report_ok"), ws)
    before = store.current_version()
    bad = cleaned.union(good.limit(1).withColumn("prix", F.lit(-5.0)).withColumn("annonce_id", F.lit("NEGATIVE")))
    with pytest.raises(QualityGateError) as blocked:
        gate_and_publish(L.build_star(bad, ws), store, ws.path("report_bad"), ws)
    assert "FAIT — prix NULL ou négatif" in blocked.value.failed
    assert store.current_version() == before


def test_incremental_load_replay_changes_nothing(spark, odd):
    ws = ws_for(spark, "incremental")
    wh = Q.read_warehouse(spark, odd)
    tables = {
        "dim_date": wh.dim_date,
        "dim_localisation": wh.dim_localisation,
        "dim_bien": wh.dim_bien,
        "dim_transaction": wh.dim_transaction,
        "dim_prix": wh.dim_prix,
        "fait_annonce": wh.fact,
    }
    paths = {k: ws.path("wh", k) for k in tables}
    for k, df in tables.items():
        df.write.parquet(paths[k])
    batch = L.accepted_rows(ws.materialize(L.clean_listings(Q.read_feed(spark, odd), ws), "cleaned"))
    incremental_load(paths, batch, ws)
    first = {k: sorted(spark.read.parquet(p).collect(), key=repr) for k, p in paths.items()}
    incremental_load(paths, batch, ws)
    second = {k: sorted(spark.read.parquet(p).collect(), key=repr) for k, p in paths.items()}
    assert first == second
    facts = spark.read.parquet(paths["fait_annonce"])
    assert facts.count() == wh.fact.count() + batch.join(wh.fact.select("annonce_id"), "annonce_id", "left_anti").count()
    for k in ("dim_date", "dim_localisation"):
        old = sorted(tables[k].collect(), key=repr)
        kept = set(old)
        assert sorted((r for r in first[k] if r in kept), key=repr) == old


def test_csv_round_trip_keeps_text_whole(spark):
    ws = ws_for(spark, "csv")
    # Made-up text with commas, quotes, line breaks and padding.
    rows = [(1, ' padded , "quoted"\nsecond line ', None), (2, "", "x"), (3, "NaN", " NULL")]
    df = spark.createDataFrame(rows, "_row_id long, a string, b string")
    write_csv(df, ws.path("out"))
    back = read_csv(spark, ws.path("out"), df.schema).orderBy("_row_id").collect()
    assert [tuple(r) for r in back][0] == rows[0]
    write_csv(df.orderBy("_row_id").drop("_row_id").coalesce(1), ws.path("feed"))
    scanned = scan_listing_csv(spark, ws.path("feed"), ws).orderBy("_row_id").collect()
    assert [r["_row_id"] for r in scanned] == [1, 2, 3]
    assert [r["a"] for r in scanned] == [rows[0][1], None, None]
    assert [r["b"] for r in scanned] == [None, "x", " NULL"]


def test_missing_csv_fails(spark):
    with pytest.raises(Exception):
        scan_listing_csv(spark, "/nonexistent/feed.csv", ws_for(spark, "missing")).collect()


def test_append_matches_by_name_and_refuses_other_columns(spark, odd):
    ws = ws_for(spark, "append")
    dim = spark.read.parquet(Q.table_path(odd, "dw_localisation"))
    overwrite_table(dim, ws.path("t"))
    out = append_table(dim.select("quartier", "ville", "localisation_id"), ws.path("t"))
    assert out.count() == 2 * dim.count()
    with pytest.raises(ValueError):
        append_table(dim.select("ville", "localisation_id"), ws.path("t"))


def test_cleaning_plan_has_no_python_step(spark, odd):
    ws = ws_for(spark, "plan")
    plan = L.clean_listings(Q.read_feed(spark, odd), ws)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_exact_quartiles_match_one_aggregation(spark, odd):
    df = L.prepare_feed(Q.read_feed(spark, odd))
    cols = ["prix", "surface", "nb_chambres", "etage"]
    want = df.agg(*[F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c in cols]).first()
    got = quartiles(df, cols, ws_for(spark, "quantiles")).first()
    assert list(got) == pytest.approx([want[c][i] for c in cols for i in (0, 2)], rel=1e-12)
    summary = {r.column_name: [r.q25, r.q50, r.q75] for r in describe_numeric(df, cols, ws_for(spark, "describe")).collect()}
    assert all(summary[c] == pytest.approx(want[c], rel=1e-12) for c in cols)
    one = spark.createDataFrame([(7.0, None), (None, None)], "prix double, vide double")
    assert list(quartiles(one, ["prix", "vide"], ws_for(spark, "q1")).first()) == [7.0, 7.0, None, None]


def test_approximate_quartiles_keep_their_rank_error(spark, sf_mid):
    values = [r.prix for r in Q.prepared_feed(spark, sf_mid).where("prix IS NOT NULL").select("prix").collect()]
    for rows, low, high in ((Q.iqr_filter_approx_job(spark, sf_mid), "q1", "q3"), (Q.describe_numeric_approx_job(spark, sf_mid), "q25", "q75")):
        row = next(r for r in rows.collect() if r.column_name == "prix")
        for name, share in ((low, 0.25), (high, 0.75)):
            below, upto = (sum(f(v) for v in values) / len(values) for f in (lambda v: v < row[name], lambda v: v <= row[name]))
            assert below - 0.001 <= share <= upto + 0.001


def test_approximate_fences_keep_the_rows_they_say(spark, sf_mid):
    fences = {r.column_name: r for r in Q.iqr_filter_approx_job(spark, sf_mid).collect()}
    inside = " AND ".join(f"{c} BETWEEN {r.lower!r}D AND {r.upper!r}D" for c, r in fences.items())
    assert {r.rows_kept for r in fences.values()} == {Q.prepared_feed(spark, sf_mid).where(inside).count()}


def test_a_changed_feed_gives_new_results_and_leaves_earlier_ones(spark, sf_small, tmp_path):
    feed = Q.read_feed(spark, sf_small)
    folders = [str(tmp_path / name / "feed") for name in ("a", "b")]
    for folder, rows in zip(folders, (feed, feed.where("_row_id % 2 = 0"))):
        rows.write.parquet(f"{folder}/annonces_raw.parquet")
    first, other = (Q.select_rename_job(spark, folder) for folder in folders)
    n, m = first.count(), other.count()
    assert 0 < m < n
    feed.limit(50).write.mode("overwrite").parquet(f"{folders[0]}/annonces_raw.parquet")
    assert Q.select_rename_job(spark, folders[0]).count() <= 50
    assert (first.count(), other.count()) == (n, m)


def test_arrival_delay_does_not_follow_the_session_time_zone(spark, sf_small):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = sorted(map(str, Q.arrival_delay_job(spark, sf_small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(map(str, Q.arrival_delay_job(spark, sf_small).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_export_keeps_empty_text_apart_from_null(spark):
    df = spark.createDataFrame([("", None, 1), (None, "", 2), (" a ", 'q"x\ny', 3)], "s string, t string, n int")
    path = ws_for(spark, "csv").path("empty")
    write_csv(df, path)
    assert sorted(read_csv(spark, path, df.schema).collect(), key=lambda r: r.n) == df.collect()
