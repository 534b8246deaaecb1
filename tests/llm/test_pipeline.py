"""The corpus pipeline and the trained models on whole tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from immostar.llm import bpe, language, quality


def test_stages_keep_columns_and_take_effect(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf_mid)
        assert kept.columns == docs.columns and kept.schema == docs.schema
        assert 0.5 * rows < kept.count() <= rows, name
        assert not kept.exceptAll(docs).collect()
    last = corpus_pipeline.run(spark, sf_mid)
    assert last.columns == ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"] and last.count() > 0
    codec = bpe.codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert all(codec.decode(r.ids) == texts[r.doc_id] and len(r.ids) == r.n_tokens for r in last.collect())


def test_language_of_held_out_documents(spark, sf_mid):
    found = language.language_job(spark, sf_mid).where("held_out").join(spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, low, high = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.95 and 0 <= low <= high <= 1


def test_quality_of_held_out_documents(spark, sf_mid):
    rows = quality.quality_job(spark, sf_mid).where("held_out").join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) / (len(good) * len(bad)) > 0.95
    assert all(r.predicted == (r.score >= 0.3) for r in rows)


@pytest.mark.parametrize("labels", [[], [(1, None, 0), (None, 1, 0)], [(1, 1, 0)]])
def test_models_on_odd_rows(spark, labels):
    rows = [(1, "good text here", None, 1), (2, None, "en", 1), (3, "", "fr", 1), (None, "x" * 30_000, "en", 1), (4, "!?", "fr", 1), (4, "!?", "fr", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    rated = quality.rate(docs, quality.trained(docs, spark.createDataFrame(labels, "doc_id long, quality int, text int")))
    assert rated.count() == len(rows) and all(0 <= r.score <= 1 for r in rated.collect())
    for known in (docs, docs.limit(0)):
        named = language.identify(docs, language.train(known)).collect()
        assert [r.lang_pred == "und" for r in named][1:3] == [True, True] and named[4].lang_pred == "und"
        assert (named[3].lang_pred == "und") == (known is not docs)


def test_stages_leave_columns_of_any_name_as_they_are(spark, sf_small):
    extra = ["score", "predicted", "lang_pred", "prediction", "first_id", "first_hash", "taken_copies", "copies", "hash", "size", "root", "fp", "_text"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in extra})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns and kept.count() > 0, name
        assert kept.where(" OR ".join(f"`{c}` != concat('{c}', doc_id)" for c in extra)).isEmpty(), name


def test_stages_on_an_empty_table(spark, sf_small):
    none = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, sf_small).count() == 0


def test_quality_is_learned_from_whole_texts(spark):
    docs = spark.createDataFrame([(i, "good words " * 5000) for i in range(8)], "doc_id long, text string")
    classifier = quality.train(docs, spark.createDataFrame([(i, 1) for i in range(4)], "doc_id long, quality int"))
    assert classifier.mean == pytest.approx(quality.features("good words " * 5000))
