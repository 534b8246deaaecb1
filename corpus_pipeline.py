"""Prepare a training corpus: keep good documents in a known language, drop near copies, mix the sources, encode.

``run(spark, folder)`` applies the stages to the ``documents`` table of a folder.
Each stage reads what the one before it has written, so a failed run loses one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm import bpe, language, mixing, quality, simhash
from immostar.llm.storage import saved
from immostar.llm.training import fold

#: The least language score of a document that stays. Half-and-half mixtures of two languages still pass.
LANGUAGE_SCORE = 0.4


def keep_texts(docs: DataFrame, accepted: Column) -> DataFrame:
    """Rows of ``docs`` whose text is ``accepted``, which must depend on the text alone.

    The texts are judged into a table of checksums first, and the rows are picked
    by it afterwards. No step then holds both Python's and the writer's copies of
    long texts. Null texts are judged like all others.
    """
    checksums = [F.xxhash64("text"), F.xxhash64(F.reverse("text"), F.lit(1))]
    judged = docs.select(*[c.alias(f"_{i}") for i, c in enumerate(checksums)], accepted.alias("_accepted"))
    kept = saved(judged.where("_accepted").select("_0", "_1").distinct(), "accepted-texts")
    return docs.join(kept, (checksums[0] == kept["_0"]) & (checksums[1] == kept["_1"]), "left_semi")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are scored as empty."""
    classifier = quality.trained(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return keep_texts(docs, quality.scores(classifier, docs.text) >= quality.ACCEPTED)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised, which leaves out null texts and those without a letter."""
    network = language.train(docs.where(fold("doc_id", 5) != 0))
    found = language.predictions(network, docs.text)
    return keep_texts(docs, (found.lang_pred != language.UNKNOWN) & (found.score >= LANGUAGE_SCORE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target shares; a document that the mix takes twice is there twice."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their count and the checksums of the ids and of the text that they decode to.

    Null and empty texts have no ids.
    """
    return bpe.encode_corpus(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("language identification", keep_known_language),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
