"""Samples that the text models are fitted on."""

from pyspark.sql import functions as F

from immostar.llm import training


def test_rare_labels_are_in_the_sample(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.when(F.col("id") == 77, "is").when(F.col("id") % 4 == 0, "fr").otherwise("en").alias("lang"),
    )
    sample = training.sampled(docs, "lang", 101, 6)
    assert sample["lang"].value_counts().to_dict() == {"en": 50, "fr": 50, "is": 1}
    assert sample["text"].str.len().max() == 6


def test_even_share():
    assert [training.even_share(counts, 100) for counts in ([], [3, 4], [1000, 1000], [10, 1000, 1000], [5] * 300)] == [0, 4, 50, 45, 1]
