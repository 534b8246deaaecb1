"""Token counts: an exact histogram of encoded lengths answers every question about context limits.

Documents are encoded once and aggregated by their length. Everything else
(total tokens, quantiles, tokens left after truncation) is a sum over the
histogram from one end, so it costs nothing more per question.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.llm import bpe
from immostar.llm.storage import saved

#: Lengths are summed within blocks of this many, then over the blocks.
BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: str, *, text: str = "text") -> DataFrame:
    """Number of documents (``n_docs``) for each encoded length (``n_tokens``).

    ``vocabulary`` is the path of a byte-level vocabulary file. Null and empty
    texts have length 0. An empty table gives an empty histogram.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = bpe.codec(vocabulary).encode
        for batch in batches:
            yield pa.record_batch([pa.array([len(encode(t)) // 4 if t else 0 for t in batch.column(0).to_pylist()], pa.int64())], ["n_tokens"])

    return (
        docs.select(F.col(text).alias("text"))
        .mapInArrow(lengths, "n_tokens long")
        .groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each occurring length means as a context limit.

    Per ``context_limit``: the documents of exactly that length, those that fit
    (``docs_within``) and those that do not (``docs_longer``), the share that
    fits (``quantile``), all tokens, and the tokens kept and cut when every
    document is truncated at the limit. Sums run within blocks of lengths and
    then over the blocks, so no task sorts the whole histogram.
    """
    rows = histogram.select("n_tokens", "n_docs", F.floor(F.col("n_tokens") / BLOCK).alias("block"), (F.col("n_tokens") * F.col("n_docs")).alias("tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_docs"),
        F.sum("t").over(everything).alias("tokens_total"),
    )
    above = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("later_docs") + F.coalesce(F.sum("n_docs").over(above), F.lit(0))
    longer_tokens = F.col("later_tokens") + F.coalesce(F.sum("tokens").over(above), F.lit(0))
    return (
        rows.join(blocks, "block")
        .withColumn("docs_longer", longer)
        .withColumn("tokens_cut", longer_tokens - F.col("docs_longer") * F.col("n_tokens"))
        .select(
            F.col("n_tokens").alias("context_limit"), "n_docs",
            (F.col("all_docs") - F.col("docs_longer")).alias("docs_within"), "docs_longer",
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"),
            "tokens_total", (F.col("tokens_total") - F.col("tokens_cut")).alias("tokens_kept"), "tokens_cut",
        )
    )


def truncated_totals(histogram: DataFrame, limits: Iterable[int]) -> DataFrame:
    """Tokens left (``tokens_kept``) when documents are truncated at any given ``context_limit``."""
    kept = [
        F.struct(F.lit(int(x)).cast("long").alias("context_limit"), F.coalesce(F.sum(F.least("n_tokens", F.lit(int(x))) * F.col("n_docs")), F.lit(0)).alias("tokens_kept"))
        for x in limits
    ]
    return histogram.agg(F.array(*kept).alias("kept")).select(F.inline("kept"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token statistics of the whole corpus for every context limit that occurs as a length."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    histogram = length_histogram(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return context_limits(saved(histogram, "token-lengths"))
