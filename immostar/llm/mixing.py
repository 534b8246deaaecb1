"""Mixing sources to target weights with hash thresholds.

Each document has a fixed hash. A source takes the documents whose hash lies
below a threshold, and a histogram of words by hash bucket shows where the
threshold must lie. Only the bucket on the boundary is looked at again, at a
finer grain, so nothing is sorted and a rerun picks the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.llm.storage import saved, unused_name

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash used in all, and those that each pass over a boundary bucket adds.
HASH_BITS, PASS_BITS = 60, 12


def source_targets(sources: DataFrame, *, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add each source's ``target`` to a table of (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn. They share
    ``share`` times all words by weight. None gets more than ``most`` times
    what it has; the excess goes to the others by weight. Filled sources are
    those with the least room per unit of weight, so one ordered pass finds the
    level at which the rest share what is left.
    """
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    room = sources.withColumn("weight", F.get(table, F.pmod(position, F.lit(len(weights))))).withColumn("room", most * F.col("source_size"))
    order = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        room.withColumn("level", level)
        .withColumn("common", F.min(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.struct(F.col("room") / F.col("weight"), "level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("room", F.col("common.level") * F.col("weight")), F.col("room")))
        .select("source", "source_size", "target")
    )


def mix(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source", **rule) -> DataFrame:
    """How often the mix takes each document: one row per document with ``copies`` 0, 1 or 2 by default.

    Returns (``doc_id``, ``hash``, ``size``, ``source``, ``source_size``, ``target``,
    ``copies``). ``size`` counts words, 0 for a null text. Null is a source of its
    own. Every document is taken as many whole times as the target holds
    the source; the rest of the target is filled below the hash threshold. The
    hash covers id and text, so rows equal in both are taken together.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"))
    sized = saved(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash"),
    ), "sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **rule), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = targets.withColumn("whole", whole)
    limits = _thresholds(sized, targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("left")))
    plan = targets.alias("t").join(limits.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source"))).select(F.col("t.source").alias("of"), "source_size", "target", "whole", "below")
    return sized.join(plan, sized.source.eqNullSafe(plan.of)).select(
        "doc_id", "hash", "size", "source", "source_size", "target",
        (F.col("whole") + (F.col("hash") < F.col("below")).cast("int")).alias("copies"),
    )


def _thresholds(sized: DataFrame, left: DataFrame) -> DataFrame:
    """The hash (``below``) under which each source's documents hold about ``left`` words."""
    open_, done, bits = saved(left.withColumn("prefix", F.lit(0).cast("long")), "open"), [], 0
    while True:
        bits += PASS_BITS
        rest = HASH_BITS - bits
        sums = (
            sized.join(open_.withColumnRenamed("source", "of"), sized.source.eqNullSafe(F.col("of")) & (F.shiftright("hash", rest + PASS_BITS) == F.col("prefix")))
            .groupBy("source", "left", F.shiftright("hash", rest).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.countDistinct("hash").alias("n"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        # The first bucket that reaches the rest of the target, or else the last one.
        edge = sums.withColumn("upto", upto).groupBy("source").agg(
            F.coalesce(F.min(F.when(F.col("upto") >= F.col("left"), F.struct("bucket", "upto", "words", "n", "left"))), F.max(F.struct("bucket", "upto", "words", "n", "left"))).alias("e")
        ).select("source", "e.bucket", "e.words", "e.n", (F.col("e.left") - F.col("e.upto") + F.col("e.words")).alias("left"))
        edge = saved(edge, "edge")
        # Nothing to split: the bucket goes in whole or not at all, whichever comes nearer to the target.
        closed = (F.col("n") == 1) | (F.col("left") <= 0) | (F.col("left") >= F.col("words")) | F.lit(rest == 0)
        done.append(edge.where(closed).select("source", F.shiftleft(F.col("bucket") + (2 * F.col("left") > F.col("words")).cast("long"), rest).alias("below")))
        open_ = edge.where(~closed).select("source", "left", F.col("bucket").alias("prefix"))
        if rest == 0 or open_.isEmpty():
            out = done[0]
            for more in done[1:]:
                out = out.union(more)
            return out


def mixed_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **rule) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs`` with the columns they have, repeated or left out as ``mix`` says."""
    taken = mix(docs, doc_id=doc_id, text=text, **rule).where("copies > 0").groupBy("doc_id", "hash").agg(F.max("copies").alias("copies"))
    names = {c: unused_name(docs, f"taken_{c}") for c in taken.columns}
    taken = taken.withColumnsRenamed(names)
    same = docs[doc_id].eqNullSafe(taken[names["doc_id"]]) & (F.shiftrightunsigned(F.xxhash64(docs[doc_id], docs[text]), 64 - HASH_BITS) == taken[names["hash"]])
    copies = names["copies"]
    return docs.join(taken, same).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of one and a half times the corpus takes from each document."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
    )
