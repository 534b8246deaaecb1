"""Ranked lexical search: every document scored for every query by multiplying dense blocks.

The terms of a block of queries form a compact vocabulary. A first pass over the
texts keeps only how often each document holds those terms, and from that follow
the terms' weights. Then tiles of the queries' weights are multiplied by tiles
of the documents' impacts in float64. All factors are whole numbers and every
partial sum stays far below 2**53, so the scores are exact and ties are real.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.llm.storage import forget, saved

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z change case.
TERMS = bytes(
    b if b >= 0x80 or b in range(0x30, 0x3A) or b in range(0x61, 0x7B) else b + 32 if b in range(0x41, 0x5B) else 0x20 for b in range(256)
)
#: Queries that share a vocabulary and are scored together.
QUERIES = 256
#: Sides of the tiles that are multiplied: terms and documents.
TERM_TILE, DOC_TILE = 2048, 512
#: Impact of a term that a document is full of, and length of a document that counts half of it.
IMPACT, HALF = 1_000_000, 20
#: Share of a document's length, in percent, that lowers its scores.
LENGTH_SHARE = 50
#: Largest weight of a term: that of one document among 2**63.
HEAVIEST = 1000 * 64
assert TERM_TILE * HEAVIEST * IMPACT < 2**53
#: Results held by a task before the best are picked.
HELD = 200_000


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(TERMS).split()


@dataclass
class QueryBlock:
    """Queries, the terms of all of them, and per query the places of its terms in that vocabulary."""

    ids: list[int | None]
    vocabulary: dict[bytes, int]
    places: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> QueryBlock:
        by_id: dict[int | None, set[bytes]] = {}
        for item, text in rows:
            by_id.setdefault(item, set()).update(terms((text or "").encode()))
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*by_id.values())))}
        return cls(list(by_id), vocabulary, [np.array(sorted(vocabulary[t] for t in found), np.int64) for found in by_id.values()])


def matches(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Per document with a term: ``doc_id``, its number of terms ``n``, and the vocabulary's ``terms`` in it with their ``counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms(value.as_py()) if value.is_valid else []
                if found:
                    counts = {vocabulary[t]: n for t, n in Counter(found).items() if t in vocabulary}
                    rows.append((i, len(found), list(counts), list(counts.values())))
            if rows:
                types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def document_frequencies(matched: DataFrame, size: int) -> np.ndarray:
    """Documents that hold each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(size, np.int64)
    for row in matched.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


class Best:
    """The best documents of each query so far. Of equal scores the smaller document id comes first."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.rows, self.waiting = [np.zeros((3, 0), np.int64)], 0

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take in the scores (queries x documents) of a tile; a score equal to the last one held still counts."""
        query, doc = np.nonzero(scores >= self.least[:, None])
        self.rows.append(np.stack([query, -scores[query, doc], doc_ids[doc]]))
        self.waiting += len(query)
        if self.waiting > HELD:
            self.pick()

    def pick(self) -> np.ndarray:
        """Query, negative score and document id of the best, in this order."""
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        rows = rows[:, rank < self.top]
        last = np.flatnonzero(rank[rank < self.top] == self.top - 1)
        self.least[rows[0, last]] = -rows[1, last]
        self.rows, self.waiting = [rows], 0
        return rows


def search_block(docs: DataFrame, block: QueryBlock, top: int, doc_id: str, text: str) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each query of a block."""
    matched = saved(matches(docs, block.vocabulary, doc_id, text), "term-matches")
    documents, length = matched.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = document_frequencies(matched, len(block.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held_by.tolist()], np.float64)
    nobody = np.iinfo(np.int64).max

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = []
        for start in range(0, len(weights), TERM_TILE):
            tile = np.zeros((len(block.ids), min(TERM_TILE, len(weights) - start)))
            for query, places in enumerate(block.places):
                inside = places[(places >= start) & (places < start + TERM_TILE)]
                tile[query, inside - start] = weights[inside]
            tiles.append((start, tile))
        best = Best(len(block.ids), top)
        for batch in batches:
            for at in range(0, batch.num_rows, DOC_TILE):
                part = batch.slice(at, DOC_TILE)
                n, lists = part.column(1).to_numpy(), part.column(2)
                term, count = lists.flatten().to_numpy(), part.column(3).flatten().to_numpy()
                doc = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                relative = 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // length
                impact = 1000 * IMPACT * count // (1000 * count + HALF * relative[doc])
                scores = np.zeros((len(block.ids), part.num_rows), np.int64)
                for start, tile in tiles:
                    mine = (term >= start) & (term < start + TERM_TILE)
                    impacts = np.zeros((tile.shape[1], part.num_rows))
                    impacts[term[mine] - start, doc[mine]] = impact[mine]
                    scores += (tile @ impacts).astype(np.int64)
                best.add(scores, part.column(0).fill_null(nobody).to_numpy())
        query, score, doc_ids = best.pick()
        yield pa.record_batch(
            [pa.array([block.ids[q] for q in query.tolist()], pa.int64()), pa.array(doc_ids, mask=doc_ids == nobody), pa.array(-score)], ["item_id", "doc_id", "score"]
        )

    found = matched.mapInArrow(run, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "ranked-documents")
    forget(matched)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, *, top: int = 50, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``top`` documents for each item by the terms that they share, over all whole texts.

    A term weighs the more the fewer documents hold it, and counts the more often
    a document holds it, the less the longer the document is. Only scores above
    0 are listed, so an item without terms has no row. Rows that share an item
    id are one item with the terms of all of them. Null and empty texts match
    nothing. Items are taken in blocks of about ``QUERIES``, each a pass over the texts.
    """
    rows = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    blocks = max(-(-rows.count() // QUERIES), 1)
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(blocks):
        mine = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        block = QueryBlock.of([(r["item_id"], r["text"]) for r in mine])
        if block.vocabulary:
            out = out.union(search_block(docs, block, top, doc_id, text))
    return out


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents of the corpus for each benchmark item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
