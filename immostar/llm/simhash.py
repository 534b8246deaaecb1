"""SimHash near-duplicates through pivot distance tables.

Two fingerprints within ``d`` bits of each other agree on most of their blocks,
so only fingerprints that share enough whole blocks meet. Among those, each
fingerprint's distances to many reference fingerprints are known beforehand. By
the triangle inequality two fingerprints whose distances to one reference differ
by more than ``d`` cannot be within ``d`` bits, so such pairs go at once and
only the rest are compared bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.components import components, local_roots
from immostar.llm.storage import saved, tiles, unused_name

BITS = 64
#: Reference fingerprints. Any will do; these are the first multiples of the golden ratio's 64-bit fraction.
PIVOTS = np.arange(1, 25, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
#: Rows of one shared key that are compared in one piece, and rows that a task takes at a time.
TILE_ROWS, CELL_ROWS = 4000, 60_000
#: Links held before they are reduced to one per fingerprint.
HELD_LINKS = 1_000_000


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """The majority of each bit over the hashes of all word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), seed)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    line = b" ".join(words)
    hashes = np.array([digest(line[a:b - 1], seed) for a, b in zip([0, *ends], ends[shingle - 1:])], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.add.reduceat(ones, np.arange(0, len(ones), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, *, shingle: int = 4, seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``text_hash``, ``fp`` as a signed long) for every row of ``docs``; ``fp`` is 0 for a text without words or null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle, seed) if t else 0 for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "text_hash", "fp"])

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return docs.mapInArrow(run, "doc_id long, text_hash long, fp long")


def _linked(cell: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links between the fingerprints of one cell, as few as keep them connected."""
    values, node = np.unique(cell["fp"].to_numpy(), return_inverse=True)
    group = pd.MultiIndex.from_frame(cell[["key", "tile_a", "tile_b"]]).factorize()[0]
    fps = values.view(np.uint64)
    table = np.stack([np.bitwise_count(fps ^ p) for p in PIVOTS]).astype(np.int16)
    order = np.lexsort((table[0][node], group))
    group, node = group[order], node[order]
    part, across = cell["part"].to_numpy()[order], (cell["tile_a"] != cell["tile_b"]).to_numpy()[order]
    first = table[0][node]
    held, n_held, root = [], 0, np.arange(len(values))
    left, step = np.arange(len(node)), 0
    while True:
        # Rows are in order of the first distance: the next row is out of reach once one nearer was.
        step += 1
        left = left[left + step < len(node)]
        left = left[(group[left] == group[left + step]) & (first[left + step] - first[left] <= max_bits)]
        if not len(left):
            break
        a, b = node[left], node[left + step]
        near = ~across[left] | (part[left] != part[left + step])
        a, b = a[near], b[near]
        for distances in table[1:]:
            near = np.abs(distances[a] - distances[b]) <= max_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(fps[a] ^ fps[b]) <= max_bits
        held.append((a[near], b[near]))
        n_held += int(near.sum())
        if n_held > HELD_LINKS:
            root = local_roots(len(values), *map(np.concatenate, zip(*held, (np.arange(len(root)), root))))
            held, n_held = [], 0
    root = local_roots(len(values), *map(np.concatenate, zip(*held, (np.arange(len(root)), root))))
    hung = root != np.arange(len(root))
    return pd.DataFrame({"a": values[hung], "b": values[root[hung]]})


def near_links(prints: DataFrame, *, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` values at most ``max_bits`` apart.

    Fingerprints are cut into ``blocks`` blocks. ``max_bits`` differing bits touch
    at most as many blocks, so two near fingerprints share the other blocks whole,
    and each choice of those blocks is one key.
    """
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in kept) for kept in itertools.combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    distinct = saved(prints.select("fp").distinct(), "fingerprints")
    rows = distinct.select("fp", F.inline(keys)).select("fp", F.xxhash64("table", "key").alias("key"))
    cells = distinct.count() * len(masks) // CELL_ROWS + 1
    return (
        tiles(rows, ["key"], F.col("fp"), tile_rows=TILE_ROWS, cells=cells)
        .groupBy("cell").applyInPandas(lambda cell: _linked(cell, max_bits), "a long, b long")
    )


def _grouped(docs: DataFrame, max_bits: int, **how) -> DataFrame:
    """The rows of ``fingerprints`` with ``root``, the same for all that links connect."""
    prints = saved(fingerprints(docs, **how), "prints")
    roots = components(near_links(prints, max_bits=max_bits))
    return prints.join(roots, prints.fp == roots.node, "left").select("doc_id", "text_hash", "fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, *, shingle: int = 4, max_bits: int = 4, seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked: one row per row of ``docs``.

    Returns (``doc_id``, ``fingerprint`` in hex, ``component_id``), where
    ``component_id`` is the smallest ``doc_id`` that links reach. Texts without
    words have fingerprint zero and are linked like any other. A null ``doc_id``
    stays null and names a group only if no member has another.
    """
    rooted = _grouped(docs, max_bits, shingle=shingle, seed=seed, doc_id=doc_id, text=text)
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(names, "root").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, *, shingle: int = 4, max_bits: int = 4, seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without their near copies: each group keeps the row with the smallest ``doc_id``.

    A null ``doc_id`` comes last. Of several texts under that id in one group the
    one with the smallest hash stays, and of repeated rows one.
    """
    rooted = _grouped(docs, max_bits, shingle=shingle, seed=seed, doc_id=doc_id, text=text)
    key, digest = unused_name(docs, "first_id"), unused_name(docs, "first_hash")
    first = rooted.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    first = first.select(F.col("first.doc_id").alias(key), F.col("first.text_hash").alias(digest))
    same = docs[doc_id].cast("long").eqNullSafe(first[key]) & (F.xxhash64(docs[text]) == first[digest])
    # Aliases, since Spark cannot compare the result with ``docs`` by exceptAll if both share column ids.
    return docs.join(first, same).dropDuplicates([key, digest]).select(*[F.col(c).alias(c) for c in docs.columns])


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most 4 differing bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
