"""Token ids of a corpus in binary files that can be read document by document.

A file is a row of independent zstandard frames. Each data frame holds the ids
of some whole documents as little-endian unsigned 32-bit integers, so ``zstd -d``
gives the plain ids of the file. Two skippable frames follow: the documents'
ids and token counts, then the seek table of the public seekable format with the
sizes and the checksum (lower half of XXH64) of each data frame. A reader finds
a document's frame from the end of the file and decompresses that frame only.

Tasks write files under names of their own, and a manifest lists those that
count. What a lost or repeated task leaves behind is in no manifest.
"""

from __future__ import annotations

import array
import functools
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.llm import bpe
from immostar.llm.storage import saved
from immostar.workspace import shared_root

#: Bytes of ids after which a frame ends, at the next document; a longer document has a frame of its own.
FRAME_BYTES = 1 << 20
#: Characters of text in one file, on average.
FILE_CHARACTERS = 64 << 20
#: Numbers of the seekable format: the two skippable frames, and the mark at the end of a seek table.
DOCUMENTS_MAGIC, SEEK_MAGIC, SEEKABLE = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
#: The seek table's entries have checksums.
WITH_CHECKSUMS = 0x80
#: Stands for a null document id within a file.
NO_ID = -(1 << 63)
#: Longest run of white space that is left to the tokenizer library, which fails on far longer ones.
LONGEST_SPACE = 10_000
#: Where a text can be cut: the vocabulary's pattern starts a new word at every space before something else than white space.
CUT = re.compile(r" (?=\S)")
#: A space at which a text cannot be cut.
LOOSE_SPACE = re.compile(r" (?!\S)")
#: New parts that the library encodes in one text.
JOINED_PARTS = 200
#: Parts of texts whose ids a worker keeps, before it starts anew.
KEPT_PARTS = 300_000
DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4")])
FRAME = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class TokenFileError(ValueError):
    """A file is damaged: a frame does not have the size or the checksum that the seek table states."""


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


class Writer:
    """Writes documents to one file in the order in which they come."""

    def __init__(self, path: str):
        system, inner = opened(path)
        system.create_dir(os.path.dirname(inner), recursive=True)
        self.out = system.open_output_stream(inner, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.frames, self.documents, self.open, self.size = [], [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document; ``ids`` are little-endian unsigned 32-bit integers."""
        if self.open and self.size + len(ids) > FRAME_BYTES:
            self._end_frame()
        self.open.append(ids)
        self.size += len(ids)
        self.documents.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))

    def _end_frame(self) -> None:
        data = b"".join(self.open)
        stored = self.compressor.compress(data)
        self.out.write(stored)
        self.frames.append((len(stored), len(data), checksum(data)))
        self.open, self.size = [], 0

    def close(self) -> None:
        if self.open:
            self._end_frame()
        documents = self.compressor.compress(np.array(self.documents, DOCUMENT).tobytes())
        self.out.write(struct.pack("<II", DOCUMENTS_MAGIC, len(documents)) + documents)
        frames = [*self.frames, (len(documents) + 8, 0, checksum(b""))]
        table = np.array(frames, FRAME).tobytes() + struct.pack("<IBI", len(frames), WITH_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)
        self.out.close()


class Reader:
    """Reads whole files or single documents; every frame is verified."""

    def __init__(self, path: str):
        system, inner = opened(path)
        self.path, self.file = path, system.open_input_file(inner)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE:
            raise TokenFileError(f"{path} has no seek table")
        frames = np.frombuffer(self._at(end - 9 - count * FRAME.itemsize, count * FRAME.itemsize), FRAME)
        starts = np.concatenate([[0], np.cumsum(frames["stored"], dtype=np.int64)])
        self.frames, self.starts = frames[:-1], starts[:-1]
        index = self._at(int(starts[-2]) + 8, int(frames["stored"][-1]) - 8)
        self.documents = np.frombuffer(zstandard.ZstdDecompressor().decompress(index), DOCUMENT)
        #: First byte of each document and of each frame among the file's ids.
        self.offsets = np.concatenate([[0], np.cumsum(self.documents["n_tokens"], dtype=np.int64)]) * 4
        self.frame_offsets = np.concatenate([[0], np.cumsum(self.frames["size"], dtype=np.int64)])

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def frame(self, number: int) -> bytes:
        """The ids in one frame."""
        stored, size, expected = (int(x) for x in self.frames[number])
        data = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[number]), stored), max_output_size=size)
        if len(data) != size or checksum(data) != expected:
            raise TokenFileError(f"{self.path}: frame {number} is damaged")
        return data

    def read(self, places: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """Documents at ``places`` in the file (from 0; all by default): id, tokens before it in the file, and ids."""
        held, data = None, b""
        for place in range(len(self.documents)) if places is None else places:
            start, end = int(self.offsets[place]), int(self.offsets[place + 1])
            part = b""
            if end > start:
                number = int(np.searchsorted(self.frame_offsets, start, "right")) - 1
                if number != held:
                    held, data = number, self.frame(number)
                first = start - int(self.frame_offsets[number])
                part = data[first : first + end - start]
            doc_id = int(self.documents["doc_id"][place])
            yield None if doc_id == NO_ID else doc_id, start // 4, part


class Encoder:
    """The tokenizer library on one thread, for texts of any kind.

    A text is cut at its spaces, and the library encodes each distinct part once
    while its ids are kept. No token ever reaches across such a cut.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library, self.vocabulary = Tokenizer.from_file(vocabulary), vocabulary
        self.library.no_padding()
        self.library.no_truncation()
        self.long_space = re.compile(rf"\s{{{LONGEST_SPACE}}}")
        #: Ids of the parts that follow a space, by the part without it.
        self.known: dict[str, bytes] = {}
        #: Bytes of text that each id stands for: a letter of the vocabulary is a byte, but added tokens are plain text.
        self.sizes = np.zeros(max(self.library.get_vocab().values()) + 1, np.int64)
        for token, i in self.library.get_vocab(with_added_tokens=False).items():
            self.sizes[i] = len(token)
        for i, token in self.library.get_added_tokens_decoder().items():
            self.sizes[i] = len(token.content.encode())

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [CUT.split(t) if LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        first = self._encoded([p[0] for p in parts])
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        self._learn(list(set().union(*(p[1:] for p in parts)).difference(self.known)))
        for start, p in zip(first, parts):
            yield start + b"".join(map(self.known.__getitem__, p[1:]))

    def _encoded(self, texts: list[str]) -> list[bytes]:
        odd = {i for i, t in enumerate(texts) if len(t) > LONGEST_SPACE and self.long_space.search(t)}
        found = self.library.encode_batch_fast(["" if i in odd else t for i, t in enumerate(texts)], add_special_tokens=False)
        return [bpe.codec(self.vocabulary).encode(texts[i]) if i in odd else array.array("I", e.ids).tobytes() for i, e in enumerate(found)]

    def _learn(self, parts: list[str]) -> None:
        """Encode many parts in one text each time, and tell their ids apart by the bytes that they stand for."""
        spaced = [" " + part for part in parts]
        ids = np.frombuffer(b"".join(self._encoded(["".join(spaced[at:at + JOINED_PARTS]) for at in range(0, len(spaced), JOINED_PARTS)])), "<u4")
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(part.encode()) for part in spaced], dtype=np.int64)) + 1
        data, start = ids.tobytes(), 0
        for part, end in zip(parts, (ends * 4).tolist()):
            self.known[part] = data[start:end]
            start = end


@functools.cache
def encoder(vocabulary: str) -> Encoder:
    """One encoder per vocabulary and worker."""
    return Encoder(vocabulary)


def write_corpus(docs: DataFrame, folder: str, vocabulary: str, *, end: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and write it, followed by the token ``end``, in ascending order of ``doc_id``.

    Returns the manifest: ``file``, its ``number`` in the corpus, ``n_docs`` and
    ``n_tokens``. Null and empty texts hold the end token only. Rows without an
    id come first, rows that share one in the order of their texts. An empty
    table gives an empty manifest. ``folder`` must be one that all executors share.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    files = rows.repartitionByRange(max(characters // FILE_CHARACTERS + 1, 8), "doc_id").sortWithinPartitions("doc_id", "text")
    mark = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, path, docs_in, tokens, number = None, f"{folder}/{uuid.uuid4().hex}.ids.zst", 0, 0, None
        encode = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                if writer is None:
                    writer, number = Writer(path), part.column(2)[0].as_py()
                for i, ids in zip(part.column(0).to_pylist(), encode([t or "" for t in part.column(1).to_pylist()])):
                    data = ids + mark
                    writer.add(i, data)
                    docs_in, tokens = docs_in + 1, tokens + len(data) // 4
        if writer is not None:
            writer.close()
            yield pa.record_batch([[path], pa.array([number], pa.int32()), [docs_in], [tokens]], ["file", "number", "n_docs", "n_tokens"])

    numbered = files.withColumn("number", F.spark_partition_id())
    return saved(numbered.mapInArrow(run, "file string, number int, n_docs long, n_tokens long"), "token-files")


def read_corpus(manifest: DataFrame) -> DataFrame:
    """All documents of the files: ``doc_id``, ``start`` (tokens of the corpus before it) and ``ids`` (binary)."""
    # One row per file, which holds tens of megabytes.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                yield from _batches(Reader(path).read(), first)

    return placed.repartition(max(manifest.count(), 1)).mapInArrow(run, "doc_id long, start long, ids binary")


def _batches(documents: Iterable[tuple[int | None, int, bytes]], first: int) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for doc_id, start, ids in documents:
        rows.append((doc_id, first + start, ids))
        size += len(ids)
        if size > 4 * FRAME_BYTES or len(rows) == 4096:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    return pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def find_documents(manifest: DataFrame, wanted: Iterable[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the ``wanted`` documents; only the frames that hold them are decompressed."""
    wanted = np.array(sorted(set(wanted)), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                reader = Reader(path)
                places = np.flatnonzero(np.isin(reader.documents["doc_id"], wanted)).tolist()
                yield from _batches(reader.read(places), 0)

    found = manifest.select("file").repartition(max(manifest.count(), 1)).mapInArrow(run, "doc_id long, start long, ids binary")
    return found.select("doc_id", "ids")


def digests(documents: DataFrame) -> DataFrame:
    """Place, token count and checksum of each document's ids."""
    size: Column = F.octet_length("ids") / 4
    return documents.select("doc_id", "start", size.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole corpus as token files, read them back and return where each document lies in them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{shared_root(spark)}/immostar-llm/tokens-{uuid.uuid4().hex}"
    manifest = write_corpus(docs, target, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end=2)
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return digests(read_corpus(manifest))
