"""Byte-pair encoding by dynamic programming over prefixes, and its inverse.

Every prefix of a word has exactly one encoding, and that encoding ends in
exactly one token. The automaton lists the tokens that end at a position. The
one that fits is the one whose pair with the last token of the remaining prefix
is stable, meaning that no merge would ever join across the two. Following the
stored tokens back from the end of the word gives the ids, in time proportional
to its length.
"""

from __future__ import annotations

import array
import functools
import json
import math
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How text is split before bytes are merged.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space in that pattern.
SPACE = "\t-\r \x85\xa0" + chr(0x1680) + chr(0x2000) + "-" + chr(0x200A) + "".join(map(chr, (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: The same split for texts whose only numbers are decimal digits; the standard library finds it faster.
PLAIN_WORD = re.compile(rf" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^{SPACE}\w]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Encoded words kept in memory by a worker, and the longest that is kept.
CACHED, CACHED_CHARS = 150_000, 64
NEVER = math.inf


def byte_letters() -> str:
    """The vocabulary's letter for each byte: printable ones stand for themselves, the others follow from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(spare)) for b in range(256))


@functools.cache
def other_numbers() -> frozenset[str]:
    """Numbers that are not decimal digits, such as fractions and Roman numerals."""
    return frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No"))


class _Cache(dict):
    """Ids of a word as bytes of 32-bit integers, worked out on first use."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        self.letters = dict(enumerate(letters))
        self.added, self.split_added = added, re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        to_byte = {letter: bytes([b]) for b, letter in enumerate(letters)}
        self.pieces = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        self.ends = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.pieces[i] = b"".join(to_byte[c] for c in token)
            self.ends.add_word(token, (i, len(token)))
        self.ends.make_automaton()
        for token, i in added.items():
            self.pieces[i] = token.encode()
        #: Order of the merge of two ids, and for each merged id its halves and that order.
        self.merge, self.made = {}, {}
        for order, (left, right) in enumerate(m.split(" ") if isinstance(m, str) else m for m in merges):
            pair = vocab[left], vocab[right]
            self.merge.setdefault(pair, order)
            self.made.setdefault(vocab[left + right], (*pair, order))
        #: Whether two ids stay apart, by ``left << 32 | right``: one number takes half the memory of a pair.
        self.stable_pairs: dict[int, bool] = {}
        self.words = _Cache(self.word)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens at one edge of ``token`` while it is put together, each with the merge that uses it up."""
        out, until = [(token, NEVER)], NEVER
        while token in self.made:
            until, token = self.made[token][2], self.made[token][side]
            out.append((token, until))
        return out

    def stable(self, left: int, right: int) -> bool:
        """Whether neighbours ``left`` and ``right`` stay apart.

        They do not if some piece at the end of ``left`` and some piece at the
        start of ``right`` would merge before either is used up. Of equal merges
        the leftmost comes first.
        """
        if (known := self.stable_pairs.get(left << 32 | right)) is None:
            known = not any(
                (order := self.merge.get((a, b))) is not None and order < a_until and order <= b_until
                for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0)
            )
            if len(self.stable_pairs) >= 4 * CACHED:
                self.stable_pairs.clear()
            self.stable_pairs[left << 32 | right] = known
        return known

    def word(self, word: str) -> bytes:
        """Ids of one word as bytes of 32-bit integers."""
        letters = word.encode().decode("latin-1").translate(self.letters)
        last: list[tuple[int, int] | None] = [None] * (len(letters) + 1)
        known, stable = self.stable_pairs, self.stable
        for end, token in self.ends.iter(letters):
            if last[end + 1] is None:
                start = end + 1 - token[1]
                if start:
                    before = last[start][0]
                    fits = known.get(before << 32 | token[0])
                    if fits is None:
                        fits = stable(before, token[0])
                    if not fits:
                        continue
                last[end + 1] = token
        ids, end = [], len(letters)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return array.array("i", ids[::-1]).tobytes()

    def _plain(self, text: str) -> bytes:
        find = PLAIN_WORD if text.isascii() or other_numbers().isdisjoint(set(text)) else WORD
        return b"".join(map(self.words.__getitem__, find.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as bytes of 32-bit integers."""
        if self.split_added is None or not any(token in text for token in self.added):
            return self._plain(text)
        return b"".join(array.array("i", [self.added[part]]).tobytes() if part in self.added else self._plain(part) for part in self.split_added.split(text))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@functools.cache
def codec(path: str) -> Codec:
    """One codec per vocabulary file and worker."""
    return Codec(path)


def encode(docs: DataFrame, vocabulary: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: (``doc_id``, ``ids`` array of int), one row per row of ``docs``.

    ``vocabulary`` is the path of a byte-level vocabulary file that each executor
    can open. Null and empty texts give an empty array. An added token such as an
    end-of-text mark is one id wherever its string stands in a text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = codec(vocabulary).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [encode_text(t) if t else b"" for t in rows.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.record_batch([rows.column(0), lists], ["doc_id", "ids"])

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of each row spell; null and empty arrays spell the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = codec(vocabulary).decode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [decode_ids(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in rows.column(1)]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def digests(decoded: DataFrame) -> DataFrame:
    """``ids`` of (``doc_id``, ``ids``, ``text``) with sizes and checksums: ids in decimal joined by commas, and the text in UTF-8."""
    return decoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_corpus(docs: DataFrame) -> DataFrame:
    """Encode ``docs`` with the vocabulary in TOKENIZER_DIR, decode the ids again and return them with their digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digests(decode(encode(docs, vocabulary), vocabulary))


def encode_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return token counts with checksums of both."""
    return encode_corpus(spark.read.parquet(f"{folder}/documents.parquet")).drop("ids")
