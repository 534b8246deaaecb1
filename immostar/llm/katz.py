"""A word model with Katz backoff: how likely is each text, given the corpus?

The corpus is counted in words and in pairs of neighbouring words. Good-Turing
discounts take some probability from what was seen, and each word's backoff
weight hands exactly that much to the words never seen after it. Words and pairs
are 64-bit hashes throughout, dealt out in groups of bounded size, so neither
the vocabulary nor the pairs have to fit anywhere. A group's pairs lie packed in
a few rows: a hash takes its eight bytes there and a count hardly more than one.

The log probability of a text falls into one part per word and one per known
pair: a pair found in the model replaces the backoff path by its own value.
Every word is also the first of exactly one pair, so the group of a pair knows
both parts.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.llm.storage import forget, saved
from immostar.llm.training import fold

#: The token after the last word of a text. It also stands before the first.
END = np.uint64(0x5851F42D4C957F2D)
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: The most frequent words whose counts every task holds while pairs are counted; the rest are joined.
HELD_ENTRIES = 1_000_000
#: Tokens of the corpus for each group of pairs.
GROUP = 500_000
#: A word that occurs more often has its pairs spread over all groups; those of any other word are in one group.
OFTEN = 100_000
#: Tokens that a task packs together.
PACKED = 1_000_000
#: Texts are scored in so many parts, one after the other: only one part's pairs are on disk at a time.
PARTS = 3
#: Bytes of text that are hashed together.
TOGETHER = 1_500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTES = np.random.default_rng(17).integers(0, 2**64, 256, np.uint64)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the differences between keys over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(3) + mixed(word + _ODD))


class Words:
    """Hashes the words of many texts at once, with powers kept from one call to the next."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All tokens in order, each text closed by END, and the number of the text that each belongs to.

        A word's hash is a polynomial in its bytes: the difference of two running sums, shifted back to the start.
        """
        data = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
        size = int(offsets[-1] - offsets[0])
        raw = _LOWER[np.frombuffer(data.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]] if size else np.empty(0, np.uint8)
        if size >= len(self.powers):
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _ODD)], dtype=np.uint64)
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE)], dtype=np.uint64)
        inside = ~_SPACE[raw]
        cuts = offsets[:-1] - offsets[0]
        breaks = np.ones(size + 1, bool)
        breaks[1:size] = ~inside[:-1]
        breaks[cuts] = True
        starts = np.flatnonzero(inside & breaks[:-1])
        last = np.ones(size, bool)
        last[:-1] = ~inside[1:] | breaks[1:size] & inside[1:] & inside[:-1]
        ends = np.flatnonzero(inside & last) + 1
        sums = np.r_[np.uint64(0), np.cumsum(_BYTES[raw] * self.powers[:size], dtype=np.uint64)]
        hashes = mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        of = np.searchsorted(cuts, starts, side="right") - 1
        tokens, text = np.full(len(hashes) + len(data), END), np.zeros(len(hashes) + len(data), np.int64)
        at = np.arange(len(hashes)) + of
        tokens[at], text[at] = hashes, of
        text[np.cumsum(np.bincount(of, minlength=len(data)) + 1) - 1] = np.arange(len(data))
        return tokens, text


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about TOGETHER bytes of text, or one text."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + TOGETHER, side="right")))
            yield batch.slice(at, end - at)
            at = end


def _long(keys: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(keys).view(np.int64))


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = Words()
    for batch in _chunks(batches):
        keys, n = np.unique(words(batch["text"])[0], return_counts=True)
        yield pa.record_batch([_long(keys), pa.array(n)], ["word", "n"])


def discounts(seen: list[int]) -> list[float]:
    """Factors for counts 1 to DISCOUNTED, given how many things were seen once, twice and so on, one further.

    Where the counts are too few or too uneven for Good-Turing's estimate, half an occurrence is taken instead.
    """
    common = (DISCOUNTED + 1) * seen[DISCOUNTED] / seen[0] if seen[0] else 1.0
    out = []
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * seen[r] / (r * seen[r - 1]) - common) / (1 - common) if seen[r - 1] and common < 1 else 0.0
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return out


def _discounted(n: str, factors: list[float]) -> Column:
    return F.col(n) * F.coalesce(F.get(F.array(*map(F.lit, factors)), F.col(n).cast("int") - 1), F.lit(1.0))


def _seen() -> list[Column]:
    return [F.count_if(F.col("n") == r).alias(f"n{r}") for r in range(1, DISCOUNTED + 2)]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[int | None]]]:
    """Tokens of about PACKED tokens' worth of whole texts: each one's predecessor, itself, its text's number, and the texts' ids."""
    words, held, ids, size = Words(), [], [], 0
    for batch in _chunks(batches):
        tokens, of = words(batch["text"])
        held.append((tokens, of + len(ids)))
        ids += batch["doc_id"].to_pylist()
        size += len(tokens)
        if size >= PACKED:
            yield _joined(held, ids)
            held, ids, size = [], [], 0
    if held:
        yield _joined(held, ids)


def _joined(held: list[tuple[np.ndarray, np.ndarray]], ids: list[int | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int | None]]:
    tokens, of = map(np.concatenate, zip(*held))
    return np.r_[END, tokens[:-1]], tokens, of, ids


def places(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` keys are in a sorted ``table``, and whether they are there at all."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return place, table[place] == wanted


def packed(numbers: np.ndarray) -> bytes:
    """Small whole numbers by significance of their bytes, so that the many zeros lie together and compress."""
    return np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(unpacked, column.to_pylist())])


class Groups:
    """Deals pairs out: by their first word, or one by one where that word is in ``often``."""

    def __init__(self, often: np.ndarray, count: int):
        self.often, self.count = often, np.uint64(count)

    def rows(self, before: np.ndarray, keys: np.ndarray, *numbers: np.ndarray) -> Iterator[tuple[int, bytes, ...]]:
        """One row per group: its number, first words, keys of the pairs, and what else belongs to each pair."""
        first = mixed(before)
        group = (np.where(places(self.often, before)[1], keys, first) >> np.uint64(32)) * self.count >> np.uint64(32)
        # Pairs of the same first word lie together, which compresses well.
        order = (group << np.uint64(40) | first >> np.uint64(40) << np.uint64(16) | keys >> np.uint64(48)).argsort()
        group, before, keys, numbers = group[order], before[order], keys[order], [x[order] for x in numbers]
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield int(group[a]), before[a:b].tobytes(), keys[a:b].tobytes(), *(packed(x[a:b]) for x in numbers)


#: Pairs of one group: ``n`` occurrences each, and ``total`` ones of the second word.
PAIRS = "group long, before binary, keys binary, n binary, total binary"


def _batch(rows: Iterable[tuple], columns: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(schema), schema.types)], schema=schema)


def _counted_together(pairs: pa.Table) -> pa.Table:
    """Every pair of a group once, ordered by first word, and how many were seen once, twice and so on."""
    before, keys, n, total = _keys(pairs["before"]), _keys(pairs["keys"]), _numbers(pairs["n"]), _numbers(pairs["total"])
    order = np.lexsort((keys, before))
    before, keys = before[order], keys[order]
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (before[1:] != before[:-1])])
    n = np.add.reduceat(n[order], first)
    seen = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1].tolist()
    row = pairs["group"][0].as_py(), before[first].tobytes(), keys[first].tobytes(), packed(n), packed(total[order][first]), seen
    return pa.Table.from_batches([_batch([row], PAIRS + ", seen array<long>")])


def _cut(n: np.ndarray, factors: list[float]) -> np.ndarray:
    return n * np.array([*factors, 1.0])[np.minimum(n, DISCOUNTED + 1) - 1]


class Backoff:
    """Turns the counts of a group of pairs into entries of the model."""

    def __init__(self, words: list[float], scale: float, unknown: float, pairs: list[float]):
        self.words, self.scale, self.unknown, self.pairs = words, scale, unknown, pairs
        #: Words whose pairs are spread, sorted, with their ``sums`` over all groups.
        self.often, self.often_sums = np.empty(0, np.uint64), np.empty((3, 0))

    def chance(self, n: np.ndarray) -> np.ndarray:
        """Probability of a word that occurs ``n`` times, whatever comes before it."""
        return _cut(n, self.words) * self.scale

    def sums(self, before: np.ndarray, n: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each first word starts; its occurrences, the discounted ones, and the chance of the words seen after it."""
        starts = np.flatnonzero(np.r_[True, before[1:] != before[:-1]][:len(before)])
        return starts, np.stack([np.add.reduceat(x, starts) if len(x) else x for x in (n.astype(float), _cut(n, self.pairs), self.chance(total))])

    def _weights(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, cut, chance = sums
        # At least one part in n + 1 is left for words that were never seen after this one.
        left = np.maximum(1 - cut / n, 1 / (n + 1))
        return left / (1 - chance), (1 - left) * n / cut

    def _word_entries(self, words: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        n = np.rint(sums[0]).astype(np.int64)
        return words, n, np.log10(self.chance(n)) + np.log10(self._weights(sums)[0]) - math.log10(self.unknown), np.log10(n + 1), np.ones(len(n), np.int32)

    def often_entries(self) -> tuple[np.ndarray, ...]:
        return self._word_entries(self.often, self.often_sums)

    def entries(self, before: np.ndarray, keys: np.ndarray, n: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, ...]:
        """Key, count, value, plain value and ``known`` of the pairs and of their first words, but for those in ``often``."""
        starts, sums = self.sums(before, n, total)
        words = before[starts]
        place, spread = places(self.often, words)
        sums[:, spread] = self.often_sums[:, place[spread]]
        weight, scale = self._weights(sums)
        times = np.diff(np.r_[starts, len(before)])
        value = np.log10(_cut(n, self.pairs) / self.chance(total)) + np.repeat(np.log10(scale / sums[0] / weight), times)
        nothing = np.zeros(len(n))
        return tuple(map(np.concatenate, zip(self._word_entries(words[~spread], sums[:, ~spread]), (keys, n, value, nothing, nothing.astype(np.int32)))))


def _pairs(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return _keys(table["before"]), _keys(table["keys"]), _numbers(table["n"]), _numbers(table["total"])


class Model:
    """Entries that add up to the log10 probability of a text.

    ``entries`` has a ``key`` for each known word and pair, its ``value`` against
    that of an unknown word, and for words ``plain``, the same for add-one
    estimates, with ``known`` 1. They are worked out from ``pairs`` when read.
    """

    def __init__(self, docs: DataFrame, *, text: str = "text"):
        docs = docs.select(F.lit(None).cast("long").alias("doc_id"), F.col(text).alias("text"))
        words = saved(docs.mapInArrow(_counted_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
        self.tokens, self.distinct, *seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), *_seen()).first()
        factors = discounts(seen)
        kept = words.agg(F.sum(_discounted("n", factors))).first()[0] or 0.0
        # What the discounts leave is the chance of an unknown word; at the least, as much as add-one estimates give it.
        least = 1 / (self.tokens + self.distinct + 1)
        self.unknown = max(1 - kept / self.tokens, least) if self.tokens else 1.0
        scale = (1 - self.unknown) / kept if kept else 0.0

        often = np.sort(words.where(F.col("n") > OFTEN).toArrow()["word"].to_numpy().view(np.uint64))
        self.groups = Groups(often, self.tokens // GROUP + 1)
        self.pairs = saved(self._counted(docs, words).groupBy("group").applyInArrow(_counted_together, PAIRS + ", seen array<long>"), "pairs")
        forget(words)
        seen = self.pairs.agg(*(F.coalesce(F.sum(F.col("seen")[r]), F.lit(0)) for r in range(DISCOUNTED + 1))).first()
        self.backoff = Backoff(factors, scale, self.unknown, discounts(list(seen)))
        if len(often):
            self._add_often(often)
        self.entries = self._entries()

    def _counted(self, docs: DataFrame, words: DataFrame) -> DataFrame:
        """Pairs of all texts in rows of PAIRS, each pair at most once per PACKED tokens."""
        held, groups = frequent(words), self.groups
        order = (known := held["word"].to_numpy().view(np.uint64)).argsort()
        known, totals = known[order], held["n"].to_numpy()[order]

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
            for before, word, _, _ in _gathered(batches):
                keys, first, n = np.unique(pair_keys(before, word), return_index=True, return_counts=True)
                yield before[first], word[first], keys, n, *places(known, word[first])

        def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for before, _, keys, n, place, here in found(batches):
                if here.any():
                    yield _batch(groups.rows(before[here], keys[here], n[here], totals[place[here]]), PAIRS)

        def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for before, word, _, n, _, here in found(batches):
                yield pa.record_batch([_long(before[~here]), _long(word[~here]), pa.array(n[~here])], ["before", "word", "n"])

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for batch in batches:
                rows.append(batch)
                size += batch.num_rows
                if size >= PACKED:
                    yield from together(rows)
                    rows, size = [], 0
            yield from together(rows)

        def together(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if sum(b.num_rows for b in rows):
                table = pa.Table.from_batches(rows)
                before, word = (table[c].to_numpy().view(np.uint64) for c in ("before", "word"))
                yield _batch(groups.rows(before, pair_keys(before, word), table["n"].to_numpy(), table["total"].to_numpy()), PAIRS)

        counted = docs.mapInArrow(common, PAIRS)
        if len(known) == self.distinct:
            return counted
        totals_of = words.select("word", F.col("n").alias("total")).hint("shuffle_hash")
        return counted.union(docs.mapInArrow(rare, "before long, word long, n long").join(totals_of, "word").select("before", "word", "n", "total").mapInArrow(dealt, PAIRS))

    def _add_often(self, often: np.ndarray) -> None:
        """Add up what the groups know of the words whose pairs are spread."""
        backoff = self.backoff

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    before, _, n, total = _pairs(batch.slice(i, 1))
                    starts, sums = backoff.sums(before, n, total)
                    here = places(often, before[starts])[1]
                    yield pa.record_batch([_long(before[starts][here]), *map(pa.array, sums[:, here])], ["word", "n", "cut", "chance"])

        sums = self.pairs.mapInArrow(run, "word long, n double, cut double, chance double").groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "cut", "chance"))).toArrow()
        order = sums["word"].to_numpy().view(np.uint64).argsort()
        backoff.often, backoff.often_sums = often, np.stack([sums[c].to_numpy()[order] for c in ("n", "cut", "chance")])

    def _entries(self) -> DataFrame:
        backoff, names = self.backoff, ["key", "n", "value", "plain", "known"]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    keys, *rest = backoff.entries(*_pairs(batch.slice(i, 1)))
                    yield pa.record_batch([_long(keys), *map(pa.array, rest)], names)

        entries = self.pairs.mapInArrow(run, "key long, n long, value double, plain double, known int")
        if not len(backoff.often):
            return entries
        keys, *rest = backoff.often_entries()
        return entries.union(entries.sparkSession.createDataFrame(pa.table([_long(keys), *map(pa.array, rest)], names)))


def frequent(words: DataFrame) -> pa.Table:
    """The words with the highest counts, HELD_ENTRIES at most: all down to the lowest count for which they fit."""
    upto = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = words.groupBy("n").agg(F.count("*").alias("words")).select("n", upto.alias("upto")).where(F.col("upto") <= HELD_ENTRIES).agg(F.min("n")).first()[0]
    return words.where(F.col("n") >= F.lit(least)).toArrow()


#: Pairs of some texts in one group: ``n`` occurrences in text number ``of`` of a ``pack``. One row of each pack has the texts' ids.
ASKED = "group long, before binary, keys binary, of binary, n binary, pack long, ids array<long>"
#: What a group knows of the texts ``of`` a pack: tokens, known ones, and the sums of plain values and of values.
ANSWERED = "pack long, ids array<long>, of binary, n binary, known binary, plain binary, value binary"
SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score(docs: DataFrame, model: Model, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, one row per row of ``docs``.

    Returns (``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``).
    A null or empty text consists of its end only. An empty training corpus
    knows no word and gives every text probability 1.
    """
    groups, backoff = model.groups, model.backoff
    unknown, plain = math.log10(model.unknown), -math.log10(model.tokens + model.distinct + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack, (before, word, of, ids) in enumerate(_gathered(batches), TaskContext.get().partitionId() << 33):
            keys = pair_keys(before, word)
            # Each pair is asked for once per text.
            _, first, n = np.unique(mixed(keys + of.astype(np.uint64) * _ODD), return_index=True, return_counts=True)
            rows = groups.rows(before[first], keys[first], of[first], n)
            yield _batch([(*row, pack, None if i else ids) for i, row in enumerate(rows)], ASKED)

    def answer(asked: pa.Table, pairs: pa.Table) -> pa.Table:
        known = [np.concatenate(x) for x in zip(backoff.entries(*_pairs(pairs)), backoff.often_entries())]
        order = known[0].argsort()
        table, _, *values = (x[order] for x in known)
        rows = []
        for row in asked.to_pylist():
            of, n = unpacked(row["of"]), unpacked(row["n"])
            sums = np.zeros((3, of.max() + 1))
            for c in ("before", "keys"):
                place, here = places(table, np.frombuffer(row[c], np.uint64))
                for total, value in zip(sums, values):
                    total += np.bincount(of[here], value[place[here]] * n[here], len(total))
            tokens = np.bincount(of, n).astype(np.int64)
            texts = np.flatnonzero(tokens)
            value, base, found = sums[:, texts]
            rows.append((row["pack"], row["ids"], packed(texts), packed(tokens[texts]), packed(np.rint(found)), base.tobytes(), value.tobytes()))
        return pa.Table.from_batches([_batch(rows, ANSWERED)])

    def total(answers: pa.Table) -> pa.Table:
        ids = next(x for x in answers["ids"].to_pylist() if x is not None)
        of = _numbers(answers["of"])
        n, known = (np.bincount(of, _numbers(answers[c]), len(ids)) for c in ("n", "known"))
        base, value = (np.bincount(of, _keys(answers[c]).view(np.float64), len(ids)) for c in ("plain", "value"))
        columns = [pa.array(ids, pa.int64()), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(n * plain + base), pa.array(n * unknown + value)]
        return pa.table(columns, [c.split()[0] for c in SCORED.split(", ")])

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pairs, part = model.pairs.drop("seen").groupBy("group"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(PARTS))
    return functools.reduce(DataFrame.union, (
        saved(docs.where(part == i).mapInArrow(ask, ASKED).groupBy("group").cogroup(pairs).applyInArrow(answer, ANSWERED).groupBy("pack").applyInArrow(total, SCORED), "scores")
        for i in range(PARTS)
    ))


def text_likelihood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model of six folds in seven."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = Model(docs.where(fold("doc_id", 7) != 2))
    return score(docs, model).select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
