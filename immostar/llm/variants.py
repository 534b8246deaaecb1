"""Spelling variants: frequent words one edit apart, found with an index of variable-length grams.

Grams of two letters are in every word and make long lists, long grams change
too much with one edit. The dictionary therefore extends a gram only while it is
frequent. A word falls into the longest dictionary grams that start at each place
and are not inside another. For each word follows how many of its grams a single
edit can affect at most. Two words one edit apart share all the others, so
it is enough to look up the rarest grams of each word, one more than can be
affected, and to verify what is found.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.llm.storage import forget, saved

#: Letters A to Z in lower case, the letters from À to ÿ as they are, and everything else as a space, for text in Latin-1.
LETTERS = bytes(b if b in range(0x61, 0x7B) or b >= 0xC0 else b + 32 if b in range(0x41, 0x5B) else 0x20 for b in range(256))
#: Longest gram. A gram is extended when more than one in ``EXTENDED`` of all gram places hold it, and at least ``FREQUENT`` do.
LONGEST, EXTENDED, FREQUENT = 4, 1000, 50
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000


def word_counts(docs: DataFrame, *, text: str = "text", letters: int = 6, occurrences: int = 5) -> DataFrame:
    """``word`` and ``n`` of the words with enough ``letters`` and ``occurrences`` in all whole texts.

    A word is a run of the letters A-Z, a-z and À to ÿ; A-Z count as lower case.
    Null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def handed_on() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts if len(w) >= letters]
            return pa.record_batch([pa.array(words, pa.string()), pa.array([n for w, n in counts.items() if len(w) >= letters], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    counts.update(value.as_py().encode("latin-1", "replace").translate(LETTERS).split())
                    if len(counts) >= COUNTED:
                        yield handed_on()
                        counts.clear()
        yield handed_on()

    partial = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Grams of two letters and more with the number of places that hold them.

    A longer gram is in it only if the gram without its last letter is frequent.
    Fewer than ``EXTENDED`` grams of a length are, whatever the number of words.
    """
    grams: dict[str, int] = {}
    frequent, least = None, 0
    for size in range(2, LONGEST + 1):
        places = F.sequence(F.lit(1), F.length("word") - size + 1)
        found = words.where(F.length("word") >= size).select(F.explode(places).alias("at"), "word").select(F.substring("word", F.col("at"), F.lit(size)).alias("gram"))
        if frequent is not None:
            found = found.where(F.substring("gram", 1, size - 1).isin(frequent))
        level = {r["gram"]: r["n"] for r in found.groupBy("gram").agg(F.count("*").alias("n")).collect()}
        least = least or max(sum(level.values()) // EXTENDED, FREQUENT)
        grams |= level
        frequent = [g for g, n in level.items() if n > least]
        if not frequent:
            break
    return grams


class Grams:
    """Decomposes words with one dictionary; with ``longest`` 2 into all their grams of two letters."""

    def __init__(self, dictionary: Mapping[str, int], longest: int = LONGEST):
        self.counts, self.longest = dictionary, longest
        long = [g for g in dictionary if 2 < len(g) <= longest]
        self.long, self.extended = set(long), {g[:-1] for g in long}
        self.endings = {g[i:] for g in long for i in range(1, len(g) - 1)}

    def decompose(self, word: str) -> list[tuple[int, int]]:
        """Start and end of the word's grams, none inside another."""
        out, reach = [], 0
        for start in range(len(word) - 1):
            end = start + 2
            while end < len(word) and end - start < self.longest and word[start : end + 1] in self.long:
                end += 1
            if end > reach:
                out.append((start, end))
                reach = end
        return out

    def affected(self, word: str, grams: list[tuple[int, int]]) -> int:
        """The most grams that one inserted, deleted or replaced letter can take from the word's decomposition.

        Those are the grams that hold the place, the ones before it that a
        longer gram reaching over the place may swallow, and the ones after it
        that such a gram may end on.
        """
        worst, starts = 0, [start for start, _ in grams]
        for place in range(len(word) + 1):
            # The first start from which a gram may grow over the place.
            grows = next((s for s in range(max(place - self.longest + 1, 0), place - 1) if word[s:place] in self.extended), place)
            for after in (place, place + 1):  # an insertion before the place, or a change of its letter
                covered = max((e for e in range(after + 2, min(after + self.longest, len(word) + 1)) if word[after:e] in self.endings), default=after)
                close = grams[bisect_right(starts, place - self.longest) : bisect_left(starts, after + self.longest)]
                worst = max(worst, sum((end > place or start >= grows) and (start < after or end <= covered) for start, end in close))
        return worst

    def looked_up(self, word: str) -> tuple[list[tuple[str, int]], bool]:
        """Rarest grams of the word with their places, and whether words one edit apart surely share one of them."""
        grams = self.decompose(word)
        affected = self.affected(word, grams)
        ranked = sorted((self.counts.get(word[s:e], 0), word[s:e], s) for s, e in grams)
        # Places of one gram stay together: which of them is shared is not known.
        rare = {gram for _, gram, _ in ranked[: affected + 1]}
        return [(gram, start) for _, gram, start in ranked if gram in rare], affected < len(grams)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (distinct column ``word``) that differ by exactly one letter inserted, deleted or replaced.

    Each pair is there twice, as (``word``, ``near``) and the other way round.
    Words need four letters or more. Where a word is so short that an edit can
    affect all its grams, it is also looked up by grams of two letters, of which
    an edit affects two at most.
    """
    dictionary = gram_dictionary(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, pairs = Grams(dictionary), Grams(dictionary, 2)
        for batch in batches:
            rows = []
            for word in batch.column(0).to_pylist():
                found, sure = grams.looked_up(word)
                rows += [(word, gram, at) for gram, at in found]
                if not sure:
                    rows += [(word, "." + gram, at) for gram, at in pairs.looked_up(word)[0]]
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows))), ["word", "gram", "at"])

    index = saved(words.select("word").mapInArrow(run, "word string, gram string, at long").withColumn("size", F.length("word")), "grams")
    # A gram of the shorter word stands at the same place in the longer one, or one further.
    moves = F.array(*[F.struct(F.lit(at).alias("by"), F.lit(size).alias("longer")) for at, size in ((0, 0), (0, 1), (1, 1))])
    shorter = index.select("word", "gram", "at", "size", F.inline(moves)).select(
        F.col("word").alias("a"), "gram", (F.col("at") + F.col("by")).alias("at"), (F.col("size") + F.col("longer")).alias("size")
    )
    met = shorter.join(index.withColumnRenamed("word", "b"), ["gram", "at", "size"])
    new = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    pairs = saved(met.where(new & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct(), "near-words")
    forget(index)
    return pairs.toDF("word", "near").union(pairs.select("b", "a"))


def group_variants(words: DataFrame, *, ratio: int = 5) -> DataFrame:
    """The usual spelling of each word of ``words`` (distinct ``word`` and its count ``n``).

    ``form`` is the most frequent word one edit apart (ties: the first in
    code-point order) if it occurs at least ``ratio`` times as often, else null.
    ``root`` is where following forms ends, the word itself without a form.
    ``n_near`` counts the words one edit apart, ``form_n`` is the form's count.
    An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants, or following them need not end")
    words = saved(words.select("word", "n"), "words")
    counted = near_words(words).join(words.toDF("near", "near_n"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    nearest = counted.groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    forms = saved(
        words.join(nearest, "word", "left").select(
            "word", usual["form"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-usual["less"]).alias("form_n")
        ),
        "word-forms",
    )
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where following ``root`` from word to word ends; each pass doubles the steps taken."""
    roots = saved(forms, "word-roots")
    while True:
        further = roots.toDF("root", "next")
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        longer = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        forget(roots)
        roots = longer


def spelling_variants(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Group the spelling variants among the frequent words of all whole texts; see ``word_counts`` and ``group_variants``."""
    return group_variants(word_counts(docs, text=text))
