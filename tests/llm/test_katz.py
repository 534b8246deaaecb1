"""The word model against counting in plain Python, and its probabilities against one."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from immostar.llm import katz

#: Made up for the test: repeated phrases, odd white space, upper case and other scripts.
TEXTS = ["the cat sat on the mat"] * 4 + ["The dog\tsat\n on the  log", "", None, " \r\n ", "a\x1cb ÉTÉ été", "the the the the cat", "on the mat sat the dog and the cat"] * 3


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def test_hashing_sees_the_same_words():
    found, of = katz.Words()(pa.array(TEXTS + ["x" * 50, "tail"]))
    want = [(i, w) for i, t in enumerate(TEXTS + ["x" * 50, "tail"]) for w in tokens(t)]
    assert of.tolist() == [i for i, _ in want]
    names = dict(zip(found.tolist(), [w for _, w in want]))
    assert [names[h] for h in found.tolist()] == [w for _, w in want] and len(names) == len({w for _, w in want})


@pytest.mark.parametrize("held", [3, 400_000])
def test_scores_against_plain_counting(spark, monkeypatch, held):
    monkeypatch.setattr(katz, "HELD_ENTRIES", held)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, score int")
    model = katz.Model(docs)
    new = [*TEXTS[:8], "the unseen cat", "dog mat dog", "cat"]
    rows = katz.score(spark.createDataFrame([(i, t) for i, t in enumerate(new)] + [(None, "cat")], "doc_id long, text string"), model).collect()
    assert len(rows) == len(new) + 1
    words = Counter(w for t in TEXTS for w in tokens(t))
    pairs = Counter(p for t in TEXTS for p in zip([None, *tokens(t)], tokens(t)))
    n, v = sum(words.values()), len(words)
    assert (model.tokens, model.distinct) == (n, v)

    def seen(counts):
        times = Counter(counts.values())
        return katz.discounts([times[r] for r in range(1, katz.DISCOUNTED + 2)])

    def cut(count, factors):
        return count * (factors[count - 1] if count <= len(factors) else 1)

    single = {w: cut(c, seen(words)) / n for w, c in words.items()}
    unknown = 1 - sum(single.values())
    after = defaultdict(dict)
    for (a, b), c in pairs.items():
        after[a][b] = cut(c, seen(pairs)) / words[a]
    weight = {}
    for a, found in after.items():
        total = sum(found.values())
        left = max(1 - total, 1 / (words[a] + 1))
        after[a] = {b: q * (1 - left) / total for b, q in found.items()}
        weight[a] = left / (1 - sum(single[b] for b in found))
        assert sum(after[a].values()) + weight[a] * (unknown + sum(p for b, p in single.items() if b not in found)) == pytest.approx(1)

    for row in rows:
        text = tokens("cat" if row.doc_id is None else new[row.doc_id])
        chance = [after[a][b] if b in after.get(a, {}) else weight.get(a, 1) * single.get(b, unknown) for a, b in zip([None, *text], text)]
        assert row.score == pytest.approx(sum(map(math.log10, chance)))
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in text))
        assert (row.n_tokens, row.n_known) == (len(text), sum(w in words for w in text))


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    rows = katz.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), katz.Model(none)).collect()
    assert [(r.n_tokens, r.n_known, r.base_score, r.score) for r in rows] == [(3, 0, 0, 0)]


def test_pairs_seen_once_are_known(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue owl"), (3, "red red owl owl fox fox blue blue")], "doc_id long, text string")
    model = katz.Model(docs)
    assert model.entries.where("known = 0").count() == 14
    row = katz.score(docs.where("doc_id = 2"), model).first()
    # Each of its three pairs was seen once, after a word seen three times.
    assert row.score == pytest.approx(3 * math.log10(katz.discounts([13, 1, 0, 0, 0, 0])[0] / 3))


def test_frequent_words_and_small_groups_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    want = sorted(katz.score(docs, katz.Model(docs)).collect())
    for name, value in {"GROUP": 5, "OFTEN": 4, "PACKED": 12, "TOGETHER": 30, "HELD_ENTRIES": 8}.items():
        monkeypatch.setattr(katz, name, value)
    model = katz.Model(docs)
    # Each group is one row whatever the number of its pairs, and the pairs of a frequent word are in several.
    groups = [set(katz._keys(pa.chunked_array([[r.before]])).tolist()) for r in model.pairs.collect()]
    assert len(groups) > 5 and max(sum(int(w) in g for g in groups) for w in model.groups.often) > 1
    assert [pytest.approx(tuple(r)) for r in want] == [tuple(r) for r in sorted(katz.score(docs, model).collect())]
