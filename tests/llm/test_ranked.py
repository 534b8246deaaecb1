"""Ranked search against scores worked out one by one. Texts are made up for the test."""

import math
import random
import re

import numpy as np

from immostar.llm import ranked as R


def one_by_one(docs, items, top):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    found = [(i, split(t)) for i, t in docs if split(t)]
    total = sum(len(t) for _, t in found)
    out = []
    for item, text in items:
        scores = []
        for i, words in found:
            length, score = 100 - 50 + 50 * len(words) * len(found) // total, 0
            for term in set(split(text)):
                holding = sum(term in w for _, w in found)
                weight = math.floor(1000 * math.log((2 * len(found) + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * words.count(term) // (1000 * words.count(term) + 20 * length))
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(R, "QUERIES", 4)
    monkeypatch.setattr(R, "TERM_TILE", 7)
    monkeypatch.setattr(R, "DOC_TILE", 16)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["Été", "日本", "ÉTÉ", "a b", "X9"]
    docs = [(i, " -".join(rng.choices(words, k=rng.randrange(30)))) for i in range(150)]
    docs += [(200 + i, "w1 w2 W2") for i in range(30)] + [(300, None), (301, ""), (302, "?!"), (303, "w3 " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(9)] + [(20, None), (21, "nowhere"), (22, "w1, w2; w1")]
    got = R.search(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), top=20,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == one_by_one(docs, items, 20)


def test_best_keeps_ties_with_smaller_ids(monkeypatch):
    monkeypatch.setattr(R, "HELD", 5)
    best = R.Best(1, 3)
    for ids in ([9, 8], [7, 6], [5, 4], [3, 2]):
        best.add(np.array([[5, 5]]), np.array(ids))
    assert best.pick()[2].tolist() == [2, 3, 4]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert R.search(none, items).count() == 0
    assert R.search(items.toDF("doc_id", "text"), items.limit(0)).count() == 0
