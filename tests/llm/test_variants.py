"""Spelling variants against comparison of all pairs of words. The words are made up for the test."""

import random
from collections import Counter

from immostar.llm import variants as V


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def edits(word, letters, rng):
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + rng.choice(letters) + word[i:], word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i + 1 :]])


def made_up(seed, letters, n):
    """Words with shared beginnings and endings, and edits of them."""
    rng = random.Random(seed)
    parts = ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 6))) for _ in range(25)]
    words = {"".join(rng.choice(parts) for _ in range(3)) for _ in range(n)}
    words |= {edits(w, letters, rng) for w in sorted(words) for _ in range(2)}
    words |= {"a" * k for k in range(6, 12)}
    return sorted(w for w in words if len(w) >= 6)


def test_bound_covers_every_edit():
    rng = random.Random(2)
    for letters in ("ab", "abcdeé"):
        words = made_up(1, letters, 120)
        counts = Counter(w[i : i + k] for w in words for k in (2, 3, 4) for i in range(len(w) - k + 1))
        for least in (5, 40, 200):
            grams = V.Grams({g: n for g, n in counts.items() if len(g) == 2 or all(counts[g[:k]] > least for k in range(2, len(g)))})
            for word in words:
                mine = grams.decompose(word)
                for _ in range(12):
                    other = edits(word, letters, rng)
                    theirs = Counter(other[s:e] for s, e in grams.decompose(other))
                    shared = sum((Counter(word[s:e] for s, e in mine) & theirs).values())
                    assert shared >= len(mine) - grams.affected(word, mine), (word, other)


def test_near_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(V, "FREQUENT", 20)
    for letters in ("abc", "abcdefghijklmnoé"):
        words = made_up(3, letters, 250)
        found = {tuple(r) for r in V.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
        assert found == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark):
    counts = {"maison": 1000, "maisson": 40, "maissson": 6, "maisoon": 900, "voiture": 10, "voitures": 49, "jardin": 7, "éléphant": 5, "elephant": 90, "barque": 5, "marque": 50, "masque": 50}
    rows = V.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    got = {r["word"]: (r["form"], r["root"], r["n_near"], r["form_n"]) for r in rows}
    assert got == {
        "maison": (None, "maison", 2, None), "maisson": ("maison", "maison", 3, 1000), "maissson": ("maisson", "maison", 1, 40), "maisoon": (None, "maisoon", 2, None),
        "voiture": (None, "voiture", 1, None), "voitures": (None, "voitures", 1, None), "jardin": (None, "jardin", 0, None),
        "éléphant": (None, "éléphant", 0, None), "elephant": (None, "elephant", 0, None),
        "barque": ("marque", "marque", 1, 50), "marque": (None, "marque", 2, None), "masque": (None, "masque", 1, None),
    }


def test_words_of_odd_texts(spark):
    texts = ["Maison MAISON maison-maison", None, "", "maison" + chr(0x153) + "maison 日本語maisonÀ", "x" * 200_000, "É" * 6 + " éééééé"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    assert {tuple(r) for r in V.word_counts(docs, occurrences=1).collect()} == {("maison", 6), ("maisonÀ", 1), ("x" * 200_000, 1), ("É" * 6, 1), ("é" * 6, 1)}
    assert V.spelling_variants(docs.limit(0)).count() == 0
    assert {r["word"] for r in V.spelling_variants(docs).collect()} == {"maison"}
