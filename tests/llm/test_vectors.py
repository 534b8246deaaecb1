"""Vector search and vector near-duplicates against brute force."""

import numpy as np
import pytest

from immostar.llm import hashing, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def clustered(n: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, 64))
    rows[n // 2:] = rows[rng.integers(0, 40, n - n // 2)] + rng.normal(scale=0.1, size=(n - n // 2, 64))
    return rows.astype(np.float32)


def odd_rows(size: int = 64) -> list[tuple]:
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [0.0] * size, [nan] * size, [inf] + [1.0] * (size - 1), [None] + [1.0] * (size - 1)]
    return [(10_000 + 20 * i, v, 1, 0) for i, v in enumerate(bad)] + [(-20, [1.0, 2.0, 3.0], 1, 0)]


def test_recall_and_order_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEX_ROWS", 900)
    rows = clustered(2500, 1) * np.linspace(0.5, 2, 2500, dtype=np.float32)[:, None]
    docs = spark.createDataFrame([(i, v.tolist(), 1, 0) for i, v in enumerate(rows)] + odd_rows(), SCHEMA)
    found = neighbours.nearest(docs, docs.where("vec_id % 20 = 0")).toPandas()
    exact, hits = rows.astype(np.float64), 0
    assert set(found.query_id) == set(range(0, 2500, 20))
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        scores = exact @ exact[query]
        assert group["rank"].tolist() == list(range(1, 21)) and query not in set(group.vec_id)
        assert np.allclose(group.score, scores[group.vec_id], rtol=1e-12)
        assert sorted(zip(-group.score, group.vec_id)) == list(zip(-group.score, group.vec_id))
        scores[query] = -np.inf
        hits += len(set(group.vec_id) & set(np.argsort(-scores)[:20]))
    assert hits / (20 * 125) >= 0.95


def test_ties_few_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(20, [1.0, 0.0], 1, 0), (7, [2.0, 0.0], 1, 0), (3, [2.0, 5.0], 1, 0), (5, [-1.0, 0.0], 1, 0), (None, [1.0, 1.0], 1, 0)], SCHEMA)
    found = neighbours.nearest(docs, docs.where("vec_id % 20 = 0")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(20, 1, 3, 2.0), (20, 2, 7, 2.0), (20, 3, 5, -1.0)]
    assert neighbours.nearest(docs.limit(0), docs).count() == 0
    assert neighbours.nearest(docs, docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [20, 1500])
def test_links_against_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(hashing, "TILE_ROWS", tile_rows)
    rows = clustered(700, 2)
    rows[600:650] = rows[5]
    labels = [None if i % 50 == 49 else i % 2 for i in range(700)]
    docs = spark.createDataFrame([(i, v.tolist(), labels[i], 0) for i, v in enumerate(rows)] + odd_rows(), SCHEMA)
    found = {r.vec_id: r for r in hashing.near_duplicates(docs).collect()}
    assert len(found) == 700 + len(odd_rows())
    units = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    near = (units @ units.T >= 0.93) & same & ~np.eye(700, dtype=bool)
    links = np.array([found[i].n_links for i in range(700)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.995 * near.sum()
    root = np.arange(700)
    for _ in range(50):
        root = np.minimum(root, np.where(near, root, 700).min(axis=1))
    assert (np.array([found[i].component_id for i in range(700)]) == root).mean() > 0.99
    for i, *_ in odd_rows():
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert hashing.near_duplicates(docs.limit(0)).count() == 0
