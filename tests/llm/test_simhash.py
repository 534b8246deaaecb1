"""SimHash groups against comparing every pair of fingerprints."""

import random

import numpy as np
import pytest

from immostar.llm import simhash
from immostar.llm.components import components
from immostar.llm.storage import tiles


def groups_by_brute_force(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 6), (7, 6)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_by_brute_force({n for link in links for n in link}, links)
    assert found == {n: r for n, r in want.items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_hot_key_meets_once(spark):
    rows = spark.range(50).selectExpr("id", "if(id < 40, 1, id) AS key")
    dealt = tiles(rows, ["key"], rows.id, tile_rows=7, cells=3).toPandas()
    met = []
    for (_, a, b), tile in dealt.groupby(["key", "tile_a", "tile_b"]):
        assert len(tile) < 40
        one, other = tile[tile.part == a].id, tile[tile.part == b].id
        met += [(min(x, y), max(x, y)) for x in one for y in other if (a != b or x < y)]
    assert len(met) == len(set(met)) == 40 * 39 // 2


def test_fingerprint_counts_bits_of_hashed_shingles():
    import xxhash

    words = [b"w%d" % (i % 37) for i in range(900)]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(b"\t" + b" \n".join(words).upper(), 4, 42) == want
    assert simhash.fingerprint(b"One  two", 4, 42) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" \n", 4, 42) == 0


@pytest.mark.parametrize("tile_rows", [5, 4000])
def test_links_against_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(150)] + [0, 2**64 - 1]
    for p in prints[:60]:
        for bits in (1, 3, 4, 5, 6):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    values = np.array(sorted(set(prints)), np.uint64).view(np.int64).tolist()
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    found = components(simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long")))
    want = groups_by_brute_force(values, near)
    assert {r.node: r.root for r in found.collect()} == {v: r for v, r in want.items() if v != r}


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, 1), (3, long.upper(), 2), (None, long, 3), (None, "solo text", 4), (None, "another one", 5), (8, "other text", 6), (8, "other text", 6), (8, "a third text", 7), (4, None, 8), (6, "", 9)]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, first_id int"))
    assert sorted(r.first_id for r in kept.collect()) == [2, 4, 5, 6, 7, 8]


def test_documents_with_nulls_ties_and_clashing_columns(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, 1), (3, long.upper(), 1), (9, long.replace("w7 ", "w8 "), 1), (4, None, 1), (2, " \t", 1), (None, "solo text", 1), (8, "other text", 1), (8, "other text", 1)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp int")).collect()
    assert len(found) == len(rows)
    group = {r.doc_id: r.component_id for r in found}
    assert (group[5], group[3], group[4], group[2], group[None], group[8]) == (3, 3, 2, 2, None, 8)
    assert {r.fingerprint for r in found if r.doc_id in (2, 4)} == {"0" * 16}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
