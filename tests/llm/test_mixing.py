"""Source mixes against step-by-step sharing, and token counts against plain sums."""

import os

import pytest

from immostar.llm import bpe, lengths, mixing


def shared_by_steps(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        part = {s: (left - sum(full.values())) * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if part[s] > most * sizes[s] + 1e-9]
        if not over:
            return full | part
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 50, "c": 3, "d": 7, None: 100}, {"x": 0, "y": 9}, {"only": 12}, {"é": 3, "z": 5, "Z": 8}])
def test_targets_against_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(shared_by_steps(sizes))


def test_taken_words_come_near_the_targets(spark):
    rows = [(i, "w " * (i % 90), "hot" if i % 3 else f"s{i % 7}", 1) for i in range(3000)] + [(None, None, None, 1), (1, "a b", None, 1), (1, "a b", None, 1), (2, " \t", "blank", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, mixing.mix(docs).collect()))
    taken, target = {}, {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
    for source in target:
        assert abs(taken[source] - target[source]) <= 90, source
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns and copies.count() == sum(r.copies for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_context_limits_against_plain_sums(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a", "the cat", "the cat", "word " * 1500, "x y z " * 700, "é" * 50, " " * 1_000_000 + "x", "a <|endoftext|>"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n_tokens int")
    histogram = lengths.length_histogram(docs, path)
    encode = bpe.codec(path).encode
    sizes = [len(encode(t or "")) // 4 for t in texts]
    rows = lengths.context_limits(histogram).collect()
    assert {r.context_limit for r in rows} == set(sizes)
    for r in rows:
        kept = sum(min(s, r.context_limit) for s in sizes)
        within = sum(s <= r.context_limit for s in sizes)
        assert (r.docs_within, r.docs_longer, r.tokens_total, r.tokens_kept, r.tokens_cut) == (within, len(sizes) - within, sum(sizes), kept, sum(sizes) - kept)
        assert r.quantile == pytest.approx(within / len(sizes))
    asked = {r.context_limit: r.tokens_kept for r in lengths.truncated_totals(histogram, [0, 3, 10**6]).collect()}
    assert asked == {limit: sum(min(s, limit) for s in sizes) for limit in (0, 3, 10**6)}
    assert lengths.context_limits(lengths.length_histogram(docs.limit(0), path)).count() == 0
