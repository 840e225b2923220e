"""Similarity classes against a comparison of all pairs of shingle sets."""

import random

import numpy as np
import pytest

from strata.llm import set_join


def brute_set(text, width):
    words = text.encode().lower().split() if text else []
    return {b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_classes(rows, width, percent):
    sets = [brute_set(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(doc_id, len(sets[i]), least.get(find(i)) if sets[i] else doc_id) for i, (doc_id, _) in enumerate(rows)]


def made_up_texts(rng):
    words = [f"w{i}" for i in range(500)]
    line = rng.choices(words, k=12)  # stands in a third of the texts
    texts = []
    for k in range(60):
        base = rng.choices(words, k=rng.choice([4, 8, 15, 40, 120, 300]))
        if k % 3 == 0:
            base += line
        for _ in range(rng.choice([0, 1, 2, 9])):  # copies with some words changed, left out or repeated
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, max(1, len(base) // 25)])):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([["new"], [], copy[at : at + 1] * 2, [rng.choice(words)]])
            texts.append(" ".join(copy))
        texts.append("\t".join(base).upper())
    chain = rng.choices(words, k=100)
    for i in range(0, 40, 4):  # neighbours are similar, the ends are not
        texts.append(" ".join(chain[i : i + 60]))
    return texts


@pytest.mark.parametrize("boundary", [None, 0, 60])
def test_classes_equal_brute_force(spark, monkeypatch, boundary):
    texts = made_up_texts(random.Random(4))
    rows = [(i + 10, t) for i, t in enumerate(texts)]
    rows += [(3, texts[5]), (3, texts[5]), (None, texts[5]), (None, "words without any partner at all in here"), (1, None), (2, ""), (4, " \n"), (5, "É"), (6, "é")]
    rows.append((7, " ".join(f"long{i % 9000}" for i in range(20000))))
    if boundary is not None:
        learn = set_join.learn_order
        monkeypatch.setattr(set_join, "learn_order", lambda *a: learn(*a)._replace(boundary=boundary))
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, key string, n int")
    found = set_join.similarity_classes(docs).collect()
    order = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found), key=order) == sorted(brute_classes(rows, 5, 80), key=order)


def test_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    texts = []  # made up: copies with up to 14 words replaced; from nine on they are unlike the others
    for i in range(300):
        copy = list(base)
        for k, at in enumerate(rng.sample(range(0, 400, 6), i % 15)):
            copy[at] = f"new{i}x{k}"
        texts.append(" ".join(copy))
    compared = []
    similar = set_join.similar
    monkeypatch.setattr(set_join, "similar", lambda pairs, *a: compared.append(pairs.count()) or similar(pairs, *a))
    rows = list(enumerate(texts))
    found = set_join.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(brute_classes(rows, 5, 80))
    assert sum(compared) < 3 * len(texts), compared


def test_order_counts_every_document(spark):
    line = "a line that stands in many texts"
    texts = [f"{line} {i} {' '.join(f'own{i}x{k}' for k in range(9))}" for i in range(12_000)]
    order = set_join.learn_order(spark.createDataFrame([(t,) for t in texts], "text string"), 5)
    frequent = set_join.shingle_set(line, 5)
    assert (order.count[set_join.counters(frequent)] >= len(texts)).all()
    arranged, count = order.arrange(set_join.shingle_set(texts[7], 5))
    assert set(arranged[-len(frequent):]) == set(frequent) and (count[: -len(frequent)] == 0).all()


def test_empty_table(spark):
    assert set_join.similarity_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_maps_never_differ_more_than_sets(spark):
    rng = np.random.default_rng(2)
    rows = []
    for n in (1, 5, 120, 130, 500, 520):
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        b = np.unique(np.concatenate((a[n // 9 :], rng.integers(0, 2**63, n // 5).astype(np.uint64))))
        rows.append((set_join.parity_map(a).tolist(), set_join.parity_map(b).tolist(), len(np.setxor1d(a, b))))
    maps = spark.createDataFrame(rows, "a array<long>, b array<long>, apart long")
    for r in maps.select(set_join.differing_bits(maps.a, maps.b).alias("bits"), "apart").collect():
        assert r.apart / 2 < r.bits <= r.apart or r.apart == 0 == r.bits
