"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash

from strata.llm import simhash
from strata.llm.components import connected_components


def brute_print(text, n):
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, radius):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.choice([3, 30, 300])) for _ in range(40)]
    texts = [" ".join(b) for b in base]
    for b in base:  # copies and copies with one word changed
        texts.append(" ".join(b).upper())
        changed = list(b)
        changed[rng.randrange(len(b))] = "other"
        texts.append("\t".join(changed))
    return [*texts, None, "", " \n", "É é", "one", texts[2]]


def test_groups_equal_brute_force(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs, 4, 4).collect()}
    prints = {i: brute_print(t, 4) for i, t, _ in rows}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == brute_groups(prints, 4)


def test_small_tiles_find_every_link(spark):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(3):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4, 5])))
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = connected_components(simhash.link_fingerprints(distinct, 4, tile=2)).collect()
    roots = {r.node: r.root for r in found}
    expected = brute_groups({v: v & (1 << 64) - 1 for v in signed}, 4)
    assert {v: roots.get(v, v) for v in signed} == expected


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (None, text, "c"), (9, "quite another text of words", None), (None, None, None), (7, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    kept = simhash.keep_one_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert simhash.keep_one_of_each_group(docs.where("false"), 4, 4).count() == 0


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(0, 200)] + [(500, 501), (501, 500), (7, 7), (900, None)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}
