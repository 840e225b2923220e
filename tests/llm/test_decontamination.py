"""Contained benchmark items against a plain comparison of shingle sets."""

import random
import re

from strata.llm import decontamination


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_equals_plain_comparison(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([6, 12, 40, 90])))) for i in range(40)]
    items += [(100, None), (101, "!"), (102, "Two words"), (103, items[0][1])]
    docs = []
    for i in range(200):
        words = rng.choices(vocabulary, k=rng.choice([20, 300, 5000]))
        if i % 2:  # an item, whole or with some of its words changed
            item = items[i % 40][1].split()
            for k in rng.sample(range(len(item)), len(item) * (i % 3) // 30):
                item[k] = "changed"
            at = rng.randrange(len(words))
            words[at:at] = item
        docs.append((i, ", ".join(words).upper(), "x"))
    docs += [(500, None, "x"), (501, "", "x"), (502, "two WORDS.", "x"), (503, "two words more", "x"), docs[1], (None, docs[1][1], "x")]
    expected = {}
    for i, text, _ in docs:
        for j, item in items:
            own = shingles(item)
            if own and len(own & shingles(text)) / len(own) >= 0.8:
                expected[i, j] = round(len(own & shingles(text)) / len(own), 9)
    assert len(expected) > 60
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contained_items(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id): round(r.containment, 9) for r in got} == expected and len(got) == len(expected)
    kept = decontamination.keep_uncontaminated(frame, benchmark)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _, _ in docs if not any(i == d for d, _ in expected))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontamination.contained_items(docs.where("false"), items).count() == 0
    assert decontamination.contained_items(docs, items.where("false")).count() == 0


def test_documents_without_id_are_judged_one_by_one(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(None, f"before {item} after"), (None, "a clean text of some other words"), (None, "one two three four five six seven"), (None, "four five six seven eight nine ten"), (None, None)]
    kept = decontamination.keep_uncontaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    assert {r.text for r in kept.collect()} == {t for _, t in docs[1:]}
