"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from strata.llm import spelling


def is_near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_counts(rows, every):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if every and h % every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def brute_variants(counts):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return out


def made_up_rows():
    rng = random.Random(11)
    words = ["letter", "lettre", "Étoile", "étoile", "banana", "aaaaaa", "aaaaaaa", "straße", "garden", "gardens"]
    words += ["".join(rng.choices("abcde", k=rng.choice([6, 7, 8]))) for _ in range(150)]
    for w in list(words):  # one edit each
        i, kind = rng.randrange(len(w)), rng.randrange(3)
        words.append(w[:i] + ("", "x", w[i] + "y")[kind] + w[i + 1 :])
    weights = [rng.choice([1, 1, 6, 40, 300]) for _ in words]
    rows = [(i, " ".join(rng.choices(words, weights, k=150)) + "-7") for i in range(200)]
    rows.append((400, "planet " * 300 + "planets " * 40 + "plxnets " * 7))  # a chain
    return rows + [(None, "letter LETTER"), (500, None), (501, ""), (502, "1 2 \U0001f600"), rows[0]]


def test_variants_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    for every in (None, 7):
        expected = brute_variants(brute_counts(rows, every))
        found = spelling.variants(spelling.word_counts(docs, slip_every=every)).collect()
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}
        assert len(found) == len(got) and got == expected
        assert any(r.form and r.root != r.form for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.variants(spelling.word_counts(docs)).count() == 0


def test_no_join_collects_words_on_the_driver(spark, monkeypatch):
    plans = []
    store = spelling.stored

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(spelling, "stored", seen)
    words = spark.createDataFrame([("planet", 300), ("planets", 40), ("plxnets", 7)], "word string, n long")
    found = spelling.variants(words)
    assert {(r.word, r.root) for r in found.collect()} == {("planet", "planet"), ("planets", "planet"), ("plxnets", "planet")}
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) >= 3 and not any("Broadcast" in p for p in plans)
