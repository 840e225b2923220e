"""Removal of repeated words and bytes against plain dictionaries of all windows."""

import random
from collections import Counter

from strata.llm import byte_repeats, windows, word_repeats


def plain(rows, window):
    """For each row of units, which units a repeated window covers."""
    seen = Counter(tuple(r[i : i + window]) for r in rows for i in range(len(r) - window + 1))
    out = []
    for r in rows:
        gone = [False] * len(r)
        for i in range(len(r) - window + 1):
            if seen[tuple(r[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append(gone)
    return out


def made_up_texts():
    rng = random.Random(8)
    words = [f"w{i}é" for i in range(60)]
    passage = rng.choices(words, k=90)
    texts = []
    for i in range(60):
        body = rng.choices(words, k=rng.choice([5, 40, 200]))
        if i % 3:
            a = rng.randrange(50)
            body[3:3] = passage[a : a + rng.randint(20, 60)]
        texts.append(" ".join(body))
    near = texts[5].split()
    near[len(near) // 2] = "changed"
    return [*texts, texts[4], texts[4], " \t".join(near), "same " * 300, "a b c " * 50, None, "", " ", "x" * 900]


def test_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    got = {r.doc_id: r for r in word_repeats.remove_repeated_words(docs, 35).collect()}
    rows = [(t or "").split() for t in texts]
    for i, gone in enumerate(plain(rows, 35)):
        assert (got[i].n_words, got[i].n_removed) == (len(gone), sum(gone)), i
        assert got[i].kept == " ".join(w for w, g in zip(rows[i], gone) if not g)
    assert word_repeats.remove_repeated_words(docs.where("false")).count() == 0


def test_bytes(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in byte_repeats.remove_repeated_bytes(docs, 100).collect()}
    rows = [(t or "").encode() for t in texts]
    for i, gone in enumerate(plain(rows, 100)):
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(gone), sum(gone), spans), i
        assert bytes(got[i].kept) == bytes(b for b, g in zip(rows[i], gone) if not g)
    assert byte_repeats.remove_repeated_bytes(docs.where("false")).count() == 0


def test_frequent_phrase_is_spread_over_shards(spark):
    rng = random.Random(3)
    line = " ".join(f"line{i}" for i in range(24))
    around = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    texts = [f"{around()} {line} {around()}" for _ in range(500)]
    texts += [" ".join(t.split()[20:80]) for t in texts[:60]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)

    def repeats(contents, copies):
        assert sum(map(len, contents)) < 12_000, "one shard got too much"
        return word_repeats.repeated_windows(contents, copies, 35)

    found = windows.repeated_stretches(docs, windows.Units(word_repeats.split_words, 35, 4, 3000), repeats)
    got = {r.doc_id: windows.covered(r.cuts, len(texts[r.doc_id].split())).tolist() for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == plain([t.split() for t in texts], 35)


def test_windows_known_by_their_whole_content_and_long_segments(spark):
    """Shards so small that phrases are split twice, and a text whose windows exceed one segment."""
    rng = random.Random(5)
    phrase = " ".join(f"line{i}" for i in range(34))
    texts = [f"w{rng.randrange(9)} {phrase} w{rng.randrange(9)} end{i}" for i in range(120)]
    texts += ["same " * (windows.LONGEST_RUN * 2 + 100), " ".join(f"once{i}" for i in range(9000)), texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    units = windows.Units(word_repeats.split_words, 35, 4, 60)
    found = windows.repeated_stretches(docs, units, lambda contents, copies: word_repeats.repeated_windows(contents, copies, 35))
    got = {r.doc_id: windows.covered(r.cuts, len(texts[r.doc_id].split())).tolist() for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == plain([t.split() for t in texts], 35)
