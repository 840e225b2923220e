"""License detection against a plain search for the phrases and hand-written cases."""

import random
import re

from strata.llm import licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def brute(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    starts, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        own = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        starts += own
        labels |= {label} if own else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_equal_plain_search(spark):
    rng = random.Random(1)
    parts = ["Under the MIT License", "apache license,", "version 2", "version 2.0", "CC-BY-NC", "cc by", "é", "\n", "under", "the", "mit", "K x", "licenses", "_", "İ"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]
    texts += [None, "", " ", "under the mit license under the mit license", "word " * 30_000 + "(CC BY-NC)", "Under the MIT license. " * 500]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    got = {r.doc_id: r for r in licenses.summary(licenses.detect(docs, PHRASES)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(text), text[:80]
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert (r.score > 0) == bool(r.labels)


def test_rules_and_suppression(spark):
    cases = {
        "Licensed under the GNU General Public License, version 3.": "gpl-3",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3",
        "released under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",  # the phrase stays, the longer name is added
        "Released under the Mozilla Public License 2.0": "mpl-2",
        "All rights reserved.": "all-rights-reserved",
        "He has a driving licence and a license plate.": "",
        "apache helicopters": "",
        "Licensed under the Commons Clause": "commons-clause",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.summary(licenses.detect(docs, PHRASES)).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert len(licenses.signature_rules()) > 180
    assert licenses.detect(docs.where("false"), PHRASES).count() == 0


def example(expression):
    """One text that a rule's expression matches."""
    text = re.sub(r"\(\?!.*", "", expression)
    text = re.sub(r"\(\?:([^()|]*)[^()]*\)(\?|\{0,2\})?", lambda m: "" if m[2] else m[1], text).split("|")[0]
    return re.sub(r"\[(.)[^]]*\]", r"\1", text).replace("\\w+", "oo").replace("?", "")


def test_every_rule_is_found_without_other_mentions(spark):
    table = lambda text, cuts: [line.split(None, cuts) for line in text.strip().splitlines()]
    cases = [(label, f"It is released under {example(name)}.") for label, _, name in table(licenses.NAMES, 2)]
    cases += [(label, example(words)) for label, _, words in table(licenses.NOTICES, 2)]
    cases += [(label, example(words)) for label, words in table(licenses.SIGNATURES, 1)]
    cases += [("gpl-3", "released under the GNU GPL v3"), ("apache-2", "Distributed under Apache 2.0"), ("commons-clause", "Licensed under the Commons Clause")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in licenses.summary(licenses.detect(docs, {})).collect()}
    assert [c for i, c in enumerate(cases) if c[0] not in got[i]] == []
