"""Personal data against the plain expressions of the forms; all data here is made up for the test."""

import hashlib
import random
import re

from strata.llm import pii

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def plain(text):
    out = []
    for k, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(out)]


def made_up_texts():
    rng = random.Random(6)
    parts = ["a.b@c-d.example.com", "x@y", "a@b.c_d@e.f", "@", ".", "1.2.3.4", "001.2.3.255", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (988) 555-2485", "+12", "+1((((", "é漢", " ", "\n", "-", "12345678901234567890", "word", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)]
    return [*texts, None, "", "7" * 30_000, "a" * 60_000, "mail a@b.cc " * 800]


def test_fixed_forms_equal_plain_expressions(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    got = {r.doc_id: r for r in pii.summary(pii.find(docs)).collect()}
    for i, text in enumerate(texts):
        own = plain(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest(), text
        assert [got[i][f"n_{k}"] for k in FORMS] == [sum(x.startswith(k) for x in own) for k in FORMS]
        assert set(own) <= set(got[i].spans.split(","))


def test_contexts_reveal_unknown_identifiers(spark):
    rows = [(i, f"Hello. Please write to user{i}@mail.example.com soon") for i in range(6)]
    rows += [(10, "They write to someone77@intranet today"), (11, "Room number 1234567 is open"), (12, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in pii.summary(pii.find(docs)).collect()}
    assert got[10] == "email:14:32" and got[11] == "" and got[12] == ""
    masked = {r.doc_id: r.text for r in pii.mask(docs).collect()}
    assert masked[0] == "Hello. Please write to <email> soon" and masked[10] == "They write to <email> today"
    assert masked[11] == rows[7][1] and masked[12] is None
    assert pii.find(docs.where("false")).count() == 0


def test_a_context_does_not_confirm_itself(spark):
    # made-up numbers: 5 of 12 tokens after the same two words are phone numbers, the others dates
    rows = [(i, f"Please note down +1 988 555 248{i} today") for i in range(5)]
    rows += [(10 + i, f"Please note down 2024-03-1{i} today") for i in range(7)]
    got = {r.doc_id: r.spans for r in pii.summary(pii.find(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert all(got[i].startswith("phone:") for i in range(5)) and all(got[10 + i] == "" for i in range(7))
