"""Packing is an exact round trip: the pieces give back the ids of every document."""

import os

import numpy as np
from tokenizers import Tokenizer

from strata.llm import packing


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    return [
        None, "", "  \n", "Don't I'LL it's'sx x_y 12ab", "<|endoftext|> inside", "é é İstanbul ß ẞ 漢字 x\u0085y ²³ ª ŉ K",
        "a\x1cb \x1dc", "word " * 5000, "other words " * 1024, "same", "same", "¿Qué? über-groß %%%!!",
    ]


def test_pieces_give_back_every_document(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts())], "doc_id long, text string, start int").coalesce(2)
    rows = packing.pack(docs, path()).collect()
    tokenizer = Tokenizer.from_file(path())
    for i, text in enumerate(texts()):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist() == expected
        assert {r.doc_tokens for r in own} == {len(expected)}


def test_every_character_gets_the_ids_of_the_tokenizer():
    words, tokenizer = packing.WordTokenizer(path()), Tokenizer.from_file(path())
    texts = [f"a{c}B {c}'s 1{c}" for c in map(chr, range(0x3100))]
    found = [np.frombuffer(words.encode(t), dtype="<u4").tolist() for t in texts]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_that_are_forgotten_get_the_same_ids_again():
    tokenizer = packing.WordTokenizer(path())
    tokenizer.MAX_WORDS = 5
    text = "some words, some more words (and their parts) don't fit"
    first = tokenizer.encode(text)
    assert first == tokenizer.encode(text) and len(first) // 4 == len(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids)


def test_sequences_have_no_gap_and_no_padding(spark):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 700)) for i in range(300)], "doc_id long, text string").repartition(3)
    sequences = {}
    for r in packing.pack(docs, path()).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.tier, r.step_id))
    steps = {}
    for pieces in sequences.values():
        pieces.sort()
        assert all(o == sum(x[1] for x in pieces[:k]) for k, (o, *_) in enumerate(pieces))
        assert sum(x[1] for x in pieces) == pieces[0][2] and pieces[0][2] <= 2048
        steps[pieces[0][3]] = steps.get(pieces[0][3], 0) + pieces[0][2]
    assert max(steps.values()) <= 65_536


def test_empty_table(spark):
    assert packing.with_checksums(packing.pack(spark.createDataFrame([], "doc_id long, text string"), path())).count() == 0
