"""Language identification by its accuracy on documents it did not learn from."""

import random
import zlib

from strata.llm import language_id

SYLLABLES = {"aa": "the ing and ion ent er".split(), "bb": "sch ung ich ein der ü".split(), "cc": "eau que oi ère la ç".split()}


def rows(n=400):
    rng = random.Random(2)
    out = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.choice([8, 50, 400]))]
        out.append((i, " ".join(words), lang, "x"))
    return out


def test_accuracy_on_held_out_documents(spark):
    made = rows()
    odd = [(1000, None, "aa", "x"), (1001, "", None, "x"), (1002, "12 34 !", "bb", "x"), (1003, made[0][1], None, None)]
    docs = spark.createDataFrame(made + odd, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in language_id.identify(docs).collect()}
    truth = {i: lang for i, _, lang, _ in made}
    tested = [i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0]
    assert tested and all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in got)
    assert sum(got[i].lang_pred == truth[i] for i in tested) / len(tested) > 0.98
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003].lang_pred == truth[0]
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and {1000, 1001, 1002}.isdisjoint({r.doc_id for r in kept.collect()})


def test_rare_language_is_learned_from_a_small_sample(spark):
    made = [r for r in rows(3000) if r[2] != "cc" or r[0] % 30 == 0]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, score string")
    model = language_id.train(docs, language_id.Settings(sample_rows=90))
    assert model.labels == ["aa", "bb", "cc"]
    rare = [text for _, text, lang, _ in made if lang == "cc"]
    assert sum(model.predict(text)[0] == "cc" for text in rare) / len(rare) > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs).first().lang_pred == "und"
    assert language_id.identify(docs.where("false")).count() == 0
    more = docs.union(docs.selectExpr("2L", "'12 34'", "lang")).union(docs.selectExpr("3L", "cast(null as string)", "lang"))
    assert [r.doc_id for r in language_id.keep_identified(more).collect()] == [1]
