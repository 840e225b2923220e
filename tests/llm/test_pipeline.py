"""The pipeline on made-up documents: each stage's decisions take effect and clean documents stay."""

import random

import corpus_pipeline
from strata.llm.tables import stored


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    syllables = {"aa": "the ing and ion ent er".split(), "bb": "sch ung ich ein der".split()}

    def text(lang, n=120):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(2, 4))) for _ in range(n))

    rows = [(i, text("ab"[i % 2] * 2), "ab"[i % 2] * 2, "s", None) for i in range(60)]
    leak = text("aa", 30)
    rows += [(100, rows[0][1], "aa", "s", 1), (101, f"{text('aa')} {leak} {text('aa')}", "aa", None, 1), (102, "12 34", None, "s", 1), (103, None, None, None, None)]
    rows += [(104, text("bb") + " mail me@mail.example.com now", "bb", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = {r[0] for r in rows}
    assert ids[0] == everything - {102, 103}
    assert ids[1] == ids[0] - {100}
    assert ids[2] == ids[1] - {101} == ids[3]
    assert docs.where("doc_id = 104").first().text.endswith("mail <email> now")
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == ids[3]
