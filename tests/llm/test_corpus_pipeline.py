"""The stages in order on a small made-up corpus."""

import random

import corpus_pipeline as c


def test_each_stage_takes_effect(spark, tmp_path):
    r = random.Random(5)

    def make(n):
        return " ".join(str(r.randint(0, 10**6)) + r.choice(["the", "of"]) for _ in range(n))

    item, base = make(30), make(200)
    texts = {i: make(80) for i in range(20)}
    texts |= {20: texts[3] + "  ", 21: base, 22: base + " more", 23: make(40) + " " + item, 24: None, 25: "", 26: "?! 123"}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in c.STAGES[:-1]:
        docs = c.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        kept.append({x.doc_id for x in docs.select("doc_id").collect()})
    assert kept == [set(range(24)), set(range(24)) - {3}, set(range(24)) - {3, 22}, set(range(22)) - {3}]
    assert {x.doc_id for x in c.run(spark, str(tmp_path)).collect()} == kept[-1]


def test_documents_without_labels_stay(spark):
    texts = ["some words", "\n12 é", "漢字", None, "", "?! 123"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {x.doc_id for x in c.known_language(spark, docs, "").collect()} == {0, 1, 2}
