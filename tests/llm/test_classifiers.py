"""Toxicity and quality scores: held-out accuracy on made-up texts, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from quantlake.llm import quality as q
from quantlake.llm import toxicity as t
from quantlake.llm.words import slices

ODD = [(9001, None, "x"), (9002, "", "x"), (9003, "word " * 50_000, "x"), (9003, "word " * 50_000, "x")]


def test_toxicity_from_positives_and_unlabelled_text(spark):
    r = random.Random(1)
    rows, labels = [], []
    for i in range(1500):
        bad = i % 5 == 0
        words = [str(r.randint(0, 400)) for _ in range(60)] + (r.choices(["vilea", "vileb", "Nasty!"], k=4) if bad else [])
        r.shuffle(words)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(bad) if i % 3 else None, 1))
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, score string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, text int")
    model = t.fit_toxicity_model(docs.where("doc_id < 1000"), labels.where("doc_id < 1000"))
    out = t.toxicity_scores(docs, model).toPandas()
    assert len(out) == len(rows) + len(ODD) and out.score.between(0, 1).all()
    held = out[out.doc_id.between(1000, 1499)]
    assert ((held.score >= 0.3) == (held.doc_id % 5 == 0)).mean() > 0.97
    assert (out[out.doc_id > 9000].score < 0.3).all()
    none = t.fit_toxicity_model(docs, labels.limit(0))
    assert t.toxicity_scores(docs, none).where("score > 0").count() == 0
    assert t.toxicity_scores(docs.limit(0), model).count() == 0


def test_quality_from_rules(spark):
    r = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        good = i % 4 > 0
        words = ["".join(r.choices("abcdefg", k=r.randint(1, 8))) for _ in range(50)]
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 8 else words[:5] * 10
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, symbols string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    rules = q.fit_quality_rules(docs.where("doc_id < 600"), labels.where("doc_id < 600"))
    assert 0 < len(rules.rules) < 400
    out = q.quality_scores(docs, rules).toPandas()
    assert len(out) == len(rows) + len(ODD) and out.score.between(0, 1).all()
    held = out[out.doc_id.between(600, 899)]
    assert ((held.score >= 0.5) == (held.doc_id % 4 > 0)).mean() > 0.97
    # The compiled expression agrees with the rules.
    x = out[q.STATISTICS].to_numpy()
    z = rules.bias + sum(w * q.holds(rule, x) for w, rule in rules.rules)
    assert np.allclose(out.score, 1 / (1 + np.exp(-z)))
    only = q.fit_quality_rules(docs, labels.where("quality = 1"))
    assert q.quality_scores(docs, only).where("score < 0.9").count() == 0
    assert q.quality_scores(docs.limit(0), rules).count() == 0


def test_statistics_of_a_text():
    part = next(slices(pa.array(["Ab ab| 12 ab ab\n||", None])))
    found = dict(zip(q.STATISTICS, q.text_statistics(part)[0]))
    want = {"log_words": np.log(7), "word_length": 13 / 6, "symbols": 3 / 13, "capitals": 1 / 8, "digits": 2 / 13,
            "distinct_words": 5 / 6, "repeats": 1 / 6, "symbol_words": 1 / 6, "double_symbols": 1 / 6,
            "line_words": np.log(4), "non_ascii": 0}
    assert all(np.isclose(found[k], v) for k, v in want.items())
    assert np.isfinite(q.text_statistics(part)).all()
