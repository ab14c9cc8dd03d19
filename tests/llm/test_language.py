"""Language labels: held-out accuracy, mixed texts, scripts and odd rows. All texts are made up."""

import random

import numpy as np

from quantlake.llm import language as lang

SYLLABLES = {"en": ["the", "ing", "er", "th", "ly", "wh"], "de": ["sch", "ung", "ein", "ü", "keit", "ß"],
             "ru": ["при", "ов", "ст", "на", "ы"]}


def sentence(r, name, n):
    return " ".join("".join(r.choices(SYLLABLES[name], k=r.randint(1, 4))) for _ in range(n))


def model(spark):
    r = random.Random(1)
    rows = [(i, sentence(r, n, 60), n) for i in range(40) for n in SYLLABLES] + [(900, None, "en"), (901, "x", None)]
    return lang.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_labels_held_out_and_odd_texts(spark):
    m, r = model(spark), random.Random(2)
    rows = [(i, sentence(r, n, 30), n) for i, n in enumerate(list(SYLLABLES) * 10)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "12 %% — …", "x"), (103, "漢字", "x"), (104, "the " * 40_000, "en")]
    rows += [(105, sentence(r, "en", 40) + " " + sentence(r, "de", 60), "de")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = {x.doc_id: x for x in lang.label_languages(df, m).collect()}
    assert len(out) == len(rows)
    for doc_id, _, name in rows:
        want = {100: "und", 101: "und", 102: "und", 103: m.names[0]}.get(doc_id, name)
        assert out[doc_id].lang_pred == want and 0 <= out[doc_id].score <= 1
    assert [(s.lang, s.n_words) for s in out[105].spans] == [("en", 40), ("de", 60)]


def test_every_language_is_learned(spark):
    rows = [(i, f"{chr(97 + i // 26)}{chr(97 + i % 26)}q " * 9, f"language {i}") for i in range(260)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    m = lang.fit_language_model(df)
    assert sorted(m.names) == sorted(r[2] for r in rows)
    assert {r.doc_id: r.lang_pred for r in lang.label_languages(df, m).collect()} == {r[0]: r[2] for r in rows}


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "the word", None)], "doc_id long, text string, lang string")
    none = lang.fit_language_model(docs)
    assert [tuple(r)[:3] for r in lang.label_languages(docs, none).collect()] == [(1, "und", 0.0)]
    assert lang.label_languages(docs.limit(0), none).count() == 0


def test_viterbi_finds_the_best_path():
    r = np.random.default_rng(4)
    scores, of_text = r.normal(size=(12, 3)).astype(np.float32), np.array([0, 5, 5, 12])

    def worth(path, a):
        return sum(scores[a + i, k] for i, k in enumerate(path)) - 1.5 * sum(x != y for x, y in zip(path, path[1:]))

    best = lang.viterbi(scores, of_text, 1.5)
    for a, b in ((0, 5), (5, 12)):
        top = max(worth([i // 3**k % 3 for k in range(b - a)], a) for i in range(3 ** (b - a)))
        assert abs(worth(list(best[a:b]), a) - top) < 1e-4
