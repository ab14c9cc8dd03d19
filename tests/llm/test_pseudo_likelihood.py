"""The window model: proper probabilities, and natural order scoring above shuffled words."""

import random

import numpy as np

from quantlake.llm import pseudo_likelihood as pl


def test_order_matters_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(pl, "COUNTED_WORDS", 500)
    r, after = random.Random(3), {f"w{i}": [f"w{i * 7 % 40}", f"w{(i * 3 + 1) % 40}"] for i in range(40)}

    def walk(n):
        words = ["w1"]
        while len(words) < n:
            words.append(r.choice(after[words[-1]]))
        return words

    rows = [(i, " ".join(walk(80)), "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    counts = pl.word_counts(docs)
    assert {x.n for x in counts.groupBy().sum("n").withColumnRenamed("sum(n)", "n").collect()} == {300 * 80}
    model = pl.fit_window_model(docs, counts)
    tests = []
    for i in range(50):
        words = walk(60)
        tests += [(2 * i, " ".join(words), ""), (2 * i + 1, " ".join(r.sample(words, 60)), "")]
    tests += [(900, None, ""), (901, "", ""), (902, "never seen words", ""), (902, "never seen words", ""), (903, "w1 " * 30_000, "")]
    out = {x.doc_id: x for x in pl.pseudo_likelihoods(spark.createDataFrame(tests, docs.schema), model).collect()}
    assert np.mean([out[2 * i].log_likelihood > out[2 * i + 1].log_likelihood for i in range(50)]) > 0.9
    assert (out[900].n_words, out[900].log_likelihood, out[901].mean_log_probability) == (0, 0.0, None)
    assert out[902].n_words == 3 and np.isfinite(out[902].log_likelihood)


def test_class_probabilities_sum_to_one_and_are_learned():
    vocabulary = pl.Vocabulary(16, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.ones(256))
    net, r = pl.Network(vocabulary), np.random.default_rng(2)
    near = np.repeat([[5], [9]], [1, 1], axis=0).T.repeat(2 * pl.SIDE, axis=0)  # all words around are 5, or all are 9
    squares = [np.zeros_like(x) for x in net.parameters()]
    for _ in range(60):
        net.learn(near.repeat(40, axis=1), np.repeat([3, 200], 40), squares, r)
    for place, best in ((0, 3), (1, 200)):
        p = np.exp(net.log_probabilities(near[:, [place]].repeat(256, axis=1), np.arange(256)))
        assert abs(p.sum() - 1) < 1e-3 and p.argmax() == best and p.max() > 0.5


def test_neighbours_stop_at_texts():
    near = pl.neighbours(np.array([1, 2, 3, 4]), np.array([0, 0, 3, 3, 4, 4]), 9)
    assert near.T.tolist() == [[9, 9, 9, 2, 3, 9], [9, 9, 1, 3, 9, 9], [9, 1, 2, 9, 9, 9], [9] * 6]


def test_every_counted_word_keeps_its_own_probability(spark, monkeypatch):
    monkeypatch.setattr(pl, "BLOCK_BYTES", 2_000)
    # Rare words that end alike, and so share a class, but were counted 1, 2 and 3 times.
    rare = [f"r{i}xyz" for i in range(900)]
    rows = [(i, f"the {w} of") for i, w in enumerate(rare) for _ in range(1 + i % 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = pl.word_counts(docs)
    model = pl.fit_window_model(docs, counts)
    assert len(model.vocabulary.words) < 900
    out = {x.doc_id: x.log_likelihood for x in pl.pseudo_likelihoods(docs.distinct(), model).collect()}
    shared = [i for i in range(900) if i % 3 < 2 and len(out) == 900]
    ones, twos = {round(out[i], 3) for i in shared if i % 3 == 0}, {round(out[i], 3) for i in shared if i % 3 == 1}
    assert len(ones) == len(twos) == 1 and abs(twos.pop() - ones.pop() - np.log(2)) < 0.01


def test_classes_grow_with_the_corpus(spark):
    few, many = (pl.fit_vocabulary(spark.range(n).selectExpr("id word", "id ending", "1 + 1000 div (id + 1) n")) for n in (1_000, 200_000))
    assert many.groups > few.groups and many.sizes.sum() > few.sizes.sum()


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = pl.fit_window_model(docs, pl.word_counts(docs))
    out = pl.pseudo_likelihoods(spark.createDataFrame([(None, "a b")], docs.schema), model).first()
    assert out.doc_id is None and out.n_words == 2 and np.isfinite(out.log_likelihood)
    assert pl.pseudo_likelihoods(docs, model).count() == 0
