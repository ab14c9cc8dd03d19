"""Ranked search against scores computed term by term, and shared sums against plain ones."""

import math
import random
import re
from collections import Counter

import numpy as np

from quantlake.llm import ranked_search as rs


def terms(text):
    lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, k=10):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    bags = [b for b in bags if b[1]]
    n_docs, length = len(bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    texts = {}
    for item_id, text in items:
        texts.setdefault(item_id, set()).add(text or "")
    out = []
    for item_id, parts in texts.items():
        scores = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(" ".join(parts)) if bag[t])
            scores.append((-score, doc_id is None, doc_id))
        best = sorted(s for s in scores if s[0])[:k]
        out += [(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(best)]
    return sorted(out, key=str)


def tables(spark):
    r = random.Random(9)
    pool = ["the", "The", "of", "é", "É", "A1", "x", "straße", "Word", "in", "b_c", "d-e", *map(str, range(30))]
    docs = [(i, " ".join(r.choices(pool, k=r.randint(0, 40))), "x") for i in range(300)]
    docs += [(400, None, "x"), (401, "...", "x"), (7, docs[7][1], "x"), (None, "the 1 2 3", "x"), (402, "x " * 30000, "x")]
    shared = r.choices(pool, k=12)
    items = [(i, " ".join(r.choices(pool, k=r.randint(1, 20)) + shared[:r.randint(0, 12)])) for i in range(40)]
    items += [(50, None), (51, "?!"), (52, "unheard"), (3, items[3][1]), (4, "another é"), (None, "The of")]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(items, "item_id long, text string")


def found(docs, items):
    return sorted((tuple(r) for r in rs.ranked_search(docs, items).collect()), key=str)


def test_matches_plain_scores(spark, monkeypatch):
    docs, items, d, q = tables(spark)
    want = expected(docs, items)
    assert found(d, q) == want
    monkeypatch.setattr(rs, "GROUP_QUERIES", 7)
    monkeypatch.setattr(rs, "BLOCK_CHARS", 500)
    monkeypatch.setattr(rs, "BATCH_BYTES", 1000)
    assert found(d.repartition(5), q) == want


def test_empty_tables(spark):
    _, _, d, q = tables(spark)
    assert found(d.limit(0), q) == found(d, q.limit(0)) == found(d, q.where("text = '?!'")) == []


def test_shared_sets_are_added_once():
    r = random.Random(1)
    common = [f"c{i}" for i in range(30)]
    texts = [" ".join(common + r.choices("abcdefghij", k=8)) for _ in range(50)]
    g = rs.mine_graph(texts)
    impacts = {t: v for t, v in zip(np.unique(g.terms), np.random.default_rng(1).integers(0, 1000, (len(g.terms), 3)))}
    scores = rs.add_up([g], [np.arange(len(g.terms))], np.array([impacts[t] for t in g.terms]))
    hashes = {w: rs.mine_graph([w]).terms[0] for w in [*common, *"abcdefghij"]}
    assert (scores == [sum(impacts[hashes[w]] for w in t.split()) for t in texts]).all()
    assert sum(map(len, g.parts)) < sum(len(t.split()) for t in texts) / 3
