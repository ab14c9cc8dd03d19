"""Benchmark passages against a search for every window in every document."""

import hashlib
import random
import re

from quantlake.llm import contamination as c


def words(text):
    lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items):
    out = []
    for doc_id, text, *_ in docs:
        have, hit, names = words(text), set(), set()
        for name, item in items:
            need = words(item)
            for i in range(max(1, len(need) - 9) if need else 0):
                window = need[i:i + 10]
                for j in range(len(have) - len(window) + 1):
                    if have[j:j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        names.add(str(name))
        joined = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.append((doc_id, len(have), len(hit), len(names), joined, bool(hit)))
    return sorted(out, key=str)


def tables(spark):
    r = random.Random(3)
    pool = ["the", "of", "é", "A1", "x", "straße", "Word", "in"]
    items = [(i, " ".join(r.choices(pool, k=r.choice([1, 3, 9, 10, 11, 40])))) for i in range(2, 25)]
    items += [(30, None), (31, "?!"), (None, "only this")]
    docs = [(i, ", ".join(r.choices(pool, k=r.randint(0, 60))) + " " + (r.choice(items)[1] or ""), "x") for i in range(80)]
    docs += [(90, None, "x"), (91, "", "x"), (92, "only-THIS", "x"), (92, "only-THIS", "x")]
    docs += [(92, "another text", "x"), (None, "only this", "x"), (None, "x y z", "x"), (None, None, "x")]
    return (docs, items, spark.createDataFrame(docs, "doc_id long, text string, items string"),
            spark.createDataFrame(items, "item_id long, text string"))


def check(spark):
    docs, items, d, b = tables(spark)
    want = expected(docs, [("" if n is None else n, t) for n, t in items])
    assert sorted((tuple(r) for r in c.contamination(d, b).collect()), key=str) == want


def test_matches_plain_search(spark):
    check(spark)


def test_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(c, "QUERY_CHARS", 300)
    check(spark)


def test_empty_tables(spark):
    _, _, d, b = tables(spark)
    assert c.contamination(d.limit(0), b).count() == 0
    assert c.contamination(d, b.limit(0)).where("contaminated").count() == 0
