"""Similar documents against a comparison of all pairs."""

import random
import re

import numpy as np

from quantlake.llm import similar_documents as sd
from quantlake.llm.components import connected_components


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = roots(sets, links)
    return sorted((d, len(sets[d]), root[d]) for d, *_ in rows)


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, node string, n int")
    return sorted(tuple(r) for r in sd.similar_documents(df).collect())


def test_matches_comparing_all_pairs(spark):
    r = random.Random(11)

    def make(n):
        return [r.choice(["The", "of", "é"]) if r.random() < .2 else str(r.randint(0, 999)) for _ in range(n)]

    rows = []
    for _ in range(12):  # families of near copies around the threshold, some linked only through others
        base = make(r.choice([3, 12, 60, 150, 300]))
        for _ in range(r.choice([1, 4, 30])):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 30))):
                copy[r.randrange(len(copy))] = str(r.randint(0, 999))
            rows.append((len(rows) * 7 % 1000, " ".join(copy[:r.randint(len(copy) - 2, len(copy))]).upper(), "x", 1))
    chain = make(400)
    rows += [(2000 + i, " ".join(chain[i * 12:i * 12 + 200]), "x", 1) for i in range(16)]
    rows += [(3000, None, "x", 1), (3001, "", "x", 1), (3002, " \n", "x", 1), (3003, "one", "x", 1), (3004, "ONE ", "x", 1)]
    rows += [rows[5], (3005, "again " * 20_000, "x", 1), (3006, "again " * 5, "x", 1)]
    want = expected(rows)
    assert len({x[2] for x in want}) < len(rows) - 50
    assert found(spark, rows) == want


def test_empty_table(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, None, "", 0)]) == [(1, 0, 1)]


def test_similar_counts_overlap():
    r = np.random.default_rng(3)
    for n in (1, 5, 100, 1000):
        for _ in range(50):
            pool = np.unique(r.integers(0, 2**63, int(n * 1.2) + 1, dtype=np.uint64) * np.uint64(2))
            x, y = (np.sort(r.choice(pool, min(n, len(pool)), replace=False)) for _ in range(2))
            overlap = len(np.intersect1d(x, y))
            assert sd.similar(x, y) == (100 * overlap >= 80 * (len(x) + len(y) - overlap))


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 4000)]
    random.Random(2).shuffle(links)
    got = {r.a: r.b for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots({n for x in links for n in x}, links)
    assert got == {a: b for a, b in want.items() if a != b}
