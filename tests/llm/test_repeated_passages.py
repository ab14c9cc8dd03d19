"""Repeated passages against a plain count of every window."""

import hashlib
import random
import re
from collections import Counter

from quantlake.llm import repeated_passages as rp


def expected(rows):
    docs = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in rows]
    seen = Counter(tuple(w[i:i + 35]) for _, w in docs for i in range(len(w) - 34))
    out = []
    for doc_id, w in docs:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def found(spark, rows):
    return sorted(tuple(r) for r in rp.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string, block string")).collect())


def test_matches_counting_every_window(spark, monkeypatch):
    monkeypatch.setattr(rp, "BLOCK_CHARS", 20_000)
    r = random.Random(8)

    def make(n):
        return [r.choice(["the", "of", "é\x85x", "Word"]) if r.random() < .3 else str(r.randint(0, 10**6)) for _ in range(n)]

    shared, rows = [make(n) for n in (34, 35, 36, 60, 200)], []
    for i in range(150):
        text = make(r.randint(0, 80))
        for _ in range(r.randint(0, 3)):
            passage = r.choice(shared)
            a = r.randint(0, len(passage) // 2)
            text += passage[a:a + r.randint(20, 250)] + make(r.randint(0, 40))
        rows.append((i, r.choice([" ", "\n", " \t "]).join(text), "x"))
    rows += [(200, None, "x"), (201, "", "x"), (202, "same " * 34, "x"), (203, "again " * 36, "x"), (204, " ".join(make(9000)), "x")]
    rows += [rows[3], (205, rows[4][1], "x"), (206, " a  b\n", "x")]
    assert found(spark, rows) == expected(rows)


def test_empty_table_and_no_repeats(spark):
    assert found(spark, []) == []
    rows = [(1, " ".join(map(str, range(100))), ""), (2, None, "")]
    assert found(spark, rows) == expected(rows)
