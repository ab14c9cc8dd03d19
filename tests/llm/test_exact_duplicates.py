"""Exact duplicates against a plain grouping, and the hash index itself."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from quantlake.llm import exact_duplicates as ed

COLUMNS = "doc_id long, text string, digest string, keep_id long"  # two names clash with the operator's own


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted((d, min(g)[1], len(g), min(g)[1] == d, hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for _, d in g)


def found(df):
    return sorted(tuple(r) for r in df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())


def test_matches_grouping_with_a_hot_text_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(ed, "SHARD_LOOKUPS", 7)
    monkeypatch.setattr(ed, "SHARD_DIGESTS", 3)
    texts = ["a b", "a  b ", "ab", None, "", " \n\t", "é\x0bx", "éx", "A b", "word " * 5000, "one", "two"]
    rows = [(i, texts[i % 12] if i % 3 else "hot text" + " " * (i % 4), "x", 5) for i in range(120)]
    assert found(ed.exact_duplicates(spark.createDataFrame(rows, COLUMNS))) == expected(rows)


def test_empty_table_and_repeated_rows(spark):
    assert found(ed.exact_duplicates(spark.createDataFrame([], COLUMNS))) == []
    rows = [(1, "a", "", 0), (1, "a", "", 0), (2, "a", "", 0)]
    assert found(ed.exact_duplicates(spark.createDataFrame(rows, COLUMNS))) == expected(rows)


def test_known_texts_keep_their_earlier_document(spark):
    old = spark.createDataFrame([(1, "seen before"), (2, "seen before")], "doc_id long, text string")
    new = spark.createDataFrame([(7, "seen  before  "), (8, "new"), (9, "new ")], "doc_id long, text string")
    rows = found(ed.exact_duplicates(new, ed.winners(ed.digests(old))))
    assert [r[:4] for r in rows] == [(7, 1, 2, False), (8, 9, 2, False), (9, 9, 2, True)]


def test_hash_is_minimal_and_perfect():
    for n in (0, 1, 2, 5000):
        keys = np.random.default_rng(n).integers(0, 2**63, (n, 4), dtype=np.uint64)
        sizes, taken, slot = ed.perfect_hash(keys)
        assert sorted(slot) == list(range(n))
        assert (ed.find_slots(keys, sizes, taken) == slot).all()
