"""The trie of conversations against one built prefix by prefix.  All turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from quantlake.llm import conversation_trie as ct


def expected(turns, more=()):
    rows = defaultdict(list, {c: [] for c in more})
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            rows[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(r[2:] for r in sorted(rs)) for c, rs in rows.items()}
    members = defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    out = []
    for node, inside in members.items():
        under = [p for p in members if p[:len(node)] == node]
        leaves = [p for p in under if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in under if p)
        ends = ",".join(map(str, sorted(c for c in inside if len(paths[c]) == len(node))))
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                    sum(len(p) == len(node) + 1 for p in under), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows(seed, n, pool):
    r = random.Random(seed)
    return [(c, t, r.choice(["user", "assistant"]) if r.random() < 0.2 else "user", r.choice(pool), "x")
            for c in r.sample(range(10000), n) for t in range(r.choice([1, 2, 3, 5, 9, 17]))]


def frame(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string")


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_matches_plain_trie(spark, monkeypatch):
    turns = rows(1, 120, ["a b", "c", "a\tb  c"]) + rows(2, 60, ["same words here"])
    turns += [(20001, None, "user", "c", ""), (20001, 0, None, "a b", ""), (20001, None, None, None, ""), (None, 1, "user", "c", ""),
              (20002, 0, "user", "c", ""), (20002, 0, "user", "c", ""), (-5, 3, "user", "", "")]
    more = spark.createDataFrame([(20001,), (30000,), (None,)], "conv_id long")
    want = expected(turns, [20001, 30000])
    assert found(ct.conversation_trie(frame(spark, turns), more)) == want
    monkeypatch.setattr(ct, "TRIE_TURNS", 50)
    monkeypatch.setattr(ct, "LIST_BITS", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert found(ct.conversation_trie(frame(spark, turns).repartition(9), more)) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    assert found(ct.conversation_trie(frame(spark, []))) == []


def test_search_finds_where_a_path_leaves():
    r = random.Random(4)
    for _ in range(300):
        trie, seen = ct.ZFastTrie(), set()
        for c in range(r.randint(1, 30)):
            text = "".join(r.choices("ab", k=r.choice([0, 1, 3, 8, 20]))) if r.random() < 0.8 else "a" * r.randint(0, 40)
            path = [text[:d].encode() for d in range(len(text) + 1)]
            if seen:
                depth = trie.locate(path)[2]
                assert depth == max(d for d in range(len(path)) if path[d] in seen)
            trie.insert(c, path, [0] * len(path))
            seen |= set(path)
        assert {x[0] for x in trie.expand()} == seen
