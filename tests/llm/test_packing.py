"""Packing: every token once and in order, no overfull sequence, few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from quantlake.llm import packing as p

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_restore_documents(spark, monkeypatch):
    monkeypatch.setattr(p, "GROUP_PIECES", 20)
    texts = ["", None, "a", "word " * 3000, "x" * 5000, "é ü 漢字 <|endoftext|>  \n\n ", " ".join(map(str, range(900)))] * 9
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    out = p.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, length string"), FOLDER).toPandas()
    plain = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    assert 50256 in plain.encode(texts[5], add_special_tokens=False).ids
    for doc_id, pieces in out.sort_values("piece").groupby("doc_id"):
        ids = np.array(plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert list(pieces.piece) == list(range(len(pieces)))
        assert list(pieces.start) == [0, *np.cumsum(pieces.length)[:-1]] and pieces.length.sum() == len(ids)
        assert (pieces.length[1:] == 2048).all()
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)
    assert len(out.doc_id.unique()) == len(texts)
    for _, s in out.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 2048


def test_empty_table(spark):
    assert p.packed_sequences(spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0


def test_search_never_needs_more_sequences_and_often_fewer():
    r, saved = np.random.default_rng(5), 0
    for low, high, n in ((1, 2049, 300), (600, 800, 300), (400, 900, 200), (2048, 2049, 5), (1, 2, 1)):
        lengths = r.integers(low, high, n)
        start, end = p.best_fit(lengths, 2048), p.pack_lengths(lengths, 2048)
        assert sorted(i for b in end for i in b) == list(range(n))
        assert max(lengths[b].sum() for b in end) <= 2048
        assert -(-lengths.sum() // 2048) <= len(end) <= len(start)
        saved += len(start) - len(end)
    assert saved > 0


def test_exchanges_raise_squared_fill():
    lengths = np.random.default_rng(6).integers(300, 1200, 100)
    search = p.Exchange(p.best_fit(lengths, 2048), lengths, 2048)
    fill = lambda: sum(int(lengths[b].sum()) ** 2 for b in search.bins)
    before = fill()
    while search.improve(int(np.argmax(np.where([bool(b) for b in search.bins], search.room, -1)))):
        assert fill() > before
        before = fill()
        assert all(lengths[b].sum() + r == 2048 for b, r in zip(search.bins, search.room) if b)


def test_groupings_cover_all_lengths():
    bins = defaultdict(int)
    for b in p.best_fit(np.array([2048, 1024, 1024, 1, 2047]), 2048):
        bins[len(b)] += 1
    assert bins == {1: 1, 2: 2}
