"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Texts are lower-cased (A-Z) and cut into words of ASCII letters, digits and characters beyond
ASCII.  Every run of ten neighbouring words of a benchmark item is a pattern; an item with
fewer words is one pattern.  A table of shifts by byte block tells how far the search may jump
without missing a pattern; where the shift is zero, the patterns that share the block are
compared with the text directly.

The benchmark is the query set: it is read in blocks of bounded size, and each block is searched
for in all documents.

A null or empty text has no words and no hits, and so has an empty benchmark.  Items without
words are never found; a null item_id reads as an empty string.  Rows that repeat give repeated
results; further columns are ignored.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.words import ALPHANUMERIC, LOWER

WINDOW_WORDS = 10
BLOCK_BYTES = 8
#: Characters of benchmark text that one search holds at most, but for a longer single item.
QUERY_CHARS = 2_000_000

_TO_WORDS = bytes(int(LOWER[b]) if ALPHANUMERIC[b] else 0x20 for b in range(256))
_SCHEMA = "doc_id long, key string, n_words long, spans array<struct<start:long, stop:long>>, items array<string>"


def normalise(text: str | None) -> bytes:
    """The words of a text with one space before and after each."""
    return b" ".join([b"", *(text or "").encode().translate(_TO_WORDS).split(), b""])


def windows(text: str | None, width: int = WINDOW_WORDS) -> set[bytes]:
    """Patterns of an item, spaces at both ends included."""
    words = normalise(text).split()
    return {b" %b " % b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


class PatternSearch:
    """Shift table and buckets for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.reach = min(map(len, patterns))
        self.block = min(BLOCK_BYTES, max(1, self.reach // 2))
        last = self.reach - self.block
        self.jump, self.shifts, self.buckets = last + 1, {}, defaultdict(list)
        for p in patterns:
            for i in range(last + 1):
                block = p[i:i + self.block]
                self.shifts[block] = min(last - i, self.shifts.get(block, self.jump))
            self.buckets[p[last:self.reach]].append(p)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every occurrence in ``text``, by position."""
        shift, jump, size, last = self.shifts.get, self.jump, self.block, self.reach - self.block
        at, end = last, len(text) - size
        while at <= end:
            block = text[at:at + size]
            step = shift(block, jump)
            if step:
                at += step
                continue
            for p in self.buckets[block]:
                if text.startswith(p, at - last):
                    yield at - last, p
            at += 1


class Matcher:
    """Searches texts for the windows of some benchmark items."""

    def __init__(self, items: list[tuple[str, str]]):
        self.items = defaultdict(set)
        for name, text in items:
            for p in windows(text):
                self.items[p].add(name)
        by_length = defaultdict(list)
        for p in self.items:  # a short pattern would shorten the jumps for all
            by_length[len(p).bit_length()].append(p)
        self.searches = [PatternSearch(ps) for ps in by_length.values()]

    def __call__(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        """Number of words, disjoint ranges of words that are hit, and the items found."""
        words = normalise(text)
        found = sorted(x for s in self.searches for x in s.find(words))
        spans, names, at, before = [], set(), 0, 0
        for start, p in found:
            before, at = before + words.count(b" ", at, start), start
            stop = before + p.count(b" ") - 1
            if spans and before <= spans[-1]["stop"]:
                spans[-1]["stop"] = max(stop, spans[-1]["stop"])
            else:
                spans.append({"start": before, "stop": stop})
            names |= self.items[p]
        return max(0, words.count(b" ") - 1), spans, sorted(names)


def query_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size."""
    block, size = [], 0
    for r in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text").toLocalIterator():
        if block and size + len(r.text or "") > QUERY_CHARS:
            yield block
            block, size = [], 0
        block.append((r.name, r.text))
        size += len(r.text or "")
    yield block


def _search(docs: DataFrame, block: list[tuple[str, str]]) -> DataFrame:
    items = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Matcher(items.value)
        for batch in batches:
            rows = [match(t.as_py()) for t in batch["text"]]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["key"], *(pa.array(list(c), t) for c, t in zip(columns, _TYPES))], names=_NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.md5("text").alias("key"), "text").mapInArrow(run, _SCHEMA)


_TYPES = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.list_(pa.string())]
_NAMES = ["doc_id", "key", "n_words", "spans", "items"]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, spans (ranges of words hit, per query block) and items found."""
    searches = [_search(docs, b) for b in query_blocks(benchmark)]
    found = functools.reduce(DataFrame.unionByName, searches)
    if len(searches) == 1:
        return found.drop("key")
    # Rows may share a doc_id or have none; those with the same text too have the same hits.
    merged = found.groupBy("doc_id", "key").agg(
        F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count(F.lit(1)) / len(searches)).cast("int").alias("copies"))
    return merged.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "key")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted, joined ids), contaminated."""
    # Ranges are sorted but may overlap between query blocks: count what each adds beyond the last.
    hit = F.expr("""aggregate(spans, named_struct('n', 0L, 'stop', 0L), (a, s) -> named_struct(
        'n', a.n + greatest(0L, s.stop - greatest(s.start, a.stop)), 'stop', greatest(a.stop, s.stop)), a -> a.n)""")
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))
