"""Jaccard similarity join of documents on their word 5-grams, by prefix filtering.

Two documents link when they share at least 80 % of the distinct 5-grams that they have
together.  All 5-grams have one order, the rarest first.  Two sets that link must share a 5-gram
among the first fifth of each, so only these prefixes are joined.  For a shared prefix 5-gram

* the length filter asks that the smaller set be at least 80 % of the larger,
* the positional filter that what follows it in either set could still hold the overlap,
* the suffix filter that this also holds when both sets are cut into ranges of hash values, and
* pairs that pass are compared in full, once each.

Documents with equal sets are one node.  Near copies can number thousands, so the pairs of a
group are not all listed: each set is first compared with two neighbours, and after the first
components are known, only sets outside a group's largest component are compared with the rest.
That leaves out nothing but pairs which are connected already.

Rarity comes from counts in 4 million buckets over all documents; it steers speed, never results.

Texts are lower-cased (A-Z); words are runs of anything but ASCII white space.  A text of fewer
than five words is one shingle; a null or blank one has none and stays alone.  Rows that repeat
are documents with equal sets.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.llm.components import connected_components
from quantlake.llm.storage import stored
from quantlake.llm.words import Slice, find_words, mix, slices, window_hashes

SHINGLE_WORDS = 5
BUCKETS = 1 << 22
CHUNK = 1 << 16
RANGES = 16  # of hash values, for the suffix filter


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text number, hash), in order."""
    words = find_words(part, lower=True)
    hashes, count = words.hashes(), np.diff(words.of_text)
    text = words.text_numbers()
    full = window_hashes(hashes, SHINGLE_WORDS)
    inside = text[:len(full)] == text[SHINGLE_WORDS - 1:] if len(full) else np.zeros(0, bool)
    texts, found = [text[:len(full)][inside]], [full[inside]]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(count == n)
        if len(short):
            texts.append(short)
            found.append(mix(window_hashes(hashes, n)[words.of_text[short]] + np.uint64(n)))
    text, found = np.concatenate(texts), np.concatenate(found)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return text[new], found[new]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """For each bucket of shingles how common they are over all documents, on a scale of 0 to 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.uint32)
        for batch in batches:
            for part in slices(batch["text"]):
                np.add.at(total, _bucket(shingles(part)[1]), np.uint32(1))
        for k in range(0, BUCKETS, CHUNK):
            yield pa.RecordBatch.from_pylist([{"chunk": k, "counts": total[k:k + CHUNK].tobytes()}])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for k, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                total[k] = total.get(k, 0) + np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)
        for k, n in total.items():
            yield pa.RecordBatch.from_pylist([{"chunk": k, "counts": np.minimum(255, 8 * np.log2(1 + n)).astype(np.uint8).tobytes()}])

    schema = "chunk long, counts binary"
    out = np.zeros(BUCKETS, np.uint8)
    for r in docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect():
        out[r.chunk:r.chunk + CHUNK] = np.frombuffer(r.counts, np.uint8)
    return out


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n (set size), node (a hash of the whole set) and prefix, the rarest shingles first."""
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_rarity(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                text, found = shingles(part)
                order = np.lexsort((found, rarity.value[_bucket(found)], text))
                n = np.bincount(text, minlength=len(part))
                first = np.cumsum(n) - n
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(found), dtype=np.uint64)])
                node = mix(total[first + n] - total[first] + n.astype(np.uint64))
                size = np.where(n > 0, n - (4 * n + 4) // 5 + 1, 0)
                prefix = found[order][np.arange(len(text)) - first[text] < size[text]].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, len(part)), pa.array(n), pa.array(node.view(np.int64)),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]).astype(np.int32), pa.array(prefix))],
                    names=["doc_id", "n", "node", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, node long, prefix array<long>")


def prefix_groups(nodes: DataFrame) -> DataFrame:
    """Prefix shingles that several nodes share: shingle, node, n, most (largest partner), first and before.

    For a shingle at place i of a set of n, the overlap is n - i at most, and it must be 4/9 of both
    sizes together; hence the largest size that a partner may have.
    """
    places = nodes.select("node", "n", F.posexplode("prefix").alias("place", "shingle"))
    group = Window.partitionBy("shingle")
    ordered = group.orderBy("place", "n", "node")
    most = F.floor((F.col("n") - F.col("place")) * 9 / 4).cast("long") - F.col("n")
    one = F.struct("node", "n", "most")
    return (places.withColumn("most", most).withColumn("first", F.first(one).over(ordered))
            .withColumn("before", F.lag(one).over(ordered)).withColumn("size", F.count(F.lit(1)).over(group))
            .where("size > 1").select("shingle", "node", "n", "most", "first", "before"))


def _fits(a: str, b: str) -> F.Column:
    """Length and positional filter."""
    return F.expr(f"{a}n <= {b}most and {b}n <= {a}most and 5 * {a}n >= 4 * {b}n and 5 * {b}n >= 4 * {a}n")


def _pairs(rows: DataFrame, other: str) -> DataFrame:
    return (rows.where(F.col(f"{other}.node") != F.col("node")).where(_fits("", f"{other}."))
            .select(F.greatest("node", f"{other}.node").alias("a"), F.least("node", f"{other}.node").alias("b")))


def remaining_pairs(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of a group in different components, one of them outside the group's largest component."""
    rows = (groups.select("shingle", "node", "n", "most").join(components.select(F.col("a").alias("node"), "b"), "node", "left")
            .withColumn("part", F.coalesce("b", "node")).drop("b"))
    parts = rows.groupBy("shingle", "part").count()
    main = (parts.groupBy("shingle").agg(F.max(F.struct("count", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
            .where("parts > 1").select("shingle", F.col("main.part").alias("main")))
    rows = rows.join(main, "shingle")
    x, y = rows.where("part != main").alias("x"), rows.alias("y")
    return (x.join(y, F.expr("x.shingle = y.shingle and x.part != y.part")).where(_fits("x.", "y."))
            .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())


def _as_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and its whole set, from the text of one document each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                text, found = shingles(part)
                ends = np.searchsorted(text, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].slice(part.first, len(part)),
                     pa.array([found[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["node", "whole"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(nodes.select("doc_id", "node"), "doc_id")
    return texts.select("node", "text").mapInArrow(run, "node long, whole binary")


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets link; ranges of hash values bound the overlap before it is counted."""
    need = -(-4 * (len(x) + len(y)) // 9)
    if len(x) + len(y) > 8 * RANGES:
        edges = np.arange(1, RANGES, dtype=np.uint64) * np.uint64(2**64 // RANGES)
        parts = [np.diff(np.concatenate([[0], np.searchsorted(s, edges), [len(s)]])) for s in (x, y)]
        if np.minimum(*parts).sum() < need:
            return False
    both = np.sort(np.concatenate([x, y]), kind="stable")
    return int((both[1:] == both[:-1]).sum()) >= need


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64))
                     for x, y in zip(batch["x"], batch["y"])]
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    x, y = (sets.select(F.col("node").alias(k), F.col("whole").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id that links lead to, itself included)."""
    sets = stored(shingle_sets(docs), "shingle-sets")
    nodes = sets.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    groups = stored(prefix_groups(nodes), "prefix-groups")

    pairs = stored(_pairs(groups, "first").union(_pairs(groups, "before")).distinct(), "pairs")
    shared = groups.select("node").distinct()
    wholes = stored(_as_sets(docs, sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
                             .join(shared, "node", "left_semi")), "whole-sets")
    links = stored(_verified(pairs, wholes), "links")
    rest = remaining_pairs(groups, connected_components(links)).join(pairs, ["a", "b"], "left_anti")
    components = connected_components(links.union(stored(_verified(rest, wholes), "links")))

    rows = (sets.select("doc_id", "n", "node").join(components.select(F.col("a").alias("node"), "b"), "node", "left")
            .withColumn("part", F.when(F.col("n") > 0, F.coalesce("b", "node"))))
    least = rows.where("n > 0").groupBy("part").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "part", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
