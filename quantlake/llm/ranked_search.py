"""Ranked lexical search for many queries at once, sharing the sums that queries have in common.

Every query is a set of weighted terms, and a document's score is the sum of its terms' parts.
Sets of terms that several queries share are mined first.  Each becomes a node of a graph whose
edges say which sums build on which: the queries are its roots, and shared sets may contain other
shared sets.  A batch of documents then gets one accumulator for each node, computed once from the
nodes below it, however many queries use it.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.  One pass
over the texts stores how often each document holds each query term; document frequencies, text
lengths and scores all come from that table.  Terms are compared by 64-bit hashes.  Every task keeps
its best documents for each query, and these are merged in two steps.  Queries are read in blocks of
bounded size; an ordinary benchmark is one block.

Rows with one item_id, null included, make up one query of their distinct texts.  A query without
terms, or whose terms occur nowhere, has no results; nor has a null or empty document.  Equal scores
are ordered by doc_id, with documents that have none last.  Rows of documents that repeat are ranked
one by one.  Further columns are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quantlake.llm.storage import stored
from quantlake.llm.words import ALPHANUMERIC, find_words, slices

#: Characters of query text that are searched for in one pass over the documents.
BLOCK_CHARS = 8_000_000
#: Queries and characters among which shared terms are mined together, on average.
GROUP_QUERIES, GROUP_CHARS = 256, 65_536
#: Terms that two sums must share for a node of their own.
LEAST_SHARED = 3
#: How much a document's length counts, in percent.
LENGTH_PERCENT = 75
#: Bytes of accumulators that a task fills at once.
BATCH_BYTES = 1 << 26

_NO_ID = np.iinfo(np.int64).max


class Graph(NamedTuple):
    """Sums of a group of queries: sum i adds up ``parts[i]``, terms first and then other sums; see ``order``."""

    terms: np.ndarray
    parts: list[np.ndarray]
    order: np.ndarray
    queries: int


def shared_sums(uses: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Split rows of terms into shared parts: the parts of every sum, and an order that computes them.

    ``uses`` tells which query (row) has which term (column).  Parts below the number of terms are
    terms, the others sums by their position.  The largest set that two sums share becomes a sum of
    its own, used by all that contain it, until no two share ``LEAST_SHARED`` parts.
    """
    n_terms, size = uses.shape[1], uses.sum(axis=1).astype(np.int64)
    rows = uses.astype(np.float32)
    common = rows @ rows.T
    np.fill_diagonal(common, 0)
    while common.size and common.max() >= LEAST_SHARED:
        i, j = divmod(int(common.argmax()), len(common))
        shared = rows[i] * rows[j]
        width = shared.sum()
        users = np.flatnonzero(rows @ shared == width)
        rows[users] -= shared
        rows = np.vstack([rows, shared])
        rows = np.hstack([rows, np.zeros((len(rows), 1), np.float32)])
        rows[users, -1] = 1
        size = np.append(size, sum(1 if p < n_terms else size[p - n_terms] for p in _in_order(shared, uses)))
        common = np.pad(common, ((0, 1), (0, 1)))
        changed = np.append(users, len(rows) - 1)
        common[changed] = rows[changed] @ rows.T
        common[:, changed] = common[changed].T
        common[changed, changed] = 0
    # Of two sums over the same terms the later one is part of the earlier one.
    return [_in_order(r, uses) for r in rows], np.lexsort((-np.arange(len(size)), size))


def _in_order(row: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Parts of a row; columns beyond the terms stand for the sums beyond the queries."""
    at = np.flatnonzero(row)
    return np.where(at < uses.shape[1], at, at + len(uses))


def mine_graph(texts: list[str]) -> Graph:
    """The sharing graph of some queries; a term that a query repeats counts as further terms."""
    words = [np.sort(find_words(s, ALPHANUMERIC, lower=True).hashes()) for t in texts for s in slices(pa.array([t]))]
    keys = [np.rec.fromarrays([w, np.arange(len(w)) - np.searchsorted(w, w)], names="term,copy") for w in words]
    symbols, at = np.unique(np.concatenate(keys), return_inverse=True)
    uses = np.zeros((len(texts), len(symbols)), bool)
    uses[np.repeat(np.arange(len(texts)), [len(k) for k in keys]), at] = True
    return Graph(symbols["term"].copy(), *shared_sums(uses), len(texts))


def _graphs(queries: DataFrame) -> DataFrame:
    """One row per group of queries: their ids, and the arrays of the graph, packed."""
    items = (queries.select("item_id", "text").groupBy("item_id")
             .agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text")))
    n, chars = items.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    groups = max(1, math.ceil(n / GROUP_QUERIES), math.ceil((chars or 0) / GROUP_CHARS))

    def mine(group: pa.Table) -> pa.Table:
        g = mine_graph(group["text"].to_pylist())
        return pa.table({"item_ids": pa.array([group["item_id"].to_pylist()], pa.list_(group.schema.field("item_id").type)),
                         "terms": [g.terms.tobytes()], "parts": [np.concatenate(g.parts).astype(np.int32).tobytes()],
                         "sizes": [np.array([len(p) for p in g.parts], np.int32).tobytes()],
                         "run_order": [g.order.astype(np.int32).tobytes()],
                         "chars": [sum(map(len, group["text"].to_pylist()))]})

    kind = items.schema["item_id"].dataType.simpleString()
    return (items.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(groups))).applyInArrow(
        mine, f"item_ids array<{kind}>, terms binary, parts binary, sizes binary, run_order binary, chars long"))


def _blocks(graphs: DataFrame) -> Iterator[tuple[list, list[Graph]]]:
    """Ids and graphs of the queries, in blocks of bounded size."""
    names, block, chars = [], [], 0
    for r in graphs.toLocalIterator():
        if block and chars + r.chars > BLOCK_CHARS:
            yield names, block
            names, block, chars = [], [], 0
        cuts = np.cumsum(np.frombuffer(r.sizes, np.int32))[:-1]
        block.append(Graph(np.frombuffer(r.terms, np.uint64), np.split(np.frombuffer(r.parts, np.int32), cuts),
                           np.frombuffer(r.run_order, np.int32), len(r.item_ids)))
        names, chars = names + list(r.item_ids), chars + r.chars
    if block:
        yield names, block


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with terms: doc_id, its number of terms n, and how often it holds each term of a sorted vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                words = find_words(part, ALPHANUMERIC, lower=True)
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs, counts = np.unique(words.text_numbers()[known] * len(vocabulary) + at[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32)))
                         for v in (pairs % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(part.first, len(part)),
                                                  pa.array(np.diff(words.of_text)), *lists], names=["doc_id", "n", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0"))


class Best:
    """The ``k`` best documents of every query so far, by score and then doc_id."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor = k, np.ones(queries, np.int64)
        self.query, self.score, self.doc_id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """``scores`` has a row for each query and a column for each document."""
        query, at = np.nonzero(scores >= self.floor[:, None])
        query, score = np.append(self.query, query), np.append(self.score, scores[query, at])
        doc_id = np.append(self.doc_id, doc_ids[at])
        order = np.lexsort((doc_id, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < self.k]
        self.query, self.score, self.doc_id = query[rank < self.k], score[order], doc_id[order]
        last = rank[rank < self.k] == self.k - 1
        self.floor[self.query[last]] = self.score[last]


def add_up(graphs: list[Graph], places: list[np.ndarray], impacts: np.ndarray) -> np.ndarray:
    """Scores of every query (row) in some documents (columns), from the impacts of terms (rows)."""
    out = []
    for g, place in zip(graphs, places):
        n = len(g.terms)
        sums = np.empty((n + len(g.parts), impacts.shape[1]), np.int64)
        sums[:n] = impacts[place]
        for i in g.order:
            sums[n + i] = sums[g.parts[i]].sum(axis=0)
        out.append(sums[n:n + g.queries])
    return np.concatenate(out)


def _rank_block(docs: DataFrame, names: list, graphs: list[Graph], k: int, schema: StructType) -> DataFrame:
    vocabulary = np.unique(np.concatenate([g.terms for g in graphs]))
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], schema)
    places = [np.searchsorted(vocabulary, g.terms) for g in graphs]
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        holding[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    plan = docs.sparkSession.sparkContext.broadcast((names, graphs, places, weights))
    id_type = pa.int64() if isinstance(schema["item_id"].dataType, LongType) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, graphs, places, weights = plan.value
        best = Best(len(names), k)
        width = max(1, BATCH_BYTES // (8 * len(weights)))
        for batch in batches:
            for first in range(0, len(batch), width):
                part = batch.slice(first, width)
                sizes = np.diff(part["terms"].offsets.to_numpy())
                term, tf = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * part["n"].to_numpy() * n_docs // n_terms
                doc = np.repeat(np.arange(len(part)), sizes)
                impacts = np.zeros((len(weights), len(part)), np.int64)
                impacts[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                best.add(add_up(graphs, places, impacts), part["doc_id"].fill_null(_NO_ID).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in best.query], id_type), pa.array(best.doc_id), pa.array(best.score)],
                                         names=["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, schema)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best: item_id, rank, doc_id, score."""
    schema = StructType([queries.schema["item_id"]]).add("doc_id", "long").add("score", "long")
    found = [_rank_block(docs, names, graphs, k, schema) for names, graphs in _blocks(_graphs(queries))]
    found = functools.reduce(DataFrame.unionByName, found, docs.sparkSession.createDataFrame([], schema))
    order = [F.desc("score"), "doc_id"]
    # Many tasks report documents for one query: merge these in parts before all meet.
    some = (found.withColumn("part", F.spark_partition_id() % 256)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).where(F.col("rank") <= k))
    return (some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
            .select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
