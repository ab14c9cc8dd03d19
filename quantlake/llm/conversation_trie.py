"""Prefixes that conversations share, found with z-fast tries.

A conversation is a sequence of turns, and every distinct run of first turns is a node of a trie.
Served or trained together, the conversations below a node need its turns once only.

Each task inserts its conversations, batch by batch, into a compacted trie: only the places where
conversations part or end are nodes, and the turns between two of them are one edge.  A table finds
a node by its handle, the prefix whose length is the "two-fattest" number on the node's edge (the one
divisible by the highest power of two).  A binary search over such lengths thus locates where a new
conversation leaves the trie in a number of lookups that grows with the logarithm of its length.  Edges
are expanded at the end, and nodes that several tasks found are merged by their prefix.  As a task
reports a node once however many conversations pass through it, a prefix that all share is cheap.

Turns are compared by role and text, prefixes by 128-bit digests.  Turns are ordered by number, without
one first; turns with the same number are ordered by content.  A null role or text is empty.  Rows that
repeat are turns of their own; rows without a conv_id are left out; further columns are ignored.  Without
conversations there are no nodes.  One conversation's digests, not its texts, must fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.llm.storage import stored

#: Turns that one trie holds before it is handed over and the next begins.
TRIE_TURNS = 1_000_000
#: Conversations whose ids agree but for so many last bits are listed together.
LIST_BITS = 12

_NODES = pa.schema([("prefix", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                    ("n_convs", pa.int64()), ("words", pa.int64())])


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """A place where conversations part or end; its edge holds the depths above ``start`` up to ``depth``."""

    __slots__ = ("path", "words", "start", "depth", "above", "n", "least")

    def __init__(self, path: list[bytes], words: list[int], depth: int, above: Node | None):
        self.path, self.words, self.depth, self.above = path, words, depth, above
        self.start, self.n, self.least = above.depth if above else -1, 0, None


class ZFastTrie:
    """A compacted trie over prefix digests: ``path[d]`` stands for the first d turns."""

    def __init__(self):
        self.root, self.by_handle, self.by_first, self.turns = None, {}, {}, 0

    def _put(self, node: Node) -> None:
        self.by_handle[node.path[two_fattest(node.start, node.depth)]] = node
        self.by_first[node.path[node.start + 1]] = node

    def locate(self, path: list[bytes]) -> tuple[Node, Node | None, int]:
        """The last node that ``path`` passes, the node on whose edge it leaves, if any, and the depth there."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.by_handle.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                node, low = found, found.depth
            else:
                return found.above, found, self._parting(found, path, middle)
        edge = self.by_first.get(path[node.depth + 1]) if node.depth + 1 < len(path) else None
        return node, edge, self._parting(edge, path, node.depth + 1) if edge else node.depth

    @staticmethod
    def _parting(edge: Node, path: list[bytes], low: int) -> int:
        """The last depth on an edge at which ``path`` still agrees, ``low`` at least."""
        high = min(edge.depth, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if edge.path[middle] == path[middle] else (low, middle - 1)
        return low

    def insert(self, conv_id: int, path: list[bytes], words: list[int]) -> None:
        """Add a conversation; ``words[d]`` belongs to the turn that ends prefix d."""
        if self.root is None:
            self.root = Node(path, words, 0, None)
        node, edge, depth = self.locate(path)
        if edge:  # part the edge in two where the conversation leaves or ends
            del self.by_handle[edge.path[two_fattest(edge.start, edge.depth)]]
            node = Node(path, words, depth, node)
            edge.above, edge.start = node, depth
            self._put(node)
            self._put(edge)
        if depth + 1 < len(path):
            node = Node(path, words, len(path) - 1, node)
            self._put(node)
            self.turns += len(path)
        node.n += 1
        node.least = conv_id if node.least is None else min(conv_id, node.least)

    def expand(self) -> Iterator[tuple]:
        """Every prefix in the trie: digest, digest of the one before, depth, least member, members, words."""
        nodes = [self.root, *self.by_first.values()] if self.root else []
        for node in sorted(nodes, key=lambda n: -n.depth):
            if node.above:
                node.above.n += node.n
                node.above.least = node.least if node.above.least is None else min(node.least, node.above.least)
            for d in range(node.start + 1, node.depth + 1):
                yield node.path[d], node.path[d - 1] if d else None, d, node.least, node.n, node.words[d]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation: conv_id, the digests of its prefixes from the empty one on, and the words of each last turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    steps = turns.select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.unhex(F.left(F.sha2(content, 256), F.lit(32))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    sorted_steps = F.sort_array(F.collect_list("step"))
    grouped = (steps.where("conv_id is not null").groupBy("conv_id").agg(sorted_steps.alias("steps"))
               .select("conv_id", F.col("steps.digest").alias("digests"), F.col("steps.words").alias("words")))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch["digests"].to_pylist():
                path = [b""]
                for d in digests:
                    path.append(hashlib.blake2b(path[-1] + d, digest_size=16).digest())
                paths.append(path)
            words = pa.array([[0, *w] for w in batch["words"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), words],
                                             names=["conv_id", "path", "words"])

    return grouped.mapInArrow(chain, "conv_id long, path array<binary>, words array<int>")


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix: prefix, parent, depth, conv_id (smallest member), n_convs, words."""

    def expanded(trie: ZFastTrie) -> pa.RecordBatch:
        columns = list(zip(*trie.expand())) or [[]] * len(_NODES)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "words"))):
                trie.insert(*row)
            if trie.turns > TRIE_TURNS:
                yield expanded(trie)
                trie = ZFastTrie()
        yield expanded(trie)

    found = paths.mapInArrow(insert, "prefix binary, parent binary, depth long, conv_id long, n_convs long, words long")
    return found.groupBy("prefix").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"))


def _ends(paths: DataFrame) -> DataFrame:
    """Per prefix at which conversations end: SHA-256 of their ids in order, joined by commas.

    Ids are listed in short stretches first, and the digest reads these in order, so that no task
    holds all ids of a conversation with very many copies.
    """
    lists = (paths.groupBy(F.element_at("path", -1).alias("prefix"), F.shiftright("conv_id", LIST_BITS).alias("stretch"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for prefix, ids in zip(batch["prefix"].to_pylist(), batch["ids"].to_pylist()):
                if prefix == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((last, state.hexdigest()))
                last, state = prefix, hashlib.sha256(ids.encode())
            yield _digests(done)
        if state:
            yield _digests([(last, state.hexdigest())])

    return (lists.repartition("prefix").sortWithinPartitions("prefix", "stretch").select("prefix", "ids")
            .mapInArrow(digest, "prefix binary, ends_sha256 string"))


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    prefixes, digests = zip(*rows) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(prefixes, pa.binary()), pa.array(digests, pa.string())], names=["prefix", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct run of first turns, from the empty one on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may name conversations
    without turns, which count for the empty run.  Columns: conv_id (smallest member), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes at or below), saved_tokens (words
    that needn't be repeated at or below) and ends_sha256 (of the members that end here).
    """
    paths = stored(_paths(turns, conversations), "conversation-paths")
    nodes = stored(_nodes(paths), "conversation-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    # Nodes with the same smallest member form a stretch of its path that ends where it ends.  So a node's
    # subtree is the rest of its stretch and all stretches that begin further below.
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    stretches = stored(
        nodes.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumns({
            "saved": F.sum((F.col("n_convs") - 1) * F.col("words")).over(upwards),
            "leaves": F.max((F.col("n_children") == 0).cast("long")).over(upwards),
            "top": F.min("depth").over(Window.partitionBy("conv_id"))}), "conversation-stretches")
    below = (stretches.where("depth = top and depth > 0").join(paths, "conv_id")
             .select(F.explode(F.slice("path", F.lit(1), F.col("depth").cast("int"))).alias("prefix"), "saved", "leaves")
             .groupBy("prefix").agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("leaves_below")))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (stretches.join(below, "prefix", "left").join(_ends(paths), "prefix", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
