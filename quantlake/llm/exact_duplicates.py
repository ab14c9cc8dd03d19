"""Exact duplicate removal with a minimal perfect hash over distinct digests.

Texts are equal when they are identical after deleting white space, that is, when their
SHA-256 digests agree.  A minimal perfect hash gives every distinct digest (of the table itself, or of
earlier loads) a slot of its own, which holds the full digest.  Each document looks its slot up and
compares all 32 bytes, so an unknown digest never passes for a known one.  From then on the small
slot number stands for the text: the document that stays and the size of the group are found by
slot.  Documents whose text no earlier load had are grouped among themselves.

The index is cut into shards of some thousand digests.  Lookups meet their shard by key, and a
shard with very many lookups (a text with millions of copies) is dealt out over several tasks,
each with its own copy of that shard.

Null texts count as empty and empty texts are equal to each other.  Ties on length go to the
smallest doc_id; rows that repeat the doc_id that stays are all kept; a row without a doc_id
stays only where no row with one has its text and length.  Further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.storage import stored
from quantlake.llm.words import mix

SHARD_DIGESTS = 20_000
SHARD_LOOKUPS = 20_000
BITS_PER_DIGEST = 2
WHITE_SPACE = " \t\n\x0b\x0c\r"

_INDEX_SCHEMA = "shard long, levels binary, taken binary, digests binary"


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 of the text without white space, and the text's length in code points."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
                       F.length(text).cast("long").alias("length"))


def winners(rows: DataFrame, *keys: str) -> DataFrame:
    """Per text, named by ``keys``, the document that stays (longest text, then smallest doc_id) and the group's size."""
    keys = keys or ("digest",)
    first = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id"))
    return (rows.groupBy(*keys).agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
            .select(*keys, F.col("first.doc_id").alias("keep_id"), "group_size"))


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Positions of digests, seen as rows of four words, in one level of the hash."""
    step = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (mix(keys[:, level % 4] + step) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Levels of a minimal perfect hash over distinct keys: their sizes, taken positions, slot of each key.

    A key takes a position of the first level at which no other remaining key falls there; its
    slot is the number of positions taken before.
    """
    sizes, taken, place = [], [], np.full(len(keys), -1, np.int64)
    left, offset = np.arange(len(keys)), 0
    while len(left):
        size = BITS_PER_DIGEST * len(left) + 1
        at = _slots(keys[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        place[left[alone[at]]] = offset + at[alone[at]]
        left, offset = left[~alone[at]], offset + size
        sizes.append(size)
        taken.append(alone)
    taken = np.concatenate(taken) if taken else np.zeros(0, bool)
    return np.array(sizes, np.int64), taken, (np.cumsum(taken) - 1)[place] if len(keys) else place


def find_slots(keys: np.ndarray, sizes: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Slot that the hash gives each key, or -1 for a key it certainly doesn't hold."""
    rank, out, left, offset = np.cumsum(taken) - 1, np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = offset + _slots(keys[left], level, size)
        hit = taken[at]
        out[left[hit]] = rank[at[hit]]
        left, offset = left[~hit], offset + size
    return out


def _as_keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def build_index(known: DataFrame, shards: int) -> DataFrame:
    """One row per shard of the index over ``known``, whose digests are distinct."""

    def build(table: pa.Table) -> pa.Table:
        keys = _as_keys(table["digest"])
        sizes, taken, slot = perfect_hash(keys)
        return pa.table({"shard": table["shard"][:1], "levels": [sizes.tobytes()], "taken": [np.packbits(taken).tobytes()],
                         "digests": [keys[np.argsort(slot)].tobytes()]})

    return known.select(_shard(shards), "digest").groupBy("shard").applyInArrow(build, _INDEX_SCHEMA)


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def _in_all_parts(rows: DataFrame, tasks: DataFrame) -> DataFrame:
    """A copy of each row for every task that its shard is dealt out over."""
    return (rows.join(F.broadcast(tasks), "shard", "left")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("tasks", F.lit(1)).cast("int") - 1))).drop("tasks"))


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with the slot of their digest in the part of the index that they meet, NULL where it isn't there."""

    def find(lookups: pa.Table, index: pa.Table) -> pa.Table:
        slot = np.full(len(lookups), -1, np.int64)
        if len(lookups) and len(index):
            levels, taken, known = (np.frombuffer(index[c][0].as_py(), t) for c, t in
                                    (("levels", np.int64), ("taken", np.uint8), ("digests", np.uint64)))
            keys, known = _as_keys(lookups["digest"]), known.reshape(-1, 4)
            at = find_slots(keys, levels, np.unpackbits(taken, count=int(levels.sum())).astype(bool))
            slot = np.where((at >= 0) & (known[at] == keys).all(axis=1), at, -1)
        return lookups.append_column("slot", pa.array(slot, mask=slot < 0))

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", slot long"
    return rows.groupBy("shard", "part").cogroup(index.groupBy("shard", "part")).applyInArrow(find, schema).where("digest is not null")


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``history`` (digest, keep_id, group_size; digests distinct) names texts kept by earlier
    loads, whose documents then stay instead of any in ``docs``.  Without it, all digests of
    ``docs`` are indexed.
    """
    rows = stored(digests(docs), "digests")
    n = rows.count()
    shards = max(1, (n if history is None else history.count()) // SHARD_DIGESTS, n // SHARD_LOOKUPS)
    sharded = rows.withColumn("shard", _shard(shards))
    # Shards that many rows look up: at most one for every 2 * SHARD_LOOKUPS rows, so the list is small.
    tasks = stored(sharded.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD_LOOKUPS)).alias("tasks")).where("tasks > 1"), "hot-shards")
    dealt = (sharded.join(F.broadcast(tasks), "shard", "left")
             .withColumn("part", F.pmod(F.monotonically_increasing_id(), F.coalesce("tasks", F.lit(1))).cast("int")).drop("tasks"))
    index = build_index(rows.select("digest").distinct() if history is None else history, shards)
    if history is not None:
        index = stored(index, "known-digests")
    found = stored(look_up(dealt, _in_all_parts(index, tasks)), "looked-up")

    members = found.where("slot is not null")
    if history is None:
        keepers = winners(members, "shard", "slot")
    else:
        earlier = history.select(_shard(shards), F.lit(0).alias("part"), "digest", "keep_id", "group_size")
        keepers = look_up(earlier, index.withColumn("part", F.lit(0))).select("shard", "slot", "keep_id", "group_size")
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
               F.lower(F.hex("digest")).alias("text_sha256")]
    out = members.join(_in_all_parts(keepers, tasks), ["shard", "part", "slot"]).select(columns)
    if history is None:
        return out
    fresh = found.where("slot is null").select("doc_id", "digest", "length")
    return out.unionByName(fresh.join(winners(fresh), "digest").select(columns))
