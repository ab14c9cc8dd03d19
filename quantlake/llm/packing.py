"""Packing of tokenised documents into training sequences by swap-based local search.

A document is its token ids followed by an end mark.  One longer than a sequence is cut so that
its first piece takes the odd length and all others fill a sequence each.  The remaining pieces
are dealt at random into groups of bounded size, each packed on its own: best fit, largest first,
gives a start, and a local search then exchanges pieces between underfull sequences.  It moves a
piece, swaps one for one or two for one whenever that makes the fuller sequence fuller still, so
the sum of squared fills rises with every step and the emptiest sequences drain until they go.

Null and empty texts give the end mark alone.  Rows that repeat are packed as often as they come;
further columns are ignored.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 8_000

# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@functools.lru_cache(maxsize=2)
def _encoders(folder: str, name: str):
    """Two encoders of one vocabulary, a fast one and a plain one for texts that the first can't take; the added tokens."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
    added = [t.content for t in plain.get_added_tokens_decoder().values()]
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), plain, added


def encode(text: str, folder: str, name: str) -> array:
    """Token ids of a text; where it spells an added token such as <|endoftext|>, that token's id."""
    fast, plain, added = _encoders(folder, name)
    if any(t in text for t in added):
        return array("I", plain.encode(text, add_special_tokens=False).ids)
    try:
        return array("I", fast.encode_ordinary(text))
    except BaseException as e:  # the splitter gives up on some texts with a panic, which isn't an Exception
        if isinstance(e, (KeyboardInterrupt, SystemExit, MemoryError)):
            raise
        return array("I", plain.encode(text, add_special_tokens=False).ids)


def cut(docs: DataFrame, folder: str, name: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "", folder, name)
                ids.append(END_ID)
                stops = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start = stop
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, largest first, goes to the bin that it leaves least room in."""
    bins, by_room, rooms = [], defaultdict(list), 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = size, len(bins)
            bins.append([i])
        if room > n:
            by_room[room - n].append(b)
            rooms |= 1 << (room - n)
    return bins


class Exchange:
    """Local search over the underfull bins of a packing."""

    def __init__(self, bins: list[list[int]], lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths, size
        self.bins = [list(b) for b in bins]
        self.room = np.array([size - int(lengths[b].sum()) for b in bins], np.int64)
        self.bin_of = np.empty(len(lengths), np.int64)
        for b, pieces in enumerate(bins):
            self.bin_of[pieces] = b
        open_bins = np.flatnonzero(self.room)
        self.pieces = np.array([i for b in open_bins for i in bins[b]], np.int64)  # those of underfull bins

    def move(self, pieces: list[int], source: int, target: int) -> None:
        for i in pieces:
            self.bins[source].remove(i)
            self.bins[target].append(i)
            self.bin_of[i] = target
        n = int(self.lengths[pieces].sum())
        self.room[source] += n
        self.room[target] -= n

    def improve(self, source: int) -> bool:
        """The best move or exchange that takes tokens out of ``source`` into a bin at least as full."""
        fuller = self.room <= self.room[source]
        fuller[source] = False
        own = self.bins[source]
        for i in own:  # move one piece
            n = self.lengths[i]
            fits = np.flatnonzero(fuller & (self.room >= n))
            if len(fits):
                self.move([i], source, int(fits[np.argmin(self.room[fits])]))
                return True
        others = self.pieces[fuller[self.bin_of[self.pieces]]]
        sizes, rooms = self.lengths[others], self.room[self.bin_of[others]]
        best = None
        # Give one piece, or two, for one that is shorter by no more than the room beside it.
        for give in [[i] for i in own] + [[own[a], own[b]] for a in range(len(own)) for b in range(a)]:
            gain = int(self.lengths[give].sum()) - sizes
            gain[(gain > rooms) | (gain <= 0)] = 0
            # The rise of the squared fills, halved.
            worth = gain * (self.room[source] - rooms + gain)
            k = int(np.argmax(worth)) if len(worth) else 0
            if len(worth) and worth[k] > 0 and (best is None or worth[k] > best[0]):
                best = (worth[k], give, int(others[k]))
        if best is None:
            return False
        _, give, take = best
        target = int(self.bin_of[take])
        self.move([take], target, source)
        self.move(give, source, target)
        return True

    def run(self) -> list[list[int]]:
        """Drain the emptiest bins first for as long as all the room together could hold one of them."""
        for source in np.argsort(-self.room, kind="stable").tolist():
            if int(self.room.sum()) - self.size * sum(not b for b in self.bins) < self.size:
                break  # even a perfect packing needs as many bins
            while self.bins[source] and self.improve(source):  # each time it holds fewer tokens, so this ends
                pass
            if not self.bins[source]:
                self.room[source] = self.size
        return [b for b in self.bins if b]


def pack_lengths(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Bins of piece numbers, no bin longer than ``size``."""
    return Exchange(best_fit(lengths, size), lengths, size).run()


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
        for b, members in enumerate(pack_lengths(lengths, size)):
            sequence[members] = b
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        group["sequence_id"] = sequence + (int(group["part"].iloc[0]) << 32)
        group["offset"] = offset
        return group.drop(columns="part")

    parts = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
    return dealt.groupBy("part").applyInPandas(run, _PIECES + ", sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_dir: str, tokenizer: str = "byte_bpe_50k",
                     size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(stored(cut(docs, tokenizer_dir, tokenizer, size), "pieces"), size)
