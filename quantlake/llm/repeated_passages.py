"""Removal of passages that occur more than once, located by Aho-Corasick automata.

A window is 35 neighbouring words of one document.  Every word goes that is covered by a window
whose words occur, in order, at any other place of the corpus.

1. Of each window the phrase of eight words with the smallest hash is noted.  Equal windows have
   equal phrases, so a passage can only recur where such a phrase does.
2. Documents are dealt into blocks of a few megabytes.  The recurring phrases of a block are
   compiled into an automaton, and all documents of the block stream through it.
3. The windows around the places found are confirmed: their hashes are counted over all blocks,
   and each block gets back those that occur more than once.

So a document passes one automaton, however large the corpus is, and a passage that very many
documents share travels once for each block.

Words are runs of anything but ASCII white space, unchanged.  A null or empty text has none and
keeps none.  Rows that repeat count as occurrences of their own; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.llm.storage import stored
from quantlake.llm.words import find_words, slices, window_hashes

WINDOW_WORDS = 35
PHRASE_WORDS = 8
BLOCK_CHARS = 4_000_000

_COUNTS = "block long, hash long, n long"
_LOCATED = "doc_id long, block long, text string, n_words long, runs array<struct<start:long, stop:long>>, kept_sha256 string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``width`` neighbours."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def phrase_places(hashes: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the phrases with the smallest hash of any window."""
    phrases = window_hashes(hashes, PHRASE_WORDS)
    inside = WINDOW_WORDS - PHRASE_WORDS + 1
    if len(phrases) < inside:
        return np.zeros(0, np.int64), phrases[:0]
    least = _sliding(phrases, inside, np.minimum)
    # No window spans two texts: leave out those that begin within the last words of a text.
    text_end = np.repeat(of_text[1:], np.diff(of_text))[:len(least)]
    least[np.arange(len(least)) + WINDOW_WORDS > text_end] = 0
    around = np.concatenate([np.zeros(inside - 1, np.uint64), least, np.zeros(inside - 1, np.uint64)])
    at = np.flatnonzero((_sliding(around, inside, np.maximum) == phrases) & (phrases > 0))
    return at, phrases[at]


def _counted(block: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Occurrences of each hash in each block."""
    order = np.lexsort((hashes, block))
    block, hashes = block[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (hashes[1:] != hashes[:-1])])[:len(block)])
    return pa.RecordBatch.from_arrays([pa.array(block[new]), pa.array(hashes[new].view(np.int64)),
                                       pa.array(np.diff(np.append(new, len(block))))], names=["block", "hash", "n"])


def _count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for part in slices(batch["text"]):
            words = find_words(part)
            at, hashes = phrase_places(words.hashes(), words.of_text)
            text = np.searchsorted(words.of_text, at, "right") - 1
            yield _counted(blocks[part.first + text], hashes)


def _recurring(counts: DataFrame) -> DataFrame:
    """(block, hash) of the hashes that occur more than once over all blocks."""
    in_blocks = counts.groupBy("hash", "block").agg(F.sum("n").alias("n"))
    return (in_blocks.withColumn("n", F.sum("n").over(Window.partitionBy("hash"))).where("n > 1")
            .select("block", "hash"))


def compile_phrases(part, words, recurring: np.ndarray, automaton: ahocorasick.Automaton) -> None:
    """Add the phrases of a slice whose hashes are ``recurring`` to the automaton."""
    at, hashes = phrase_places(words.hashes(), words.of_text)
    hashes, first = np.unique(hashes, return_index=True)
    for p in at[first[np.isin(hashes, recurring)]]:
        spans = zip(words.starts[p:p + PHRASE_WORDS], words.ends[p:p + PHRASE_WORDS])
        automaton.add_word(f" {b' '.join(part.data[a:b].tobytes() for a, b in spans).decode()} ")


def candidate_runs(automaton: ahocorasick.Automaton, words: list[bytes]) -> list[dict]:
    """Ranges of window starts around each place where a phrase occurs."""
    text, runs, at, before = f" {b' '.join(words).decode()} ", [], 0, 0
    for end, _ in automaton.iter(text):
        before, at = before + text.count(" ", at, end), end
        phrase = before - PHRASE_WORDS
        start = max(0, phrase + PHRASE_WORDS - WINDOW_WORDS)
        stop = min(phrase, len(words) - WINDOW_WORDS) + 1
        if runs and start <= runs[-1]["stop"]:
            runs[-1]["stop"] = max(stop, runs[-1]["stop"])
        elif start < stop:
            runs.append({"start": start, "stop": stop})
    return runs


def _locate(docs: pa.Table, recurring: pa.Table) -> pa.Table:
    """Stream the documents of a block through the automaton of its recurring phrases.

    Only documents with candidates keep their text; the others are done and get their digest.
    """
    texts = docs["text"].combine_chunks()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    if len(recurring):
        hashes = recurring["hash"].to_numpy().view(np.uint64)
        for part in slices(texts):
            compile_phrases(part, find_words(part), hashes, automaton)
        automaton.make_automaton()
    n_words, runs, digests = [], [], []
    for part in slices(texts):
        for i in range(len(part)):
            words = part.text(i).split()
            n_words.append(len(words))
            runs.append(candidate_runs(automaton, words) if len(automaton) and len(words) >= WINDOW_WORDS else [])
            digests.append(None if runs[-1] else hashlib.sha256(b" ".join(words)).hexdigest())
    return pa.table({"doc_id": docs["doc_id"], "block": docs["block"],
                     "text": pc.if_else(pa.array(list(map(bool, runs)), pa.bool_()), texts, None),
                     "n_words": pa.array(n_words, pa.int64()), "runs": pa.array(runs, _RUNS),
                     "kept_sha256": pa.array(digests, pa.string())})


def _starts(runs: list[dict]) -> np.ndarray:
    return np.concatenate([np.arange(r["start"], r["stop"]) for r in runs])


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for part in slices(batch["text"]):
            words = find_words(part)
            windows = window_hashes(words.hashes(), WINDOW_WORDS)
            starts = [words.of_text[i] + _starts(batch["runs"][part.first + i].as_py()) for i in range(len(part))]
            yield _counted(np.repeat(blocks[part.first:part.first + len(part)], list(map(len, starts))),
                           windows[np.concatenate(starts)])


def _remove(docs: pa.Table, recurring: pa.Table) -> pa.Table:
    """Drop the words that recurring windows cover."""
    hashes = np.unique(recurring["hash"].to_numpy().view(np.uint64))
    removed, kept = [], []
    runs = docs["runs"].to_pylist()
    for part in slices(docs["text"].combine_chunks()):
        words = find_words(part)
        windows = window_hashes(words.hashes(), WINDOW_WORDS)
        recurs = hashes[np.minimum(np.searchsorted(hashes, windows), len(hashes) - 1)] == windows if len(hashes) else windows < 0
        for i in range(len(part)):
            own = part.text(i).split()
            starts = _starts(runs[part.first + i])
            starts = starts[recurs[words.of_text[i] + starts]]
            edge = np.zeros(len(own) + 1, np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + WINDOW_WORDS, -1)
            stays = np.cumsum(edge)[:-1] == 0
            removed.append(len(own) - int(stays.sum()))
            kept.append(hashlib.sha256(b" ".join(w for w, k in zip(own, stays) if k)).hexdigest())
    return pa.table({"doc_id": docs["doc_id"], "n_words": docs["n_words"], "n_removed": pa.array(removed, pa.int64()),
                     "kept_sha256": pa.array(kept, pa.string())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, and kept_sha256 of the kept words joined by one space."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(chars // BLOCK_CHARS + 1)).alias("block")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), block)
    phrases = _recurring(rows.select("block", "text").mapInArrow(_count_phrases, _COUNTS))
    located = stored(rows.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(_locate, _LOCATED), "located")

    found = located.where("size(runs) > 0")
    windows = _recurring(found.select("block", "text", "runs").mapInArrow(_count_windows, _COUNTS))
    changed = found.groupBy("block").cogroup(windows.groupBy("block")).applyInArrow(_remove, _RESULT)
    return changed.unionByName(located.where("size(runs) = 0").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256"))
