"""Document scores by masked pseudo-likelihood under a bidirectional window network.

Every word is predicted from several words on both sides, as if it alone were masked; the sum of
the log-probabilities scores the document.  A word's probability is that of its class among the
words around it, given by the network, times the word's share of its class.  The most frequent
words are classes of their own, all others are classed by a hash of their last letters.  There are
the more classes the more different words the corpus has.

The network learns from every document: tasks train copies of it on their own documents, and the
copies are averaged.  The counts of all words stay in a table.  Scoring works on blocks of
documents, and each block fetches the counts of just those words that occur in it by a join.

Words are runs of anything but ASCII white space, with A-Z in lower case.  Text without words has
log-likelihood 0 and no mean.  Rows that repeat count and are scored as often as they come;
further columns are ignored.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.storage import stored
from quantlake.llm.words import Words, find_words, slices

ENDING_BYTES = 3
SIDE = 3  # words that the network sees on each side
WIDTH, BATCH, RATE = 24, 8_192, 0.1
LARGEST = 60.0  # of a class's unscaled log-odds, which keeps sums of exponentials finite
LEAST_GROUPS = 16
COUNTED_WORDS = 1 << 20  # words that a task counts before it sends the counts on
#: Words that one copy of the network learns from at least, if there are so many; a smaller corpus is read repeatedly.
TASK_WORDS = 2_000_000
MOST_PASSES = 40
#: The copies are averaged after this share of the documents for the first time, and after the rest again.
FIRST_SHARE = 1 / 8
BLOCK_BYTES = 4 << 20
PIECE = 1 << 16  # parameters that are averaged at once


def _endings(words: Words) -> np.ndarray:
    """A hash of each word's last bytes."""
    tail = Words(words.data, np.maximum(words.starts, words.ends - ENDING_BYTES), words.ends, words.of_text)
    return (tail.hashes() >> np.uint64(33)).astype(np.int64)


@dataclass
class Vocabulary:
    groups: int  # of as many classes each
    words: np.ndarray  # sorted hashes of the words that are classes of their own
    own: np.ndarray  # class of each
    sizes: np.ndarray  # occurrences of each class; where words share it, with one more for those never seen

    def classes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Hash and class of each word; classes from ``len(self.words)`` on are shared."""
        hashes, first = words.hashes(), len(self.words)
        kind = first + _endings(words) % (self.groups**2 - first)
        if first:
            at = np.minimum(np.searchsorted(self.words, hashes), first - 1)
            kind = np.where(self.words[at] == hashes, self.own[at], kind)
        return hashes, kind


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs over all documents: word (its hash), ending (a hash of it), n."""

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        word, ending, n = np.concatenate(parts, axis=1)
        word, first, group = np.unique(word, return_index=True, return_inverse=True)
        return np.stack([word, ending[first], np.bincount(group, n).astype(np.int64)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((3, 0), np.int64)]
        for batch in batches:
            for part in slices(batch["text"]):
                words = find_words(part, lower=True)
                hashes = words.hashes().view(np.int64)
                held.append(np.stack([hashes, _endings(words), np.ones(len(hashes), np.int64)]))
                if sum(x.shape[1] for x in held) > COUNTED_WORDS:
                    held = [merged(held)]
                    if held[0].shape[1] > COUNTED_WORDS // 2:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, held[0])), names=["word", "ending", "n"])
                        held = [np.zeros((3, 0), np.int64)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(held))), names=["word", "ending", "n"])

    counts = docs.select("text").mapInArrow(run, "word long, ending long, n long")
    return counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """Choose the classes; their number grows with the square root of that of the words."""
    # How many words there are on each level of frequency tells from which on they are few enough.
    level = F.floor(16 * F.log2("n"))
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    groups = max(LEAST_GROUPS, round(1.5 * sum(r["count"] for r in levels) ** 0.25))
    least, words = np.inf, 0
    for r in levels:
        words += r["count"]
        if words > groups**2 * 3 // 4:
            break
        least = r.level
    own = level >= F.lit(float(least))
    top = counts.where(own).toPandas().sort_values(["n", "word"], ascending=[False, True])
    sizes = np.ones(groups**2)
    sizes[:len(top)] = top["n"]
    shared = F.pmod("ending", F.lit(groups**2 - len(top))).alias("kind")
    for r in counts.where(~own).groupBy(shared).agg(F.sum("n").alias("n")).collect():
        sizes[len(top) + r.kind] += r.n
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(groups, hashes[order], order, sizes)


def neighbours(kind: np.ndarray, of_text: np.ndarray, edge: int) -> np.ndarray:
    """Classes of the words at each distance from every word, ``edge`` beyond a text's ends."""
    text = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))
    out = np.full((2 * SIDE, len(kind)), edge)
    for d in range(1, SIDE + 1):
        same = text[d:] == text[:-d]
        out[SIDE - d, d:] = np.where(same, kind[:-d], edge)
        out[SIDE + d - 1, :-d] = np.where(same, kind[d:], edge)
    return out


def _softmax(z: np.ndarray, own: tuple[np.ndarray, np.ndarray], learning: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's own column, and when ``learning`` the probabilities of all; overwrites ``z``."""
    np.clip(z, -LARGEST, LARGEST, out=z)
    best = z[own]
    np.exp(z, out=z)
    total = z @ np.ones(z.shape[1], np.float32)
    if learning:
        z *= (1 / total)[:, None]
    return best - np.log(total), z


class Network:
    """One hidden layer over the words around; it gives a class's group first, then the class within the group."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 0):
        n, share = vocabulary.groups, vocabulary.sizes.reshape(vocabulary.groups, -1)
        self.inputs = np.random.default_rng(seed).normal(0, 0.1, (2 * SIDE, n * n + 1, WIDTH)).astype(np.float32)
        self.outer, self.inner = np.zeros((WIDTH + 1, n), np.float32), np.zeros((n, WIDTH + 1, n), np.float32)
        self.narrow = np.min_scalar_type(n * n)
        self.outer[-1] = np.log(share.sum(axis=1) / share.sum())
        self.inner[:, -1] = np.log(share / share.sum(axis=1, keepdims=True))

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.outer, self.inner]

    def log_probabilities(self, near: np.ndarray, kind: np.ndarray, squares: list[np.ndarray] | None = None) -> np.ndarray:
        """Log-probability of each class in its place; with ``squares`` of past gradients the network learns from them."""
        out = np.empty(len(kind))
        for a in range(0, len(kind), BATCH):
            order = a + np.argsort(kind[a:a + BATCH].astype(self.narrow), kind="stable")  # small integers are sorted digit by digit
            out[order] = self._batch(near[:, order], kind[order], squares)
        return out

    def _batch(self, near: np.ndarray, kind: np.ndarray, squares: list[np.ndarray] | None) -> np.ndarray:
        hidden, around = np.ones((len(kind), WIDTH + 1), np.float32), np.zeros((len(kind), WIDTH), np.float32)
        for x, k in zip(self.inputs, near):
            around += x.take(k, axis=0)
        np.tanh(around, out=hidden[:, :-1])
        (group, member), rows = np.divmod(kind, len(self.inner)), np.arange(len(kind))
        bounds = np.searchsorted(group, np.arange(len(self.inner) + 1))
        parts = [(g, slice(bounds[g], bounds[g + 1])) for g in np.flatnonzero(np.diff(bounds))]
        within = np.empty((len(kind), len(self.inner)), np.float32)
        for g, part in parts:
            np.matmul(hidden[part], self.inner[g], out=within[part])
        out, error = _softmax(hidden @ self.outer, (rows, group), bool(squares))
        logs, within = _softmax(within, (rows, member), bool(squares))
        if squares:
            error[rows, group] -= 1
            within[rows, member] -= 1
            back, gradient = error @ self.outer.T, np.zeros_like(self.inner)
            for g, part in parts:
                back[part] += within[part] @ self.inner[g].T
                np.matmul(hidden[part].T, within[part], out=gradient[g])
            self._step(self.outer, squares[1], hidden.T @ error)
            self._step(self.inner, squares[2], gradient)
            back = (back[:, :-1] * (1 - hidden[:, :-1] ** 2)).ravel().astype(float)
            columns, shape = np.arange(WIDTH), self.inputs.shape[1:]
            for position, k in enumerate(near):
                at = (k[:, None] * WIDTH + columns).ravel()
                gradient = np.bincount(at, back, shape[0] * WIDTH).astype(np.float32).reshape(shape)
                self._step(self.inputs[position], squares[0][position], gradient)
        return out + logs

    @staticmethod
    def _step(values: np.ndarray, squares: np.ndarray, gradient: np.ndarray) -> None:
        squares += gradient**2
        gradient *= RATE
        gradient /= np.sqrt(squares) + np.float32(1e-6)
        values -= gradient

    def learn(self, near: np.ndarray, kind: np.ndarray, squares: list[np.ndarray], r: np.random.Generator) -> None:
        """One pass in random order, in steps that are smaller where there is little to learn from."""
        order, near = r.permutation(len(kind)), np.ascontiguousarray(near.T)  # the words around one lie together
        size = min(BATCH, max(64, len(kind) // 20))
        for a in range(0, len(kind), size):
            part = order[a:a + size]
            self.log_probabilities(near[part].T, kind[part], squares)


def train(docs: DataFrame, vocabulary: Vocabulary) -> Network:
    """A network that has learned from every document."""
    net, total = Network(vocabulary), vocabulary.sizes.sum()
    passes = int(min(MOST_PASSES, max(1, TASK_WORDS // total)))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(FIRST_SHARE * (1 << 20))
    turns = [(docs.where(place), FIRST_SHARE), (docs.where(~place | place.isNull()), 1 - FIRST_SHARE)]
    schema = "piece long, n long, data binary"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for piece, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                words, values = sums.get(piece, (0, 0.0))
                sums[piece] = words + n, values + n * np.frombuffer(data, np.float32).astype(np.float64)
        for piece, (n, values) in sums.items():
            yield pa.RecordBatch.from_pylist([{"piece": piece, "n": n, "data": (values / n).astype(np.float32).tobytes()}])

    for part, share in turns:
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, net))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, net = shared.value[0], copy.deepcopy(shared.value[1])
            squares, r, n = [np.zeros_like(x) for x in net.parameters()], np.random.default_rng(1), 0
            for batch in batches:
                for part in slices(batch["text"]):
                    words = find_words(part, lower=True)
                    _, kind = vocabulary.classes(words)
                    near = neighbours(kind, words.of_text, vocabulary.groups**2)
                    for _ in range(passes):
                        net.learn(near, kind, squares, r)
                    n += len(kind)
            values = np.concatenate([x.ravel() for x in net.parameters()])
            for a in range(0, len(values) if n else 0, PIECE):
                yield pa.RecordBatch.from_pylist([{"piece": a, "n": n, "data": values[a:a + PIECE].tobytes()}])

        copies = part.select("text").coalesce(max(1, int(share * total / TASK_WORDS))).mapInArrow(run, schema)
        values = np.concatenate([x.ravel() for x in net.parameters()])
        for r in copies.repartition("piece").mapInArrow(add, schema).toLocalIterator():
            values[r.piece:r.piece + PIECE] = np.frombuffer(r.data, np.float32)
        for x in net.parameters():
            x[...], values = values[:x.size].reshape(x.shape), values[x.size:]
    return net


@dataclass
class WindowModel:
    vocabulary: Vocabulary
    network: Network
    counts: DataFrame  # of all words


def fit_window_model(docs: DataFrame, counts: DataFrame) -> WindowModel:
    """Train on all of ``docs``; ``counts`` are their word counts."""
    vocabulary = fit_vocabulary(counts)
    return WindowModel(vocabulary, train(docs, vocabulary), counts)


_BLOCKS = """block long, doc_id array<long>, n_words array<long>, log_likelihood array<double>,
             n_shared array<long>, places binary, words array<long>"""


def _blocks(docs: DataFrame, model: WindowModel) -> DataFrame:
    """Documents in blocks, scored but for the counts of words that share a class; ``places`` number these in ``words``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, net = shared.value
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch["text"], BLOCK_BYTES):
                words = find_words(part, lower=True)
                hashes, kind = vocabulary.classes(words)
                logs = net.log_probabilities(neighbours(kind, words.of_text, vocabulary.groups**2), kind)
                sharing, text = kind >= len(vocabulary.words), words.text_numbers()
                logs[sharing] -= np.log(vocabulary.sizes[kind[sharing]])
                found, places = np.unique(hashes[sharing].view(np.int64), return_inverse=True)
                lists = [batch["doc_id"].slice(part.first, len(part)), np.diff(words.of_text), np.bincount(text, logs, len(part)).astype(float),
                         np.bincount(text[sharing], minlength=len(part))]
                row = [pa.ListArray.from_arrays([0, len(x)], pa.array(x)) for x in (*lists, found)]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *row[:4], pa.array([places.astype(np.int32).tobytes()]), row[4]],
                                                 names=["block", "doc_id", "n_words", "log_likelihood", "n_shared", "places", "words"])
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _BLOCKS)


def pseudo_likelihoods(docs: DataFrame, model: WindowModel) -> DataFrame:
    """Per document: doc_id, n_words, log_likelihood, and its mean for a word."""
    blocks = stored(_blocks(docs, model), "blocks")
    # A word that was never counted stands for all such words of its class, which count as one.
    counted = (blocks.select("block", F.explode("words").alias("word")).join(model.counts.select("word", "n"), "word", "left")
               .groupBy("block").agg(F.collect_list(F.struct("word", F.coalesce("n", F.lit(1)).alias("n"))).alias("counted")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, n, total, n_shared, counted = (batch[k][i].values for k in ("doc_id", "n_words", "log_likelihood", "n_shared", "counted"))
                total = total.to_numpy()
                if counted is not None:
                    logs = np.log(counted.field("n").to_numpy())[np.argsort(counted.field("word").to_numpy())]
                    text = np.repeat(np.arange(len(ids)), n_shared.to_numpy())
                    total = total + np.bincount(text, logs[np.frombuffer(batch["places"][i].as_py(), np.int32)], len(ids))
                yield pa.RecordBatch.from_arrays([ids, n, pa.array(total)], names=["doc_id", "n_words", "log_likelihood"])

    rows = blocks.drop("words").join(counted, "block", "left").mapInArrow(run, "doc_id long, n_words long, log_likelihood double")
    return rows.withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
