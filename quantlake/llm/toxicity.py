"""Toxicity scores by non-negative positive-unlabelled learning.

Documents confirmed as toxic are the positives; all other text is unlabelled, toxic documents
included.  A linear classifier over the words of a text and their first letters minimises a risk
that counts the unlabelled text as clean and takes back, by the share of toxic documents, what it
wrongly blames on the positives.  That corrected part can't truly be negative; where it falls
below zero the classifier overfits, and the step is reversed.

Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case.  Null and empty
texts have none and score the classifier's base rate.  Without positives every score is 0.  Rows
that repeat give repeated results; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.samples import about, texts_of
from quantlake.llm.words import ALPHANUMERIC, Slice, Words, find_words, slices

#: Documents that the classifier is fitted on, at most about so many.
POSITIVE_ROWS, UNLABELLED_ROWS = 4_000, 12_000
BUCKETS = 1 << 20
#: The classifier uses the features whose frequencies differ by so many standard errors.
LEAST_ERRORS = 4.0
FIRST_BYTES = (4, 5)
STEPS, RATE, PENALTY = 400, 0.05, 1e-4


def text_features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of each word and of its first bytes."""
    words = find_words(part, ALPHANUMERIC, lower=True)
    hashes = [words.hashes()]
    for n in FIRST_BYTES:
        head = Words(words.data, words.starts, np.minimum(words.ends, words.starts + n), words.of_text)
        hashes.append(head.hashes() + np.uint64(n))
    return np.tile(words.text_numbers(), len(hashes)), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by bucket, mostly 0
    bias: float

    def scores(self, part: Slice) -> np.ndarray:
        """Probability that each text is toxic; a feature counts once in a text."""
        text, bucket = text_features(part)
        used = self.weights[bucket] != 0
        pairs = np.unique(text[used] * BUCKETS + bucket[used])
        z = self.bias + np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], len(part))
        return 1 / (1 + np.exp(-z))


def _features_of(texts: DataFrame) -> list[np.ndarray]:
    """Distinct buckets of each text of a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                text, bucket = text_features(part)
                pairs = np.unique(text * BUCKETS + bucket)
                ends = np.searchsorted(pairs, np.arange(len(part) + 1) * BUCKETS)
                found = (pairs % BUCKETS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([found[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["f"])

    return [np.frombuffer(r.f, np.int32) for r in texts.select("text").mapInArrow(run, "f binary").collect()]


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Minimise the non-negative risk by gradient steps with momentum and scaling."""
    if not positive or not unlabelled or not prior:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -np.inf)
    count = [np.bincount(np.concatenate(x), minlength=BUCKETS) for x in (positive, unlabelled)]
    p, u = ((c + 0.5) / (len(x) + 1) for c, x in zip(count, (positive, unlabelled)))
    apart = np.abs(p - u) / np.sqrt(p * (1 - p) / len(positive) + u * (1 - u) / len(unlabelled))
    apart[count[0] + count[1] < 5] = 0
    chosen = np.flatnonzero(apart >= LEAST_ERRORS)
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))

    def table(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        row, col = np.repeat(np.arange(len(texts)), list(map(len, texts))), column[np.concatenate(texts)]
        return row[col >= 0], col[col >= 0], len(texts)

    p, u = table(positive), table(unlabelled)
    w, bias = np.zeros(len(chosen)), np.log(prior / (1 - prior)) if prior < 1 else 5.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)

    def logits(t):
        return bias + np.bincount(t[0], w[t[1]], t[2])

    def gradient(t, by_logit):
        return np.append(np.bincount(t[1], by_logit[t[0]], len(w)), by_logit.sum()) / t[2]

    for step in range(1, STEPS + 1):
        zp, zu = logits(p), logits(u)
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean = gradient(u, su) - prior * gradient(p, sp)
        g = prior * gradient(p, sp - 1) + clean if clean_risk >= 0 else -clean
        g[:-1] += PENALTY * w
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = w
    return ToxicityModel(weights, float(bias))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` and the labels (doc_id, toxic) of some of them."""
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    toxic = about(known.where("toxic = 1").select("doc_id"), POSITIVE_ROWS)
    return fit(_features_of(texts_of(docs, toxic)), _features_of(about(docs, UNLABELLED_ROWS)), prior)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(part.first, len(part)),
                                                  pa.array(shared.value.scores(part), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
