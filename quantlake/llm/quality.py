"""Text quality scores by a sparse ensemble of rules.

Small decision trees are grown over simple statistics of labelled texts.  Every path from a root is
a rule, a conjunction of comparisons; a logistic regression with an absolute penalty gives most
rules weight zero.  Those that remain are compiled into one Spark column expression.

Null and empty texts have all statistics 0 and are scored like any other.  With labels of one kind
only, every score is the share of that kind.  Rows that repeat give repeated results; further
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.llm.samples import about, texts_of
from quantlake.llm.words import ALPHANUMERIC, NOT_SPACE, Slice, find_words, slices

#: Labelled documents that the rules are fitted on, at most about so many of each label.
SAMPLE_ROWS = 5_000
TREES, DEPTH, CUTS, LEAST_ROWS = 60, 3, 32, 20
STEPS, PENALTY = 500, 1e-3

STATISTICS = ["log_words", "word_length", "symbols", "capitals", "digits", "distinct_words", "repeats", "symbol_words",
              "double_symbols", "line_words", "non_ascii"]

_SYMBOL = ((ALPHANUMERIC == 0) & (NOT_SPACE == 1)).astype(np.uint8)
_UPPER, _LETTER, _DIGIT = np.zeros((3, 256), np.uint8)
_UPPER[0x41:0x5B] = _LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _DIGIT[0x30:0x3A] = 1


def text_statistics(part: Slice) -> np.ndarray:
    """Text x statistic: shares of bytes or words, and lengths."""
    words = find_words(part)
    text, hashes, n = words.text_numbers(), words.hashes(), np.diff(words.of_text)

    def in_bytes(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[part.offsets[1:]] - total[part.offsets[:-1]]

    def in_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text, flags, len(part))

    symbol = _SYMBOL[part.data]
    symbols = np.concatenate([[0], np.cumsum(symbol, dtype=np.int64)])
    length = words.ends - words.starts
    own = symbols[words.ends] - symbols[words.starts]
    order = np.lexsort((hashes, text))
    same = np.zeros(len(text), bool)
    same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(text), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    size, count = np.maximum(1, in_bytes(NOT_SPACE[part.data])), np.maximum(1, n)
    return np.stack([
        np.log1p(n), in_words(length) / count, in_bytes(symbol) / size,
        in_bytes(_UPPER[part.data]) / np.maximum(1, in_bytes(_LETTER[part.data])), in_bytes(_DIGIT[part.data]) / size,
        1 - np.bincount(text[order], same, len(part)) / count * (n > 0), in_words(again) / count, in_words(own == length) / count,
        in_words(own >= 2) / count, np.log1p(n / (1 + in_bytes(part.data == 10))), in_bytes(part.data >= 0x80) / size], axis=1)


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, the columns ``keep`` and the statistics of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                values = text_statistics(part)
                yield pa.RecordBatch.from_arrays(
                    [batch[c].slice(part.first, len(part)) for c in ("doc_id", *keep)] + [pa.array(v) for v in values.T],
                    names=["doc_id", *keep, *STATISTICS])

    rows = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("long") for c in keep), "text")
    schema = ", ".join([f"{c} long" for c in ("doc_id", *keep)] + [f"{c} double" for c in STATISTICS])
    return rows.mapInArrow(run, schema)


Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above, cut) comparisons that must all hold


def grow_rules(x: np.ndarray, y: np.ndarray, seed: int = 0) -> list[Rule]:
    """Distinct paths of small trees, each grown on half of the rows and a part of the statistics."""
    r, rules = np.random.default_rng(seed), {}
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, CUTS + 2)[1:-1])) for c in x.T]

    def grow(rows: np.ndarray, path: Rule, columns: np.ndarray) -> None:
        if path:
            rules[path] = None
        if len(path) == DEPTH or len(rows) < 2 * LEAST_ROWS or y[rows].min() == y[rows].max():
            return
        best = (1e-9, None)
        for c in columns:
            at = np.searchsorted(cuts[c], x[rows, c], "left")  # how many cuts lie below the value
            n = np.bincount(at, minlength=len(cuts[c]) + 1)[::-1].cumsum()[::-1][1:]
            ones = np.bincount(at, y[rows], len(cuts[c]) + 1)[::-1].cumsum()[::-1][1:]
            n0, ones0 = len(rows) - n, y[rows].sum() - ones
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = ones**2 / n + ones0**2 / n0 - y[rows].sum() ** 2 / len(rows)
            gain[(n < LEAST_ROWS) | (n0 < LEAST_ROWS)] = 0
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (c, float(cuts[c][gain.argmax()])))
        if best[1]:
            c, cut = best[1]
            above = x[rows, c] > cut
            grow(rows[above], (*path, (int(c), True, cut)), columns)
            grow(rows[~above], (*path, (int(c), False, cut)), columns)

    for _ in range(TREES):
        columns = r.choice(x.shape[1], max(1, x.shape[1] // 2), replace=False)
        grow(r.choice(len(x), max(1, len(x) // 2), replace=False), (), columns)
    return list(rules)


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, c] > cut) == above for c, above, cut in rule])


@dataclass
class RuleEnsemble:
    bias: float
    rules: list[tuple[float, Rule]]

    def column(self) -> Column:
        """The score as an expression over the columns of statistics."""
        total = F.lit(self.bias)
        for weight, rule in self.rules:
            met = F.lit(True)
            for c, above, cut in rule:
                met &= F.col(STATISTICS[c]) > cut if above else F.col(STATISTICS[c]) <= cut
            total += F.when(met, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, share: float) -> RuleEnsemble:
    """Sparse logistic weights of the rules; ``share`` is that of label 1 among all labelled rows."""
    odds = lambda p: float(np.log(max(p, 1e-6) / max(1 - p, 1e-6)))
    if not len(y) or y.min() == y.max():
        return RuleEnsemble(odds(share), [])
    rules = grow_rules(x, y)
    met = np.stack([holds(r, x) for r in rules], axis=1).astype(np.float32)
    row = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean())).astype(np.float32)  # the sample is balanced
    centre = met.mean(axis=0)
    scale = np.maximum(met.std(axis=0), 0.05)
    z = (met - centre) / scale
    rate = 4 / (row.max() * np.linalg.norm(z, 2) ** 2 / len(y))
    w, bias, ahead, ahead_bias, t = np.zeros(z.shape[1], np.float32), odds(share), np.zeros(z.shape[1], np.float32), odds(share), 1.0
    for _ in range(STEPS):  # accelerated proximal gradient
        g = row * (1 / (1 + np.exp(-(z @ ahead + ahead_bias))) - y) / len(y)
        new = ahead - rate * (z.T @ g)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * PENALTY, 0)
        new_bias = ahead_bias - min(rate, 4.0) * g.sum()
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, ahead_bias = new + (before - 1) / t * (new - w), new_bias + (before - 1) / t * (new_bias - bias)
        w, bias = new, new_bias
    own = w / scale
    return RuleEnsemble(float(bias - own @ centre), [(float(a), r) for a, r in zip(own, rules) if abs(a) > 1e-4])


def fit_quality_rules(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learn from ``docs`` and the labels (doc_id, quality) of some of them."""
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    sample = about(known.where("label = 1"), SAMPLE_ROWS).union(about(known.where("label = 0"), SAMPLE_ROWS))
    rows = with_statistics(texts_of(docs, sample), "label").toPandas().sort_values("doc_id")
    return fit_rules(rows[STATISTICS].to_numpy(), rows["label"].to_numpy(), share)


def quality_scores(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Per document: doc_id, score and the statistics behind it."""
    return with_statistics(docs).select("doc_id", ensemble.column().alias("score"), *STATISTICS)
