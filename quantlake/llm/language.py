"""Language spans of mixed-language text by Viterbi decoding over per-word scores.

A model holds, for each language, log-probabilities of letter trigrams and the scripts that its
words were written in.  The script of a word narrows the languages that may claim it; the sum of
its trigrams' log-probabilities scores those that remain.  A Viterbi pass over the words of a
text, in which a change of language costs a fixed penalty, labels spans.  The language with the
most letters in its spans is the text's prediction, and its share of the letters the score.

A text that is null or has no letter is ``und`` with score 0.  One whose scripts no language was
learned in gets the commonest language of the training rows with score 0.  Without labelled rows
every text is ``und``.  Rows that repeat give repeated results; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.words import LOWER, Slice, Words, find_words, slices

UNKNOWN = "und"
#: Labelled rows that the model is fitted on, at most about so many for each language.
SAMPLE_ROWS = 2_000
SWITCH_PENALTY = 12.0
#: Text that one Viterbi pass takes at once, less where there are more languages; its steps are as many as the longest text has words.
BATCH_BYTES, BATCH_LANGUAGES = 4 << 20, 16

TRIGRAMS = 1 << 16
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

# First code points of script ranges and the script from there on; 0 is Latin, as for ASCII words.
SCRIPTS = {0x80: 0, 0x370: 1, 0x400: 2, 0x530: 3, 0x590: 4, 0x600: 5, 0x700: 14, 0x900: 6, 0x980: 14, 0xE00: 7,
           0xE80: 14, 0x10A0: 8, 0x1100: 9, 0x1200: 14, 0x1E00: 0, 0x1F00: 1, 0x2000: 15, 0x3040: 10, 0x3100: 14,
           0x3400: 11, 0xA000: 14, 0xAC00: 9, 0xD7B0: 14, 0xF900: 11, 0xFB00: 14, 0xFE00: 15}
OTHER, SYMBOLS = 14, 15
_SCRIPT_STARTS, _SCRIPT_OF = np.array(list(SCRIPTS)), np.array(list(SCRIPTS.values()))


def trigram_codes(data: np.ndarray) -> np.ndarray:
    """For each byte a code of it and its neighbours; bytes that are no letters count alike."""
    x = np.where(LETTERS[data] == 1, LOWER[data], 0x20).astype(np.uint32)
    x = np.concatenate([[np.uint32(0x20)], x, [np.uint32(0x20)]])
    return ((x[:-2] * 0x9E3779B1 + x[1:-1] * 0x85EBCA6B + x[2:] * 0xC2B2AE35).astype(np.uint32) >> 16).astype(np.int64)


def word_scripts(words: Words) -> np.ndarray:
    """The script of each word's first character beyond ASCII that belongs to one; Latin without any."""
    out = np.zeros(len(words.starts), np.int64)
    lead = np.flatnonzero(words.data >= 0xC2)
    if not len(lead):
        return out
    x = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.int64)
    a, b, c, d = (x[lead + i] for i in range(4))
    point = np.where(a < 0xE0, (a & 31) << 6 | b & 63, np.where(
        a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63, (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63))
    script = _SCRIPT_OF[np.searchsorted(_SCRIPT_STARTS, point, "right") - 1]
    lead, script = lead[script != SYMBOLS], script[script != SYMBOLS]
    word = np.searchsorted(words.starts, lead, "right") - 1
    out[word[::-1]] = script[::-1]
    return out


@dataclass
class LanguageModel:
    names: list[str]
    scores: np.ndarray  # trigram code x language: log-probability less the mean over languages
    scripts: np.ndarray  # script x language: whether the language uses it
    common: int

    def word_scores(self, part: Slice, words: Words) -> np.ndarray:
        """Word x language; languages that a word's script rules out score as low as a very unlikely word."""
        codes = trigram_codes(part.data)
        out = np.empty((len(words.starts), len(self.names)), np.float32)
        for k in range(len(self.names)):
            total = np.concatenate([[0.0], np.cumsum(self.scores[codes, k], dtype=np.float64)])
            out[:, k] = total[words.ends] - total[words.starts]
        allowed = self.scripts[word_scripts(words)]
        return np.where(allowed, out, np.where(allowed.any(axis=1), -50.0, 0.0)[:, None]).astype(np.float32)


def viterbi(scores: np.ndarray, of_text: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, many texts at a time: step t takes word t of all that have one."""
    n = np.diff(of_text)
    order = np.argsort(-n, kind="stable")
    first, n = of_text[:-1][order], n[order]
    longest = int(n[0]) if len(n) else 0
    live = np.searchsorted(-n, -np.arange(longest), "left")  # texts with more than t words
    languages = np.arange(scores.shape[1], dtype=np.int16)
    came = np.empty(scores.shape, np.int16)
    best = np.zeros((len(n), scores.shape[1]), np.float32)
    for t in range(longest):
        v, at = best[:live[t]], first[:live[t]] + t
        top = v.argmax(axis=1)
        switched = np.take_along_axis(v, top[:, None], 1) - np.float32(penalty)
        change = switched > v
        came[at] = np.where(change, top[:, None], languages)
        np.maximum(v, switched, out=v)
        v += scores[at]
    state = best.argmax(axis=1)
    out = np.empty(len(scores), np.int16)
    for t in range(longest - 1, -1, -1):
        at = first[:live[t]] + t
        out[at] = state[:live[t]]
        state[:live[t]] = came[at, state[:live[t]]]
    return out


def _labelled(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """A sample of the labelled rows with about as many for each language, and all languages, the commonest first."""
    rows = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), "text", "doc_id")
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    shares = [(r.lang, min(1.0, SAMPLE_ROWS / r["count"])) for r in counts]
    shares = F.broadcast(docs.sparkSession.createDataFrame(shares, "lang string, share double"))  # a row for each language
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    return rows.join(shares, "lang").where(drawn), [r.lang for r in counts]


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the columns text and lang of ``docs``."""
    sample, names = _labelled(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, scripts = {}, {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for part in slices(batch["text"]):
                words = find_words(part, LETTERS)
                codes, used = trigram_codes(part.data), word_scripts(words)
                inside = LETTERS[part.data] == 1
                for i in range(len(part)):
                    lang, a, b = langs[part.first + i], part.offsets[i], part.offsets[i + 1]
                    grams[lang] = grams.get(lang, 0) + np.bincount(codes[a:b][inside[a:b]], minlength=TRIGRAMS)
                    scripts[lang] = scripts.get(lang, 0) + np.bincount(used[words.of_text[i]:words.of_text[i + 1]], minlength=16)
        for lang, n in grams.items():
            yield pa.RecordBatch.from_pylist([{"lang": lang, "grams": n.astype(np.int64).tobytes(),
                                               "scripts": scripts[lang].astype(np.int64).tobytes()}])

    grams, scripts = np.zeros((TRIGRAMS, len(names))), np.zeros((16, len(names)))
    # The sample is bounded; all rows of a language meet in one task, which sends one row back.
    for r in sample.select("lang", "text").repartition("lang").mapInArrow(count, "lang string, grams binary, scripts binary").collect():
        grams[:, names.index(r.lang)] += np.frombuffer(r.grams, np.int64)
        scripts[:, names.index(r.lang)] += np.frombuffer(r.scripts, np.int64)
    logs = np.log((grams + 0.5) / (grams + 0.5).sum(axis=0)) if names else grams
    used = scripts > 0.02 * scripts.sum(axis=0)  # a few foreign words don't make a script a language's own
    return LanguageModel(names, (logs - logs.mean(axis=1, keepdims=True) if names else logs).astype(np.float32), used, 0)


_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<lang:string, first_word:long, n_words:long>>"


def _label(model: LanguageModel, texts: pa.Array) -> tuple[list, list, pa.Array]:
    """Prediction, score and spans of each text."""
    parts, of_text, sizes = [], [np.zeros(1, np.int64)], []
    for part in slices(texts):
        words = find_words(part, LETTERS)
        parts.append(model.word_scores(part, words))
        of_text.append(words.of_text[1:] + of_text[-1][-1])
        sizes.append(words.ends - words.starts)
    of_text, sizes = np.concatenate(of_text), np.concatenate(sizes or [np.zeros(0, np.int64)])
    scores = np.concatenate(parts) if parts else np.zeros((0, len(model.names)), np.float32)
    best = viterbi(scores, of_text)
    text = np.repeat(np.arange(len(texts)), np.diff(of_text))
    known = scores.any(axis=1)
    votes = np.bincount(text * len(model.names) + best, sizes * known, len(texts) * len(model.names)).reshape(len(texts), -1)
    top, total = votes.argmax(axis=1), np.bincount(text, sizes, len(texts))
    lang, score = [], []
    for i, k in enumerate(top):
        letters = total[i] > 0 and any(map(str.isalpha, texts[i].as_py()))
        lang.append(UNKNOWN if not letters else model.names[k if votes[i, k] else model.common])
        score.append(float(votes[i, k] / total[i]) if letters else 0.0)
    starts = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (text[1:] != text[:-1])])) if len(best) else np.zeros(0, np.int64)
    spans = pa.StructArray.from_arrays(
        [pa.array(np.array(model.names, object)[best[starts]], pa.string()), pa.array(starts - of_text[text[starts]]),
         pa.array(np.diff(np.append(starts, len(best))))], names=["lang", "first_word", "n_words"])
    return lang, score, pa.ListArray.from_arrays(np.searchsorted(text[starts], np.arange(len(texts) + 1)).astype(np.int32), spans)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred, score and spans (language, first word and number of words)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    size = BATCH_BYTES * BATCH_LANGUAGES // max(BATCH_LANGUAGES, len(model.names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch["text"], size):
                texts = batch["text"].slice(part.first, len(part)).fill_null("")
                if model.names:
                    lang, score, spans = _label(model, texts)
                else:
                    lang, score, spans = [UNKNOWN] * len(part), [0.0] * len(part), pa.array([[]] * len(part), _SPANS)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(part.first, len(part)), pa.array(lang, pa.string()),
                                                  pa.array(score, pa.float64()), spans.cast(_SPANS)],
                                                 names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SCHEMA)
