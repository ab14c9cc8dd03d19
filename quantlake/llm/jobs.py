"""The operators applied to the tables of a data folder, each as ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.contamination import contamination
from quantlake.llm.exact_duplicates import exact_duplicates as find_exact_duplicates
from quantlake.llm.language import fit_language_model, label_languages
from quantlake.llm.main_text import extract_main_text
from quantlake.llm.packing import packed_sequences
from quantlake.llm.personal_data import personal_data as find_personal_data
from quantlake.llm.pseudo_likelihood import fit_window_model, pseudo_likelihoods, word_counts
from quantlake.llm.quality import fit_quality_rules, quality_scores
from quantlake.llm.ranked_search import ranked_search
from quantlake.llm.repeated_passages import remove_repeated_passages
from quantlake.llm.similar_documents import similar_documents
from quantlake.llm.storage import stored
from quantlake.llm.toxicity import fit_toxicity_model, toxicity_scores


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text but for white space."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how much of it repeats ten-word passages of the benchmark."""
    return contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from two thirds of the labelled ones."""
    docs, out = _table(spark, data_dir, "documents"), held_out(3, 1)
    return (label_languages(docs, fit_language_model(docs.where(~out)))
            .select("doc_id", out.alias("held_out"), "lang_pred", "score", "spans"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the vocabulary in TOKENIZER_DIR."""
    return packed_sequences(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the passages of 35 words or more that occur elsewhere too."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that share 80 % of their word 5-grams."""
    return similar_documents(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the documents."""
    docs, labels, out = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), held_out(4, 2)
    scores = toxicity_scores(docs, fit_toxicity_model(docs.where(~out), labels.where(~out)))
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labelled ones."""
    docs, labels, out = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), held_out(5, 0)
    scores = quality_scores(docs, fit_quality_rules(docs.where(~out), labels.where(~out)))
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document reads under a language model of the whole corpus."""
    docs = _table(spark, data_dir, "documents")
    return pseudo_likelihoods(docs, fit_window_model(docs, stored(word_counts(docs), "word-counts")))


def span_list(spans: str | F.Column) -> F.Column:
    """Spans as one text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",").alias("spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the personal data in it: counts and digest of the plain rules' spans, and all spans."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.plain AND s.kind = '{kind}')) AS long) AS n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    plain = F.filter("spans", lambda s: s.plain)
    return found.select("doc_id", *counts, F.sha2(span_list(plain), 256).alias("base_sha256"), span_list("spans"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
