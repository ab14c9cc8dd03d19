"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept, and is written as a table before the
next begins.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.contamination import contamination
from quantlake.llm.exact_duplicates import exact_duplicates
from quantlake.llm.language import UNKNOWN, fit_language_model, label_languages
from quantlake.llm.packing import packed_sequences
from quantlake.llm.similar_documents import similar_documents
from quantlake.llm.storage import stored, without


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language; where none is labelled, those without a letter."""
    model = fit_language_model(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labels = label_languages(docs, model)
    return without(docs, labels.where(F.col("lang_pred") == UNKNOWN))


def first_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of all with the same text."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def first_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without(docs, similar_documents(docs).where("component_id != doc_id"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without(docs, contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("contaminated"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packed_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_language),
    ("exact duplicates", first_of_equal_texts),
    ("near duplicates", first_of_similar_texts),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
