"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, n: int) -> DataFrame:
    """All rows, or about ``n`` of them chosen by a hash of doc_id if there are more."""
    share = min(1.0, n / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def texts_of(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``sample`` with the text of each document; it has a few thousand rows, so it goes to every task."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
