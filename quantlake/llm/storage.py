"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quantlake.operators.joins import small_side
from quantlake.session import new_run_dir

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and return the table read back.

    Later steps then start from files that outlive any executor instead of repeating the
    work before them.  The shuffle files of that work are released at once, as nothing reads
    them again.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    before = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``dropped``; rows without a doc_id stay.

    The ids go to every task while their table is small, which spares a shuffle of all texts.
    """
    gone = stored(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(small_side(gone), "doc_id", "left_anti").select(docs.columns)
