"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.storage import stored


def _to_least(links: DataFrame) -> DataFrame:
    """(a, b) with b the least of a's partners and a itself, beside each partner as ``other``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.withColumnRenamed("b", "other").join(least, "a").withColumn("least", F.least("a", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every partner that is larger than a node to the least one around that node."""
    both = links.select("a", "b").union(links.select("b", "a"))
    return _to_least(both).where("other > a").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and every partner smaller than it to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    near = _to_least(down)
    return (near.select(F.col("other").alias("a"), F.col("least").alias("b"))
            .union(near.select("a", F.col("least").alias("b"))).where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``a`` and the least node ``b`` of its component, for all nodes but those least ones.

    ``links`` has columns a and b of one type.  Large and small stars alternate until each
    component is one star; the number of steps grows with the logarithm of its size.
    """
    seen = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
