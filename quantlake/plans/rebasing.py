"""One price history per company from sources that quote on different bases.

Feeds adjust prices for splits and dividends differently.  Where two of them have the same day, the
ratio of their closes shows how far apart their bases are at that time.  Bars that only a lesser source
has are brought to the basis of the company's best source by the median of the ratios around them, so
neither a stray quote nor a change of source looks like a price move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators.rolling import running
from quantlake.plans.quality import INTEGRATE_SOURCES_SQL, PRICE_COLUMNS, SOURCE_PRIORITY

#: Common days around a bar that say how far apart two sources are.
OVERLAPS = 9


def _median_near(overlaps: F.Column, date: F.Column) -> F.Column:
    """Median ratio of the ``OVERLAPS`` common days nearest to ``date``, the earlier ones on ties."""
    near = F.slice(F.array_sort(F.transform(overlaps, lambda o: F.struct(
        F.abs(F.date_diff(o["date"], date)).alias("days"), o["date"].alias("date"), o["ratio"].alias("ratio")))), 1, OVERLAPS)
    ratios = F.array_sort(F.transform(near, lambda o: o["ratio"]))
    n = F.size(ratios)
    low, high = (F.element_at(ratios, F.greatest(i, F.lit(1)).cast("int")) for i in (F.floor((n + 1) / 2), F.floor(n / 2) + 1))
    return F.when(n > 0, (low + high) / 2)


def rebased_history(prices: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """One bar per exact (symbol, date), from its best source, on the basis of the symbol's best source.

    Sources outside ``priority`` count as one.  ``factor`` is what the stored prices were multiplied by:
    1 on the best source's own bars and where a source has no day in common with it.
    """
    ranks = range(len(priority) + 1)
    place = F.array_position(F.array(*map(F.lit, priority)), F.col("source"))
    ranked = prices.withColumn("_rank", F.when(place > 0, place - 1).otherwise(F.lit(len(priority))).cast("int"))
    days = ranked.groupBy("symbol", "date").agg(
        F.min_by(F.struct("_rank", "source", *PRICE_COLUMNS, "volume"), F.struct("_rank", "id")).alias("bar"),
        F.array(*[F.min_by(F.when(F.col("_rank") == r, F.col("close")), F.when(F.col("_rank") == r, F.col("id")))
                  for r in ranks]).alias("closes"))
    days = days.withColumn("best", F.min("bar._rank").over(Window.partitionBy("symbol")))

    # A day is in common with a source, or it has a bar from that source to rebase, or neither; never both.
    best, own = (F.get("closes", F.col(c)) for c in ("best", "rank"))
    pairs = days.select("*", F.explode(F.array(*map(F.lit, ranks))).alias("rank"))
    pairs = pairs.withColumns({
        "ratio": F.when((F.col("rank") > F.col("best")) & (best > 0) & (own > 0), best.cast("double") / own.cast("double")),
        "mine": F.col("bar._rank") == F.col("rank")}).where("ratio IS NOT NULL OR mine")
    by_date = Window.partitionBy("symbol", "rank").orderBy("date")
    common = pairs.where("ratio IS NOT NULL").select("symbol", "rank", "date", F.collect_list(F.struct("date", "ratio")).over(
        by_date.rowsBetween(1 - OVERLAPS, OVERLAPS)).alias("near"))
    bars = pairs.where("mine").select("symbol", "rank", "date", "best", "bar")
    around = F.coalesce(F.last("near", ignorenulls=True).over(running(by_date)),
                        F.min_by("near", F.when(F.col("near").isNotNull(), F.col("date"))).over(Window.partitionBy("symbol", "rank")))
    factor = F.when(F.col("rank") == F.col("best"), F.lit(1.0)).otherwise(F.coalesce(_median_near(F.col("around"), F.col("date")), F.lit(1.0)))
    return (bars.unionByName(common, allowMissingColumns=True).withColumn("around", around).where("bar IS NOT NULL")
            .withColumn("factor", factor).select(
                "symbol", "date", "bar.source", *[(F.col(f"bar.{c}").cast("double") * F.col("factor")).alias(c) for c in PRICE_COLUMNS],
                "bar.volume", "factor"))


# Reference SQL (DuckDB dialect, tables as views).
REBASED_HISTORY_SQL = f"""
WITH r AS (
  SELECT symbol, date, close, id, CASE source WHEN 'primary_feed' THEN 1 WHEN 'secondary_feed' THEN 2 ELSE 3 END AS k
  FROM stock_prices),
c AS (SELECT symbol, date, k, arg_min(struct_pack(v := close), id).v AS close FROM r GROUP BY ALL),
best AS (SELECT symbol, min(k) AS k FROM r GROUP BY symbol),
o AS (
  SELECT s.symbol, s.k, s.date, b.close::DOUBLE / s.close::DOUBLE AS ratio
  FROM best JOIN c b ON b.symbol = best.symbol AND b.k = best.k
  JOIN c s ON s.symbol = b.symbol AND s.date = b.date AND s.k > b.k WHERE b.close > 0 AND s.close > 0),
i AS (
  SELECT i.*, CASE source WHEN 'primary_feed' THEN 1 WHEN 'secondary_feed' THEN 2 ELSE 3 END AS k
  FROM ({INTEGRATE_SOURCES_SQL}) i),
n AS (
  SELECT i.symbol, i.date, o.ratio FROM i JOIN o ON o.symbol = i.symbol AND o.k = i.k
  QUALIFY row_number() OVER (PARTITION BY i.symbol, i.date ORDER BY abs(o.date - i.date), o.date) <= 9),
f AS (SELECT symbol, date, median(ratio) AS factor FROM n GROUP BY ALL)
SELECT i.symbol, i.date, source, open::DOUBLE * x AS open, high::DOUBLE * x AS high, low::DOUBLE * x AS low,
  close::DOUBLE * x AS close, volume, x AS factor
FROM (SELECT i.*, coalesce(f.factor, 1.0) AS x FROM i LEFT JOIN f ON f.symbol = i.symbol AND f.date = i.date) i
"""
