"""View registration and parameterised SQL jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quantlake.jobs._common import table
from quantlake.plans import views


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the five analytic views and reports their row counts."""
    views.register_views(spark, table(spark, data_dir, "stock_prices"),
                         table(spark, data_dir, "financial_kpis"))
    return views.view_row_counts(spark)


def parameterized_query(spark: SparkSession, data_dir: str, start=dt.date(2024, 1, 1)) -> DataFrame:
    """A parameterised activity lookup over the stored tables (bound start date)."""
    views.register_tables({name: table(spark, data_dir, name)
                           for name in ("stock_prices", "stock_metrics", "financial_kpis")})
    return views.run_query(spark, views.SYMBOL_ACTIVITY_SQL, {"start": start})
