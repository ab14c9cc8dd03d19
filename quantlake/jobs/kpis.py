"""KPI jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.jobs._common import stored_tables, table
from quantlake.plans import kpis, upkeep
from quantlake.plans.daily_update import append_kpis
from quantlake.plans.maintenance import now_utc
from quantlake.sources.stored_tables import FIRST_LOAD


def classify_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector and region of every stored metric row (Unknown / Global when unclassified)."""
    return kpis.classify_companies(table(spark, data_dir, "stock_metrics"),
                                   table(spark, data_dir, "sector_map"))


def kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI rows appended for metric keys that had none (insert only)."""
    tables = stored_tables(spark, data_dir, "financial_kpis")
    rows = append_kpis(tables, table(spark, data_dir, "stock_metrics"), table(spark, data_dir, "sector_map"), FIRST_LOAD + 1, now_utc())
    return rows.drop("id", "updated_at")


def financial_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-date KPI dashboard with signals, volatility, sector rank and percentile."""
    return kpis.financial_dashboard(table(spark, data_dir, "financial_kpis"),
                                    table(spark, data_dir, "stock_prices"))


def sector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company count, mean revenue, margin and risk, and margin dispersion per sector and date."""
    return kpis.sector_comparison(table(spark, data_dir, "financial_kpis"))


def approx_sector_symbol_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct companies per sector and date from mergeable sketches."""
    return kpis.approx_sector_symbol_count(table(spark, data_dir, "financial_kpis"))


def fundamental_kpis(spark: SparkSession, data_dir: str, lag_days: int = 60) -> DataFrame:
    """KPI revenue and margin filled from the income statement in force on each date."""
    return kpis.fundamental_kpis(table(spark, data_dir, "financial_kpis"),
                                 table(spark, data_dir, "statement_lines"), lag_days)


def enrich_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, sector and country of every price-table symbol from its newest profile."""
    return kpis.enrich_metadata(table(spark, data_dir, "stock_prices"),
                                table(spark, data_dir, "company_profiles"))


def refresh_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far metrics and KPIs lag behind the raw prices of each symbol."""
    return upkeep.refresh_backlog(*(table(spark, data_dir, name) for name in ("stock_prices", "stock_metrics", "financial_kpis")))


def revise_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored KPI table after corrected metrics and classifications were applied to it."""
    return upkeep.revise_kpis(stored_tables(spark, data_dir, "financial_kpis"), table(spark, data_dir, "stock_metrics"),
                              table(spark, data_dir, "sector_map"))
