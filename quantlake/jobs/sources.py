"""Jobs over landed company profiles and financial statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.jobs._common import stored, table
from quantlake.sources import profiles, statements


def parse_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted company snapshots as text attribute maps; they and the rejects are stored."""
    snapshots = table(spark, data_dir, "company_profiles")
    stored(profiles.rejected_profiles(snapshots), "profile_rejects")
    return stored(profiles.parse_company_profiles(snapshots), "profiles")


def profile_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company snapshots refused by the parser, with the reason."""
    return profiles.rejected_profiles(table(spark, data_dir, "company_profiles"))


def normalize_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest value of each statement line item and period, stored."""
    return stored(statements.normalize_statements(table(spark, data_dir, "statement_lines")), "statements")


def statement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements with one column per period end."""
    return statements.statement_matrix(table(spark, data_dir, "statement_lines"))
