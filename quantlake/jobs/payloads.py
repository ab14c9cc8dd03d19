"""Daily-series payload jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.jobs._common import stored, table
from quantlake.sources import payloads


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "daily_payloads")


def payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status (ok or rejection reason) of every landed daily-series payload."""
    return payloads.payload_triage(_payloads(spark, data_dir))


def ingest_daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily bars of the usable payloads; they and the rejects are stored."""
    landed = _payloads(spark, data_dir)
    stored(payloads.payload_rejects(landed), "payload_rejects")
    return stored(payloads.ingest_daily_payloads(landed), "daily_bars")


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload bars scaled to the adjusted-close basis."""
    return payloads.adjust_prices(payloads.ingest_daily_payloads(_payloads(spark, data_dir)))


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend and split events carried by the payloads, with fetch counts."""
    return payloads.corporate_actions(payloads.ingest_daily_payloads(_payloads(spark, data_dir)))


def missing_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested symbols that never received a usable, non-empty series."""
    return payloads.missing_extracts(_payloads(spark, data_dir))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined payloads with the reason each was refused."""
    return payloads.payload_rejects(_payloads(spark, data_dir))
