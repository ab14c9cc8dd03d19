"""The three table layers as catalog databases and Parquet tables.

``raw`` holds landed prices, ``processed`` the derived metrics and
``analytics`` the KPIs.  Creating them is idempotent: existing databases and
tables are left as they are.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quantlake import schemas

# Layer databases and the table each one holds.
LAYERS = {
    "raw": ("stock_prices", schemas.STOCK_PRICES),
    "processed": ("stock_metrics", schemas.STOCK_METRICS),
    "analytics": ("financial_kpis", schemas.FINANCIAL_KPIS),
}


def create_layers(spark: SparkSession, root: str) -> list[str]:
    """Create the layer databases and their tables under ``root`` if absent."""
    created = []
    for db, (table, ddl) in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root.rstrip('/')}/{db}.db'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{table} ({ddl}) USING parquet "
                  f"LOCATION '{root.rstrip('/')}/{db}.db/{table}'")
        created.append(f"{db}.{table}")
    return created
