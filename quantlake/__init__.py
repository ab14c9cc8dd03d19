"""quantlake: market-data analytics on Apache Spark.

Daily and intraday price histories, company profiles and financial statements
are turned into raw, processed and analytics tables; indicators, signals,
KPIs, dashboards and reports are computed from them; and maintenance jobs keep
the tables deduplicated, compact and within retention.  Every job is a
DataFrame function, so Catalyst plans it and the cluster runs it.

Layout:
    functions/  column expressions (labels, dates, numbers, quality rules)
    operators/  reusable DataFrame operators (dedup, rolling windows, OHLC
                resampling, as-of join, ranking)
    sources/    scans and sinks (tables, payloads, snapshots, profiles,
                statements, CSV landing)
    plans/      the analytic and maintenance plans, one function per result
    streaming/  incremental ingestion with Structured Streaming
    jobs/       runnable jobs: (spark, data_dir) -> DataFrame
"""

__version__ = "0.1.0"
