"""Runnable jobs.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one Parquet dataset per table, named after the table) and
returns the result DataFrame lazily; jobs that change tables write them under
the session's shared folder and return what they wrote, read back.
"""
