"""Incremental ingestion with Structured Streaming.

Landed files are picked up by a file stream with a checkpoint; each
micro-batch runs the same batch plans through ``foreachBatch`` and writes its
output idempotently (a replayed batch rewrites the same folders), so a
restarted stream neither loses nor repeats rows.
"""
