"""Scans and sinks: stored tables, landed payloads, snapshots and statements."""
