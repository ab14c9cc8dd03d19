"""Reusable DataFrame operators built from Spark's own window, join and aggregate operators."""
