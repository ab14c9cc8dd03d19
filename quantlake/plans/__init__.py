"""Analytic and maintenance plans: pure DataFrame -> DataFrame functions."""
