"""Composite jobs: ingests, merges, and every named job as a function of (spark, folder)."""
