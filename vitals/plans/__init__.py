"""Composed jobs: daily builds, the weekly report, ingest runs and backfills.

Each job takes ``(spark, folder)`` where ``folder`` holds the landed tables,
and returns a DataFrame; jobs with side effects also write their outputs.
"""
