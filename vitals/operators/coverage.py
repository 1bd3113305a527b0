"""Time that complete fetches cover, and backfill windows for what they leave open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def gaps(windows: DataFrame) -> DataFrame:
    """Per subject, the longest stretches between its first and last window that no complete one covers.

    ``windows`` has subject_id, window_start, window_end and complete.  Windows
    that start together are reduced to the longest first; the running maximum
    of ends then tells where the next start leaves time open.  An empty
    complete window at the very end closes each subject's time.
    """
    spans = windows.groupBy("subject_id", "window_start").agg(F.max("window_end").alias("last"), F.max(F.when(F.col("complete"), F.col("window_end"))).alias("window_end"))
    bounds = spans.groupBy("subject_id").agg(F.min("window_start").alias("first"), F.max("last").alias("last"))
    covered = spans.filter("window_end IS NOT NULL").select("subject_id", "window_start", "window_end")
    covered = covered.union(bounds.select("subject_id", "last", "last")).join(bounds.select("subject_id", "first"), "subject_id")
    earlier = Window.partitionBy("subject_id").orderBy("window_start", "window_end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("window_end").over(earlier), "first")
    return covered.withColumn("gap_start", reached).filter(F.col("gap_start") < F.col("window_start")).select("subject_id", "gap_start", F.col("window_start").alias("gap_end"))


def repair_windows(open_time: DataFrame, chunk_hours: float = 24) -> DataFrame:
    """Gaps split into windows of ``chunk_hours`` from their start, the last one clipped."""
    chunk = int(chunk_hours * HOUR_US)
    start, end = F.unix_micros("gap_start"), F.unix_micros("gap_end")
    at = open_time.withColumn("at", F.explode(F.sequence(start, end - 1, F.lit(chunk))))
    return at.select("subject_id", "gap_start", "gap_end", F.timestamp_micros("at").alias("window_start"), F.least(F.timestamp_micros(F.col("at") + chunk), "gap_end").alias("window_end"))
