"""How people compare: exact percentiles of large groups without gathering any of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARES = {"p10": 0.1, "median": 0.5, "p90": 0.9}


def ranked(values: DataFrame, group: list[str], tie: str) -> DataFrame:
    """``values`` with ``rank`` from 0 by value within each group, and the group's size ``n``.

    Rows are sorted by range over the cluster.  A row's rank is its place in its
    own part plus the group's rows in earlier parts, so a group may span many parts.
    """
    parts = values.repartitionByRange(*group, "value", tie).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy(*group, "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*group, "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy(*group)).alias("n"))
    place = F.row_number().over(Window.partitionBy(*group, "part").orderBy("value", tie)) - 1
    return parts.withColumn("place", place).join(sizes, [*group, "part"]).withColumn("rank", F.col("before") + F.col("place")).drop("part", "place", "before")


def _share_of(share: float, value: Column, rank: Column, n: Column) -> Column:
    """A value's part in the interpolated percentile: the closer its rank, the more; none from one rank on."""
    return F.sum(value * F.greatest(1 - F.abs(rank - share * (n - 1)), F.lit(0.0)))


def spread(values: DataFrame, group: list[str], tie: str) -> DataFrame:
    """Per group: subjects, mean, and the percentiles of ``SHARES``, interpolated between neighbours."""
    rows = ranked(values, group, tie)
    shares = [_share_of(share, F.col("value"), F.col("rank"), F.col("n")).alias(name) for name, share in SHARES.items()]
    return rows.groupBy(*group).agg(F.count("*").alias("subjects"), F.avg("value").alias("mean"), *shares)


def cohort_weekly(report: DataFrame) -> DataFrame:
    """For every week and metric of the weekly report, how many subjects have a value and how the values are spread."""
    metrics = [c for c in report.columns if c not in ("subject_id", "week", "week_start", "week_end")]
    long = report.select("subject_id", "week", *[F.col(c).cast("double") for c in metrics]).unpivot(["subject_id", "week"], metrics, "metric", "value").checkpoint()
    found = spread(long.filter("value IS NOT NULL"), ["week", "metric"], "subject_id")
    return long.select("week", "metric").distinct().join(found, ["week", "metric"], "left").fillna(0, ["subjects"])
