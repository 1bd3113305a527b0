"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.session import scratch_path


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read again.

    A checkpoint would hand on what the optimizer has inferred about its
    columns, which doubles with every round of joins until planning stalls.
    """
    path = scratch_path(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Each round merges every node into the first of its neighbours and itself,
    by id in one round, which collapses stars, and by a fresh random order in
    the next, which shortens chains; the links that remain lie between merged
    nodes.  The number of rounds grows with the logarithm of the nodes.
    """
    links = links.filter("a <> b").select("a", "b")
    links = _stored(links.union(links.select("b", "a")).distinct())
    labels = _stored(links.select(F.col("a").alias("node"), F.col("a").alias("at")).distinct())
    turn = 0
    while not links.isEmpty():
        order = lambda c, turn=turn: F.struct((F.xxhash64(c, F.lit(turn)) if turn % 2 else F.col(c)).alias("rank"), F.col(c).alias("id"))
        merged = _stored(links.groupBy("a").agg(F.min(order("b")).alias("first")).select("a", F.least("first", order("a"))["id"].alias("into")))
        from_a, from_b = merged.withColumnRenamed("into", "to_a"), merged.withColumnsRenamed({"a": "b", "into": "to_b"})
        links = _stored(links.join(from_a, "a").join(from_b, "b").filter("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
        labels = _stored(labels.join(merged, labels["at"] == merged["a"], "left").select("node", F.coalesce("into", "at").alias("at")))
        turn += 1
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
