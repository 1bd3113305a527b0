"""Near-duplicate embeddings by a pivot-permutation index.

Reference points that lie apart, the pivots, are chosen from a bounded sample.
A vector is described by its nearest pivots; near vectors see the same ones.
Every pivot keeps an inverted list of the vectors that it is near to, and two
vectors are candidates if they have ``SHARED`` of their ``NEAREST`` pivots in
common.  Such a pair has a common pivot among the first
``NEAREST - SHARED + 1`` of either, so each vector stands in that many lists
only, and the first common pivot decides in which list the pair is compared.
Candidates are then verified by their cosine.

Vectors are compared within their label.  Equal vectors count as one with a
number of copies.  Lists are cut into blocks, and a task compares two blocks at
most; it hands on how many links each vector has and which vectors hang
together, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.llm.components import components
from vitals.llm.labelled import share_of
from vitals.llm.tables import text_table

#: Cosine of a link.
SIMILAR = 0.93
#: Pivots that describe a vector, and how many of them candidates share.
NEAREST, SHARED = 12, 5
#: Pivots grow with the square root of the number of vectors between these bounds; the sample holds four for each.
FEWEST_PIVOTS, MOST_PIVOTS = 128, 4096
#: Pivots are no more alike than this.
APART = 0.6
#: Vectors of an inverted list that are compared at once.
BLOCK = 2048


def usable(vector: str, label: str) -> Column:
    """Whether a vector can be compared: it has a label, a direction and finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return F.coalesce(F.col(label).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of length one in double precision, cut or filled up with zeros to ``size`` numbers."""
    out = np.zeros((len(vectors), size))
    counts = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows, at = np.repeat(np.arange(len(vectors)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out[rows[at < size], at[at < size]] = values[at < size]
    out /= np.maximum(np.abs(out).max(1, keepdims=True), np.finfo(float).tiny)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), np.finfo(float).tiny)


def choose_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` vectors of the sample that lie apart; those come first that are seldom a nearest one."""
    chosen: list[np.ndarray] = []
    for vector in sample:
        if len(chosen) == most:
            break
        if not chosen or (np.array(chosen) @ vector).max() < APART:
            chosen.append(vector)
    pivots = np.array(chosen).reshape(-1, sample.shape[1])
    uses = np.bincount(nearest_pivots(sample, pivots).ravel(), minlength=len(pivots))
    return pivots[np.argsort(uses, kind="stable")]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of each vector's nearest pivots in ascending order."""
    size = min(NEAREST, len(pivots))
    if size == len(pivots):
        return np.tile(np.arange(size), (len(vectors), 1))
    return np.sort(np.argpartition(-(vectors @ pivots.T), size, axis=1)[:, :size], axis=1)


def fit_pivots(vectors: DataFrame, total: int) -> np.ndarray:
    """Pivots from a bounded sample of distinct ``vector`` values, chosen and ordered by a hash, so that every run finds the same."""
    most = min(MOST_PIVOTS, max(FEWEST_PIVOTS, int(math.sqrt(total))))
    sample = vectors.filter(share_of("vector", 4 * most, total)).select("vector", F.xxhash64("vector", F.lit(1)).alias("rank"))
    sample = sample.toArrow().sort_by("rank")["vector"].combine_chunks()
    size = max(sample.value_lengths().to_pylist(), default=1)
    return choose_pivots(directions(sample, size), most)


def _common(one: np.ndarray, other: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """How many of ``pivots`` each pair of rows has in common."""
    held = [np.zeros((len(rows), len(pivots) + 1), np.float32) for rows in (one, other)]
    for out, rows in zip(held, (one, other)):
        at = np.searchsorted(pivots, rows)
        at[pivots[np.minimum(at, len(pivots) - 1)] != rows] = len(pivots)
        np.put_along_axis(out, at, 1, 1)
    return held[0][:, :-1] @ held[1][:, :-1].T


def linked(vectors: np.ndarray, nearest: np.ndarray, pivot: int) -> np.ndarray:
    """Matrix of the pairs that are similar, share enough pivots and have ``pivot`` as the first one shared."""
    least = min(SHARED, nearest.shape[1])
    pivots = np.unique(nearest)
    near = vectors @ vectors.T >= SIMILAR
    near &= _common(nearest, nearest, pivots) >= least
    earlier = pivots[pivots < pivot]
    if len(earlier):
        near &= _common(nearest, nearest, earlier) == 0
    np.fill_diagonal(near, False)
    return near


def first_reached(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that links reach."""
    one, other = np.nonzero(near)
    first = np.arange(len(near))
    if len(one):
        starts = np.flatnonzero(np.append(True, one[1:] != one[:-1]))
        while True:
            least = first.copy()
            least[one[starts]] = np.minimum(least[one[starts]], np.minimum.reduceat(first[other], starts))
            least = least[least]
            if (least == first).all():
                break
            first = least
    return first


def near_classes(classes: DataFrame) -> DataFrame:
    """Links among distinct vectors: node, links (copies of others it is linked to) and an other node that links reach.

    ``classes`` holds node, label, vector and copies.  A node has a row for each block comparison in which it has a link.
    """
    pivots = classes.sparkSession.sparkContext.broadcast(fit_pivots(classes, classes.count()))

    def described(batches):
        for batch in batches:
            near = nearest_pivots(directions(batch.column("vector"), pivots.value.shape[1]), pivots.value).astype(np.int32)
            yield batch.append_column("nearest", pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1], near.ravel()))

    def compared(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        vectors = block["vector"].combine_chunks()
        near = linked(
            directions(vectors, max(vectors.value_lengths().to_pylist())),
            block["nearest"].combine_chunks().flatten().to_numpy().reshape(len(block), -1),
            block["pivot"][0].as_py(),
        )
        if block["one"][0] != block["two"][0]:
            side = block["block"].to_numpy()
            near &= side[:, None] != side
        sizes = vectors.value_lengths().to_numpy()
        near &= sizes[:, None] == sizes
        links, first, node = near @ block["copies"].to_numpy(), first_reached(near), block["node"].to_numpy()
        found = near.any(1)
        return pa.table({"node": node[found], "links": links[found], "other": node[first[found]]})

    columns = classes.select("node", "label", "vector", "copies")
    held = columns.mapInArrow(described, T.StructType([*columns.schema, T.StructField("nearest", T.ArrayType(T.IntegerType()))]))
    held = held.withColumn("pivot", F.explode(F.slice("nearest", 1, F.greatest(F.size("nearest") - SHARED + 1, F.lit(1)))))
    sizes = held.groupBy("label", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    held = held.join(sizes, ["label", "pivot"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    held = held.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = held.select("label", "pivot", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two"), "block", "node", "vector", "copies", "nearest")
    return held.groupBy("label", "pivot", "one", "two").applyInArrow(compared, "node long, links long, other long")


def near_vectors(vectors: DataFrame, vector: str = "embedding", label: str = "label") -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    ``n_links`` is the number of other rows linked with a row, ``component_id``
    the smallest vec_id that links reach.  Rows that cannot be compared, for want
    of a label or a finite direction, and rows without a near one have no links
    and their own id.  Vectors of different lengths are never linked.  Rows that
    share an id are compared as the vectors that they hold.  A row without an id
    takes part; it is never kept itself.
    """
    rows = vectors.select("vec_id", F.when(usable(vector, label), F.col(vector)).alias("vector"), F.col(label).alias("label"))
    classes = rows.filter("vector IS NOT NULL").groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    classes = classes.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    found = near_classes(classes).checkpoint()
    merged = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(merged, "node", "left")
    named = named.select("label", "vector", "first_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("first_reached"))
    named = named.join(first, "component").select("label", "vector", "n_links", "first_reached")
    component = F.coalesce("first_reached", "vec_id")
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_vectors(text_table(spark, folder, "embeddings"))
