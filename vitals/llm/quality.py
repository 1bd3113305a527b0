"""Quality classifier: gradient-boosted trees over statistics of whole texts.

Trees are grown level by level from histograms of binned statistics and kept
as flat arrays, so that scoring a batch takes one numpy step for each level of
each tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.llm import labelled
from vitals.llm import text_arrays as ta
from vitals.llm.tables import text_table

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Documents with a lower score are rejected.
THRESHOLD = 0.3
FOLDS = 5

_UPPER = ta.byte_class((0x41, 0x5A))
_DIGIT = ta.byte_class((0x30, 0x39))
_END = ta.byte_class((0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
_COMMA = ta.byte_class((0x2C, 0x2C))
_LINE = ta.byte_class((0x0A, 0x0A))
_BEYOND = ta.byte_class((0x80, 0xFF))
_MARK = ta.NOT_SPACE & ~ta.ALNUM & ~ta.byte_class((0x00, 0x1F))
_SYMBOL = _MARK & ~_END & ~_COMMA & ~ta.byte_class((0x22, 0x22), (0x27, 0x29), (0x2D, 0x2D), (0x3A, 0x3B))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text, from all of it: sizes, shares of character kinds, and repetition."""
    parts = [_statistics(data, offsets) for _, _, data, offsets in ta.slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, 18), np.float32)


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = len(offsets) - 1

    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[bounds[1:]] - total[bounds[:-1]]

    words = ta.find_words(data, offsets, ta.NOT_SPACE)
    hashes = ta.hash_spans(data, words.starts, words.ends)
    lengths = words.ends - words.starts
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
    row = np.repeat(np.arange(rows), words.counts)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    doubled = np.zeros(len(data), bool)
    doubled[1:] = (data[1:] == data[:-1]) & _MARK[data[1:]]

    def distinct(values: np.ndarray, rows_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort((rows_of.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        owner = (keys[first] >> np.uint64(40)).astype(int)
        most = np.zeros(rows)
        np.maximum.at(most, owner, np.diff(np.append(first, len(keys))))
        return np.bincount(owner, minlength=rows), most

    different, most = distinct(hashes, row)
    pairs = ta.whole_in_row(words, 2)
    different_pairs, _ = distinct(ta.sequence_hashes(hashes, 2)[pairs], row[: len(pairs)][pairs])
    byte_shares = [per_row(table[data], offsets) / size for table in (_UPPER, _DIGIT, _MARK, _SYMBOL, _BEYOND)]
    word_shares = [per_row(table[data], offsets) / count for table in (_END, _COMMA, _LINE)]
    return np.stack(
        [
            np.log1p(np.diff(offsets)),
            np.log1p(words.counts),
            per_row(lengths, words.rows) / count,
            *byte_shares,
            *word_shares,
            per_row(doubled, offsets) / size,
            per_row(again, words.rows) / count,
            different / count,
            different_pairs / count,
            most / count,
            per_row(lengths <= 3, words.rows) / count,
            per_row(lengths > 25, words.rows) / count,
        ],
        axis=1,
    ).astype(np.float32)


@dataclass(frozen=True)
class Trees:
    """Trees of one depth as flat arrays: inner nodes by level with feature and threshold, then values of the leaves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), int)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 48, ridge: float = 2.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss; without rows every score is one half."""
    n, width = rows.shape
    inner = 2**depth - 1
    base = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    feature, threshold, leaf = np.zeros((trees, inner), int), np.zeros((trees, inner), np.float32), np.zeros((trees, inner + 1))
    if not n:
        return Trees(base, feature[:0], threshold[:0], leaf[:0])
    edges = np.quantile(rows, np.arange(1, bins) / bins, axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], 1)
    total = np.full(n, base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, int)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            sums = [np.bincount(cell, np.repeat(x, width), size * width * bins).reshape(size, width, bins) for x in (slope, bend)]
            left = [np.cumsum(s, 2)[:, :, :-1] for s in sums]
            whole = [s.sum(2, keepdims=True) for s in sums]
            gain = left[0] ** 2 / (left[1] + ridge) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + ridge)
            best = gain.reshape(size, -1).argmax(1)
            feature[tree, first : first + size], cut = np.divmod(best, bins - 1)
            threshold[tree, first : first + size] = edges[cut, feature[tree, first : first + size]]
            node = 2 * node + 1 + (rows[np.arange(n), feature[tree, node]] > threshold[tree, node])
        node -= inner
        leaf[tree] = rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + ridge)
        total += leaf[tree, node]
    return Trees(base, feature, threshold, leaf)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on up to ``rows`` documents with a ``quality`` label outside fold 0; only their statistics reach the driver."""

    def measured(batches):
        for batch in batches:
            stats = text_statistics(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(stats.ravel()), stats.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists], ["doc_id", "label", "stats"])

    sample = labelled.sample(docs, labels, "quality", labelled.fold(FOLDS) == 0, rows).select("doc_id", "label", "text")
    found = sorted(map(tuple, sample.mapInArrow(measured, "doc_id long, label double, stats array<float>").collect()))
    return fit_trees(np.array([f[2] for f in found], np.float32).reshape(len(found), -1 if found else 18), np.array([f[1] for f in found]))


def quality_score(model: Trees, text: str = "text") -> Column:
    """The score of each whole text, from 0 to 1; null counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_statistics(texts)), pa.float64())

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: keep) for every row of ``docs``."""
    scored = docs.select("doc_id", (labelled.fold(FOLDS) == 0).alias("held_out"), quality_score(fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, as ``labels`` marks it."""
    return score_documents(text_table(spark, folder, "documents"), text_table(spark, folder, "labels"))
