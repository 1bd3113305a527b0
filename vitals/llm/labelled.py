"""Bounded samples of labelled documents, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A document's fold from the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def share_of(column: str, rows: int, total: int) -> Column:
    """Keeps about ``rows`` of ``total`` rows by a hash of their value, the same ones in every run; all if there are no more."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 30)) < int((1 << 30) * min(1.0, rows / max(total, 1)))


def sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """Texts of up to ``rows`` labelled documents outside the held-out fold, with ``label`` as 0 or 1.

    Labels are taken in the order of a hash of their ids, so a sample is the
    same in every run.  It is small by its bound, and so it is broadcast.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out)
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", "text", lang.alias("lang")).join(F.broadcast(chosen), "doc_id")
