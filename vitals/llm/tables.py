"""Reading the text tables, ready for Python work on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitals.session import checkpoint_root, ensure_utc, ship_package
from vitals.sources.tables import read_table


def text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``; the session is prepared for checkpoints and for package code in Python workers."""
    prepare(spark)
    return read_table(spark, folder, name)


#: Most of a table that a Python worker is given at once, so that long texts don't fill its memory.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    ensure_utc(spark)
    checkpoint_root(spark)
    ship_package(spark)
