"""Landed tables as they sit in a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitals import KINDS
from vitals.session import ensure_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def record_table_name(kind: str) -> str:
    return f"{kind}_records"


@dataclass(frozen=True)
class Landings:
    """The four landed record tables, as stored (copies and revisions included)."""

    cycle: DataFrame
    recovery: DataFrame
    sleep: DataFrame
    workout: DataFrame

    def kind(self, kind: str) -> DataFrame:
        return getattr(self, kind)

    def items(self):
        return [(k, self.kind(k)) for k in KINDS]

    def replace(self, **frames: DataFrame) -> "Landings":
        d = {k: self.kind(k) for k in KINDS}
        d.update(frames)
        return Landings(**d)

    def map(self, fn) -> "Landings":
        return Landings(**{k: fn(k, self.kind(k)) for k in KINDS})


def read_landings(spark: SparkSession, folder: str) -> Landings:
    ensure_utc(spark)
    return Landings(**{k: read_table(spark, folder, record_table_name(k)) for k in KINDS})


def read_page_fetches(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "page_fetches")


def read_run_events(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "run_events")
