"""Small landed tables built in tests, with the landed tables' own schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tests.conftest import data_dir
from vitals import KINDS
from vitals.sources.tables import Landings

T0 = dt.datetime(2025, 12, 1, 0, 0, 0)


def schema_of(spark, name: str) -> T.StructType:
    return spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema


def _fill(schema: T.StructType, row: dict) -> dict:
    out = {}
    for f in schema.fields:
        v = row.get(f.name)
        if isinstance(f.dataType, T.StructType) and isinstance(v, dict):
            v = _fill(f.dataType, v)
        out[f.name] = v
    return out


def table(spark, name: str, rows: list[dict]):
    schema = schema_of(spark, name)
    return spark.createDataFrame([_fill(schema, r) for r in rows], schema)


def landing(subject="s1", batch="b1", pos=0, minutes=0, **fields) -> dict:
    return {"subject_id": subject, "batch_id": batch, "pos": pos, "landed_at": T0 + dt.timedelta(minutes=minutes), **fields}


def landings(spark, **rows) -> Landings:
    return Landings(**{k: table(spark, f"{k}_records", rows.get(k, [])) for k in KINDS})
