"""Ingest jobs that run twice into one folder."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir
from vitals.plans import ingest

TABLES = ("cycle_records", "sleep_records", "recovery_records", "workout_records", "run_events")


def test_interrupted_backfill_ends_like_a_fresh_one(spark, tmp_path):
    landed, whole, half = data_dir("sf0.001"), str(tmp_path / "whole"), str(tmp_path / "half")
    for folder in (whole, half):
        os.mkdir(folder)
        for name in (*TABLES, "page_fetches"):
            if name not in ("run_events", "page_fetches"):
                shutil.copy(f"{landed}/{name}.parquet", folder)
        events = spark.read.parquet(f"{landed}/run_events.parquet")
        asked = F.replace("params_json", F.lit('"build_daily": false'), F.lit('"build_daily": true'))
        events.withColumn("params_json", asked).write.parquet(f"{folder}/run_events.parquet")
    shutil.copy(f"{landed}/page_fetches.parquet", whole)
    pages = spark.read.parquet(f"{whole}/page_fetches.parquet")
    pages.where(F.crc32(F.col("window_start").cast("string").cast("binary")) % 2 == 0).write.parquet(f"{half}/page_fetches.parquet")

    resumed, fresh = str(tmp_path / "resumed"), str(tmp_path / "fresh")
    ingest.backfill(spark, half, resumed)
    # A write of the daily table that was stopped half-way leaves a folder without its mark.
    ingest.read_daily(spark, resumed).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{resumed}/daily/00000007-base")
    assert not ingest.read_daily(spark, resumed).isEmpty()
    first = ingest.read_store(spark, resumed).count()
    log = ingest.backfill(spark, whole, resumed)
    want = ingest.backfill(spark, whole, fresh)
    assert log.select("run_id", "endpoint", "window_start", "ok").exceptAll(want.select("run_id", "endpoint", "window_start", "ok")).isEmpty()
    a, b = (ingest.read_store(spark, path) for path in (resumed, fresh))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    a, b = (ingest.read_daily(spark, path) for path in (resumed, fresh))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert not b.isEmpty()
    assert first < ingest.read_store(spark, resumed).count()


def test_runs_without_new_keys_count_zero(spark):
    log = spark.createDataFrame(
        [("cycle", "s", "1", 1, "b1", 0), ("cycle", "s", "1", 2, "b2", 0)],
        "endpoint string, subject_id string, record_id string, ingested_at int, batch_id string, pos int",
    )
    batches = spark.createDataFrame([("b1", "r1"), ("b2", "r2")], "batch_id string, run_id string")
    assert {tuple(r) for r in ingest.keys_first_stored_by(log, batches).collect()} == {("r1", 1), ("r2", 0)}
    runs = spark.createDataFrame([("r1",), ("r2",), ("r3",)], "run_id string")
    assert {tuple(r) for r in ingest.keys_first_stored_by(log, batches, runs).collect()} == {("r1", 1), ("r2", 0), ("r3", 0)}


def test_fetch_log_only_grows(spark, tmp_path):
    rows = [ingest.logged_fetches(spark, data_dir("sf0.001"), str(tmp_path)).count() for _ in range(2)]
    assert rows[0] == rows[1] > 0


def snapshot_files(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(f"{path}/snapshots") for name in names)
