"""Snapshot files, CSV hand-off files and the incremental stream."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import landing, landings
from vitals.plans.daily import daily_from_history
from vitals.plans.ingest import read_daily
from vitals.streaming import ingest as ST


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def _split_tables(spark, source_landings, folder, parts):
    """Write each record table as a folder of ``parts`` files in landing order."""
    from pyspark.sql import Window

    for kind, df in source_landings.items():
        path = f"{folder}/{kind}_records.parquet"
        ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("landed_at", "batch_id", "pos")))
        for i in range(1, parts + 1):
            ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)


def test_stream_over_several_micro_batches_moves_dates(spark):
    from tests.builders import landing, landings, table

    def cyc(subject, batch, minutes, id, day, strain):
        return landing(subject=subject, batch=batch, minutes=minutes, id=id, start=f"2025-12-{day:02d}T06:00:00Z",
                       updated_at=f"2025-12-{day:02d}T07:00:00Z", score={"strain": strain})

    # The first three land in the first micro-batch, the two revisions in the second.
    rows = [
        cyc("s1", "b1", 0, "c1", 1, 1.0),
        cyc("s2", "b2", 1, "c9", 1, 9.0),
        cyc("s3", "b3", 2, "c3", 5, 3.0),
        cyc("s1", "b4", 60, "c1", 3, 2.0),
        cyc("s3", "b5", 61, "c3", 6, 4.0),
    ]
    folder = tempfile.mkdtemp()
    _split_tables(spark, landings(spark, cycle=rows), folder, 2)
    table(spark, "page_fetches", []).write.parquet(f"{folder}/page_fetches.parquet")
    out = tempfile.mkdtemp() + "/stream"
    ST.run_stream(spark, folder, out, build=True, buckets=4, files_per_trigger=1)
    assert spark.read.parquet(f"{out}/envelopes").select("epoch").distinct().count() == 2
    daily = read_daily(spark, out).select("subject_id", "date", "cycle_strain").collect()
    got = sorted((r["subject_id"], str(r["date"]), r["cycle_strain"]) for r in daily)
    assert got == [("s1", "2025-12-03", 2.0), ("s2", "2025-12-01", 9.0), ("s3", "2025-12-06", 4.0)]
