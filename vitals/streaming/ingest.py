"""Incremental ingest: landed record tables as streams, upserted per micro-batch.

Each micro-batch (``foreachBatch``) does four idempotent steps:

1. append its envelopes to the envelope log, partitioned by kind, subject
   bucket and micro-batch id, overwriting only its own partitions, so a
   replayed micro-batch rewrites the same files;
2. append the fetch-log rows of the batches it carries, under its own id;
3. recompute the store rows of the touched (kind, bucket) partitions from the
   whole log of those partitions and overwrite just those partitions;
4. optionally rebuild every date of the touched subjects from the store and
   rewrite just the date partitions whose rows changed (other subjects' rows
   of those dates are kept); a date left without a cycle is overwritten empty.

The store is a function of the set of distinct envelopes, so replay, restart
from the checkpoint and any grouping of batches into micro-batches give the
same final store, and revisions of any age apply (there is no watermark).
Bucketing the log and the store by subject keeps each recompute to a slice
of subjects; the number of buckets is a parameter and should grow with the
cluster.  The daily table is partitioned by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals import KINDS
from vitals.operators import audit as A
from vitals.operators import daily as D
from vitals.operators import store as S
from vitals.plans.ingest import DAY, path_exists, read_daily, store_facts
from vitals.session import ensure_utc, scratch_path
from vitals.sources import changes
from vitals.sources.tables import Landings, read_landings, read_page_fetches, record_table_name

DEFAULT_BUCKETS = 16


def subject_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("subject_id"), F.lit(buckets)).cast("int")


def record_streams(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The four record tables read as one stream of envelopes.

    Each table is a Parquet file or a folder of files under ``folder``; new
    files are picked up as they land, ``files_per_trigger`` at a time per table.
    """
    frames = []
    for kind in KINDS:
        name = record_table_name(kind)
        schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        stream = reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
        frames.append(S.to_envelopes(kind, stream))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class MicroBatchIngest:
    """The per-micro-batch work of the incremental ingest (used with ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, out: str, page_fetches: DataFrame, schemas: Landings | None, buckets: int):
        self.spark = spark
        self.out = out
        self.page_fetches = page_fetches
        self.schemas = schemas
        self.buckets = buckets

    def _overwrite_partitions(self, df: DataFrame, path: str, cols) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*cols)
            .parquet(path)
        )

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, out = self.spark, self.out
        env = S.distinct_envelopes(batch).withColumn("bucket", subject_bucket(self.buckets))
        env = env.withColumn("epoch", F.lit(int(epoch_id)))
        self._overwrite_partitions(env, f"{out}/envelopes", ("endpoint", "bucket", "epoch"))

        written = spark.read.parquet(f"{out}/envelopes").where(F.col("epoch") == F.lit(int(epoch_id)))
        touched = [(r["endpoint"], r["bucket"]) for r in written.select("endpoint", "bucket").distinct().collect()]
        if not touched:
            return
        batches = written.select("batch_id").distinct()
        windows = self.page_fetches.join(batches, "batch_id", "left_semi").select(*A.WINDOW_KEY).distinct()
        requests = self.page_fetches.join(windows, list(A.WINDOW_KEY), "left_semi")
        logged = A.fetch_log(requests).join(batches.withColumnRenamed("batch_id", "raw_path"), "raw_path", "left_semi")
        if path_exists(spark, f"{out}/fetch_log"):
            known = spark.read.schema("raw_path string, epoch int").parquet(f"{out}/fetch_log").where(F.col("epoch") != F.lit(int(epoch_id)))
            logged = logged.join(known.select("raw_path"), "raw_path", "left_anti")
        self._overwrite_partitions(logged.withColumn("epoch", F.lit(int(epoch_id))), f"{out}/fetch_log", ("epoch",))

        buckets = sorted({b for _, b in touched})
        mine = F.lit(False)
        for kind in {k for k, _ in touched}:
            mine |= (F.col("endpoint") == kind) & F.col("bucket").isin([b for k, b in touched if k == kind])
        log = spark.read.parquet(f"{out}/envelopes").where(mine)
        store = S.upsert_store(log).withColumn("bucket", subject_bucket(self.buckets))
        self._overwrite_partitions(store, f"{out}/store", ("endpoint", "bucket"))

        if self.schemas is not None:
            self._refresh_daily(buckets, written.select("subject_id").distinct())

    def _refresh_daily(self, buckets, subjects: DataFrame) -> None:
        """Add the touched subjects' days, rebuilt from the store, to the daily table.

        Days that a subject no longer has leave the table.  Other subjects'
        rows are neither read nor written, and a stop half-way changes nothing.
        """
        spark, path = self.spark, f"{self.out}/daily"
        store = spark.read.parquet(f"{self.out}/store").where(F.col("bucket").isin(buckets)).drop("bucket")
        store = store.join(subjects, "subject_id", "left_semi")
        fresh = D.build_daily(store_facts(store, self.schemas)).checkpoint()
        gone = read_daily(spark, self.out).select(*DAY).join(subjects, "subject_id", "left_semi").join(fresh.select(*DAY), list(DAY), "left_anti")
        changes.write_changes(spark, fresh, path, gone=gone)
        changes.compact_if_many(spark, path, DAY, fresh.schema)


def run_stream(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    build: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    files_per_trigger: int | None = None,
) -> str:
    """Process all available input of the record streams, then stop; returns the output folder.

    The checkpoint lives in ``<out>/_checkpoint``; running again resumes from it.
    """
    ensure_utc(spark)
    out = out.rstrip("/") if out else scratch_path(spark, "stream")
    schemas = read_landings(spark, folder) if build else None
    handler = MicroBatchIngest(spark, out, read_page_fetches(spark, folder), schemas, buckets)
    query = (
        record_streams(spark, folder, files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stream's store; empty (with its schema) before any micro-batch wrote it."""
    if not path_exists(spark, f"{path}/store"):
        return spark.createDataFrame([], S.STORE_SCHEMA)
    return spark.read.parquet(f"{path}/store").select(*S.STORE_COLUMNS)


def stream_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The record store after the stream has processed all available landings."""
    return read_store(spark, run_stream(spark, folder, out))


def stream_daily_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The daily table maintained by the stream, after all available landings."""
    return read_daily(spark, run_stream(spark, folder, out, build=True))
