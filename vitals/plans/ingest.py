"""Ingest runs: routine pulls, pull-and-build, and windowed backfills.

A run's fetched pages are recorded in the request log; its batches are the
landings whose ``batch_id`` the log names.  An ingest appends audit rows,
lands every batch as a snapshot, appends envelopes to the envelope log and
derives the keys that it brought in the record store from that log.  Because the store is a function of
the set of distinct envelopes (see ``vitals.operators.store``), re-running
an ingest, or running its batches in any grouping, leaves it unchanged.

Output layout under ``out``::

    fetch_log/      audit rows, one per run, kind and window (append-only)
    snapshots/      one JSON array per batch, as rows of a base and changes
    envelopes/      endpoint=<kind>/  every keyed landing (append-only)
    store/          one row per record key, as a base and changes; a run writes the keys that it brings
    run_log/        one row per run
    run_inserts/    per run, the number of keys it stored first
    daily/          the daily table, each version beside the old one (pull-and-build, backfill)
    daily_full/, daily_v1/   the CSV hand-off files
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.operators import audit as A
from vitals.operators import backfill as B
from vitals.operators import daily as D
from vitals.operators import store as S
from vitals.session import ensure_utc, scratch_path
from vitals.sources import changes
from vitals.sources import csv as C
from vitals.sources import snapshots as SN
from vitals.sources.tables import Landings, read_landings, read_page_fetches, read_run_events

PULL_SERVICES = ("pull", "pull_and_build")
#: Key of the daily table.
DAY = ("subject_id", "date")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written table read with its known schema (an empty write leaves no file to infer it from)."""
    return spark.read.schema(schema).parquet(path)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key, partition_by=()) -> None:
    """Append rows whose key the table at ``path`` does not hold yet (append-only, idempotent)."""
    if path_exists(spark, path):
        held = read_back(spark, path, rows.schema).select(*key)
        rows = rows.join(held, list(key), "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_batches(page_fetches: DataFrame) -> DataFrame:
    """batch_id -> run_id for every batch the request log names."""
    return page_fetches.where(F.col("batch_id").isNotNull()).select("batch_id", "run_id").distinct()


def landings_of(landings: Landings, batches: DataFrame) -> Landings:
    """Landings of the given batches only."""
    ids = batches.select("batch_id").distinct()
    return landings.map(lambda kind, df: df.join(ids, "batch_id", "left_semi"))


def apply_to_store(spark: SparkSession, landings: Landings, out: str) -> DataFrame:
    """Append the landings' envelopes to the log and bring the store up to date; returns the store.

    Only keys that the landings hold are derived anew, from all their envelopes
    in the log, as older landings may arrive later.  Everything else in the
    store is neither shuffled nor written.  A new log holds no other keys.
    """
    envelopes, first = S.distinct_envelopes(S.all_envelopes(landings)), not path_exists(spark, f"{out}/envelopes")
    append_new(spark, envelopes, f"{out}/envelopes", ("batch_id", "pos"), ("endpoint",))
    log = read_back(spark, f"{out}/envelopes", envelopes.schema)
    touched = log if first else log.join(envelopes.select(*S.STORE_KEY), list(S.STORE_KEY), "left_semi")
    changes.write_changes(spark, S.upsert_store(touched).select(*S.STORE_COLUMNS), f"{out}/store")
    changes.compact_if_many(spark, f"{out}/store", S.STORE_KEY, S.STORE_SCHEMA)
    return read_store(spark, out)


def read_store(spark: SparkSession, out: str) -> DataFrame:
    return changes.read_current(spark, f"{out}/store", S.STORE_KEY, S.STORE_SCHEMA).select(*S.STORE_COLUMNS)


def keys_first_stored_by(log: DataFrame, batches: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Per run, how many record keys it stored first; 0 for a run that brought nothing new or landed no batch."""
    first = log.groupBy(*S.STORE_KEY).agg(
        F.min_by("batch_id", F.struct("ingested_at", "batch_id", "pos")).alias("batch_id")
    )
    counts = first.join(batches, "batch_id").groupBy("run_id").agg(F.count(F.lit(1)).alias("new_records"))
    return (batches if runs is None else runs).select("run_id").distinct().join(counts, "run_id", "left").fillna(0, ["new_records"])


def store_facts(store: DataFrame, schemas: Landings) -> D.KindFacts:
    """The stored version of every key, projected for the daily build (one row per key)."""
    rows = schemas.map(lambda kind, df: S.store_rows_as_landings(store, kind, df.schema))
    return D.project_kinds(rows)


def write_daily_outputs(spark: SparkSession, daily: DataFrame, out: str) -> None:
    """Replace the daily table, then the CSV hand-off files.

    ``daily`` comes from the record store, so a date that its records have left
    disappears.  The new version lies beside the old one, which stays current
    until the new one is complete: a write that was cut off changes nothing.
    """
    changes.write_table(spark, daily.repartitionByRange("date", "subject_id"), f"{out}/daily")
    stored = read_daily(spark, out)
    C.write_daily_full(stored, f"{out}/daily_full")
    C.write_daily_v1(spark, stored, f"{out}/daily_v1")


def read_daily(spark: SparkSession, out: str) -> DataFrame:
    schema = ", ".join(f"{c} {D.daily_type(c)}" for c in D.DAILY_COLUMNS)
    return changes.read_current(spark, f"{out}/daily", DAY, schema)


def ingest_runs(spark: SparkSession, folder: str, services=PULL_SERVICES, out: str | None = None, build: bool = False):
    """Ingest every run of the given services: audit, land, upsert and optionally build.

    Returns ``(out, store)``.
    """
    ensure_utc(spark)
    out = out.rstrip("/") if out else scratch_path(spark, "ingest")
    events = read_run_events(spark, folder)
    runs = A.run_log(events).where(F.col("service").isin(list(services)))
    pages = read_page_fetches(spark, folder).join(runs.select("run_id"), "run_id", "left_semi")
    append_new(spark, A.fetch_log(pages), f"{out}/fetch_log", ("run_id", "endpoint", "window_start"))
    batches = run_batches(pages)
    all_landings = read_landings(spark, folder)
    mine = landings_of(all_landings, batches)
    SN.write_snapshots(mine, f"{out}/snapshots")
    store = apply_to_store(spark, mine, out)
    runs.write.mode("overwrite").parquet(f"{out}/run_log")
    keys_first_stored_by(read_back(spark, f"{out}/envelopes", S.all_envelopes(mine).schema), batches, runs).write.mode("overwrite").parquet(
        f"{out}/run_inserts"
    )
    if build:
        write_daily_outputs(spark, D.build_daily(store_facts(store, all_landings)), out)
    return out, store


def logged_fetches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the audit rows of all logged requests to the fetch log and return the log; rows that it holds are not added again."""
    out = out.rstrip("/") if out else scratch_path(spark, "audit")
    rows = A.fetch_log(read_page_fetches(spark, folder))
    append_new(spark, rows, f"{out}/fetch_log", ("run_id", "endpoint", "window_start", "window_end"))
    return read_back(spark, f"{out}/fetch_log", rows.schema)


def pull(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Routine ingest of every pull run; returns the record store."""
    return ingest_runs(spark, folder, PULL_SERVICES, out)[1]


def pull_and_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Routine ingest, then the daily table rebuilt from the store; returns the daily table."""
    path, _ = ingest_runs(spark, folder, PULL_SERVICES, out, build=True)
    return read_daily(spark, path)


# ------------------------------------------------------------------ backfill


WINDOW_KEY = ["run_id", "endpoint", "window_start"]


def planned_fetch_log(windows: DataFrame, fetched: DataFrame) -> DataFrame:
    """One audit row per run, kind and planned window; a window the log lacks counts as failed."""
    kinds = F.explode(F.array(*[F.lit(k) for k in ("cycle", "recovery", "sleep", "workout")])).alias("endpoint")
    planned = windows.select("run_id", "window_start", "window_end", kinds)
    joined = planned.join(fetched, ["run_id", "endpoint", "window_start", "window_end"], "left")
    found = F.col("ok").isNotNull()
    return joined.select(
        "run_id",
        "endpoint",
        "window_start",
        "window_end",
        "fetched_at",
        F.when(found, F.col("status_code")).otherwise(F.lit(0)).cast("int").alias("status_code"),
        F.coalesce("ok", F.lit(False)).alias("ok"),
        F.when(found, F.col("record_count")).otherwise(F.lit(0)).cast("bigint").alias("record_count"),
        "raw_path",
        "error",
    )


def backfill_outcomes(fetch_rows: DataFrame, min_hours: float = 6) -> DataFrame:
    """Per backfill run: failed windows, suspicious empty cycle or recovery windows, and the outcome."""
    failed = fetch_rows.where(~F.col("ok")).groupBy("run_id").agg(F.countDistinct("window_start").alias("failed_windows"))
    suspicious = A.suspicious_empty_windows(fetch_rows, min_hours, ("cycle", "recovery")).select("run_id", "suspicious")
    runs = fetch_rows.select("run_id").distinct()
    out = runs.join(failed, "run_id", "left").join(suspicious, "run_id", "left")
    out = out.fillna(0, ["failed_windows", "suspicious"])
    return out.withColumn("ok", (F.col("failed_windows") == 0) & (F.col("suspicious") == 0))


def settled(log: DataFrame) -> DataFrame:
    """One row per run, kind and window of a log: a later success stands for the failures before it."""
    done = log.where("ok")
    return done.unionByName(log.where("NOT ok").join(done.select(*WINDOW_KEY), WINDOW_KEY, "left_anti"))


def backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest every backfill run window by window; returns its audit rows.

    All planned windows run (in parallel, as partitions of one job): failures
    are logged, successes kept, and a run fails on any failed or suspiciously
    empty window.  Runs asking for it get their range built in the daily table;
    the rows that the table already has are brought up to date and stay.
    """
    ensure_utc(spark)
    out = out.rstrip("/") if out else scratch_path(spark, "backfill")
    events = read_run_events(spark, folder)
    ranges = B.backfill_ranges(events).where(F.col("service") == F.lit("backfill"))
    windows = B.backfill_windows(ranges)
    pages = read_page_fetches(spark, folder).join(ranges.select("run_id"), "run_id", "left_semi")
    rows = planned_fetch_log(windows, A.fetch_log(pages))
    append_new(spark, rows, f"{out}/fetch_log", ("run_id", "endpoint", "window_start", "ok"))
    logged = settled(read_back(spark, f"{out}/fetch_log", rows.schema))
    B.rejected_backfills(ranges).write.mode("overwrite").parquet(f"{out}/rejected_runs")
    ok_batches = logged.where(F.col("ok")).select(F.col("raw_path").alias("batch_id"), "run_id").distinct()
    all_landings = read_landings(spark, folder)
    mine = landings_of(all_landings, ok_batches)
    SN.write_snapshots(mine, f"{out}/snapshots")
    store = apply_to_store(spark, mine, out)
    backfill_outcomes(logged).write.mode("overwrite").parquet(f"{out}/runs")
    build = ranges.where(F.get_json_object("params_json", "$.build_daily") == F.lit("true")).where(F.col("error").isNull())
    last = F.to_date(F.col("range_end") - F.expr("INTERVAL '0.000001' SECOND"))
    days = build.select("subject_id", F.explode(F.sequence(F.to_date("range_start"), last)).alias("date"))
    days = days.union(read_daily(spark, out).select("subject_id", "date")).distinct().checkpoint()
    daily = D.build_daily(store_facts(store, all_landings)).join(days, ["subject_id", "date"], "left_semi")
    write_daily_outputs(spark, daily.select(*D.DAILY_COLUMNS), out)
    return logged.select(*A.FETCH_LOG_COLUMNS)
