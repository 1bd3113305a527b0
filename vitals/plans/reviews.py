"""Reviews of what has been ingested: what was stored first by whom, what is missing, and what has changed since a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.functions.numbers import nan_null
from vitals.functions.times import parse_utc
from vitals.operators import cohort, coverage
from vitals.operators import store as S
from vitals.operators.records import distinct_landings
from vitals.plans import audit, report
from vitals.plans.daily import daily_from_landings
from vitals.plans.ingest import run_batches
from vitals.sources.tables import read_landings, read_page_fetches, read_run_events

LANDED = ("ingested_at", "batch_id", "pos")


def first_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """The store of an insert-only ingest: each key as it landed first, whatever came later."""
    rows = S.all_envelopes(read_landings(spark, folder))
    first = F.min_by(F.struct("updated_at", *LANDED, "payload_json"), F.struct(*LANDED))
    return rows.groupBy(*S.STORE_KEY).agg(first.alias("first")).select(*S.STORE_KEY, "first.*")


def keys_stored_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, how many record keys it was the first to store; 0 for a run that stored none."""
    rows = S.all_envelopes(read_landings(spark, folder)).select(*S.STORE_KEY, *LANDED)
    first = rows.groupBy(*S.STORE_KEY).agg(F.min(F.struct(*LANDED))["batch_id"].alias("batch_id"))
    counts = first.groupBy("batch_id").agg(F.count("*").alias("inserted"))
    counts = counts.join(run_batches(read_page_fetches(spark, folder)), "batch_id").groupBy("run_id").agg(F.sum("inserted").alias("inserted"))
    return read_run_events(spark, folder).select("run_id").distinct().join(counts, "run_id", "left").fillna(0, ["inserted"])


def planned_repairs(spark: SparkSession, folder: str, chunk_hours: float = 24) -> DataFrame:
    """Backfill windows for the time that no complete fetch covers.

    A fetch is complete when it succeeded and as many records have landed for
    each kind as the log counts.
    """
    window = ["run_id", "window_start", "window_end"]
    landed = [df.select("batch_id", "pos").distinct().groupBy("batch_id").count() for _, df in read_landings(spark, folder).items()]
    landed = landed[0].union(landed[1]).union(landed[2]).union(landed[3]).select(F.col("batch_id").alias("raw_path"), F.col("count").alias("landed"))
    log = audit.fetch_log(spark, folder).join(landed, "raw_path", "left")
    full = F.col("ok") & (F.coalesce("landed", F.lit(0)) == F.coalesce("record_count", F.lit(0)))
    windows = log.groupBy(*window).agg(F.every(full).alias("complete"))
    subjects = read_page_fetches(spark, folder).select("subject_id", *window).distinct()
    return coverage.repair_windows(coverage.gaps(subjects.join(windows, window)), chunk_hours)


def restated_days(spark: SparkSession, folder: str, cutoff: str = "2025-11-01T00:00:00Z") -> DataFrame:
    """Daily values before ``cutoff`` that records landed since have changed, with the value before and after."""
    at = parse_utc(F.lit(cutoff))
    landings = read_landings(spark, folder)

    def values(rows, name: str) -> DataFrame:
        days = daily_from_landings(rows).filter(F.col("date") < at.cast("date"))
        metrics = [c for c, kind in days.dtypes if kind in ("double", "bigint")]
        return days.select("subject_id", "date", *[nan_null(F.col(c).cast("double")).alias(c) for c in metrics]).unpivot(["subject_id", "date"], metrics, "metric", name)

    then = values(landings.map(lambda _, df: df.filter(F.col("landed_at") < at)), "before")
    both = then.join(values(landings, "after"), ["subject_id", "date", "metric"], "full")
    near = F.abs(F.col("before") - F.col("after")) <= 1e-9 * F.greatest(F.abs("before"), F.abs("after"))
    same = F.coalesce(near, F.col("before").isNull() & F.col("after").isNull())
    return both.filter(~same)


def people_compared(spark: SparkSession, folder: str) -> DataFrame:
    """How the values of the weekly report are spread over people."""
    return cohort.cohort_weekly(report.weekly_report(spark, folder))


def multiplied_workout_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Workout totals as a rebuild gave them that joined all landings of a day, beside today's.

    Every workout landing counted once for each row of the joined cycles and
    recoveries of its date.  The size of that join follows from the number of
    recoveries for each cycle; no rows are joined to each other.
    """
    landings = read_landings(spark, folder).map(lambda _, df: distinct_landings(df))
    day = ["subject_id", "date"]
    dated = lambda df: df.withColumn("date", parse_utc("start").cast("date")).filter("date IS NOT NULL")
    cycles = dated(landings.cycle).groupBy(*day, "id").agg(F.count("*").alias("landings"))
    matches = landings.recovery.filter("cycle_id IS NOT NULL").groupBy("subject_id", F.col("cycle_id").alias("id")).agg(F.count("*").alias("matches"))
    joined = cycles.join(matches, ["subject_id", "id"], "left").groupBy(*day).agg(F.sum(F.col("landings") * F.coalesce("matches", F.lit(1))).alias("joined_rows"))
    strain = nan_null(F.col("strain"))
    known = landings.workout.groupBy("subject_id").agg(F.max(strain.isNotNull()).alias("has_strain"))
    totals = dated(landings.workout).groupBy(*day).agg(F.count("*").alias("workouts"), F.sum(strain).alias("strain"))
    now = daily_from_landings(read_landings(spark, folder)).select(*day, "workout_count", "workout_strain_sum")
    count = F.coalesce("workouts", F.lit(0)) * F.col("joined_rows")
    sums = F.when(F.coalesce("has_strain", F.lit(False)), F.coalesce("strain", F.lit(0.0)) * F.col("joined_rows")).otherwise(count.cast("double"))
    rows = joined.join(totals, day, "left").join(known, "subject_id", "left").join(now, day, "left")
    return rows.select(*day, "joined_rows", count.alias("old_workout_count"), sums.alias("old_workout_strain_sum"), "workout_count", "workout_strain_sum")
