"""Daily table builds: from every landing (history) or from the newest batches (routine)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.operators import daily as D
from vitals.sources.tables import Landings, read_landings, read_page_fetches


def daily_from_landings(landings: Landings, start=None, end=None) -> DataFrame:
    """Rebuild the daily table from landings, keeping each record's newest version.

    Optional ``start``/``end`` restrict each kind to its own time in ``[start, end)``.
    """
    versions = D.restrict_to_range(D.history_versions(landings), start, end)
    return D.build_daily(versions)


def daily_from_history(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return daily_from_landings(read_landings(spark, folder), start, end)



def newest_batches(page_fetches: DataFrame) -> DataFrame:
    """Per subject and kind, the greatest batch id the service delivered (possibly empty)."""
    return (
        page_fetches.where(F.col("batch_id").isNotNull())
        .groupBy("subject_id", "endpoint")
        .agg(F.max("batch_id").alias("batch_id"))
    )


def newest_batch_versions(landings: Landings, page_fetches: DataFrame) -> D.KindFacts:
    """Only rows of each subject's newest batch per kind; a key repeated in it keeps its highest position.

    The newest batch ids are one row per subject and kind, so the semi-join
    side grows with subjects, not with records.  Recovery rows without a
    cycle key stay, once per position.
    """
    newest = newest_batches(page_fetches)

    def only_newest(kind, df):
        ids = newest.where(F.col("endpoint") == kind).select("subject_id", "batch_id")
        return df.join(ids, ["subject_id", "batch_id"], "left_semi")

    p = D.project_kinds(landings.map(only_newest))
    by_pos = F.col("pos")
    return D.KindFacts(
        cycles=D.pick_version(p.cycles, "cycle_id", by_pos),
        sleeps=D.pick_version(p.sleeps, "sleep_id", by_pos),
        recoveries=D.pick_version(p.recoveries, "recovery_record_id", by_pos, keep_null_keys=True),
        workouts=D.pick_version(p.workouts, "workout_id", by_pos),
    )


def daily_from_latest(spark: SparkSession, folder: str) -> DataFrame:
    landings = read_landings(spark, folder)
    return D.build_daily(newest_batch_versions(landings, read_page_fetches(spark, folder)))


# ------------------------------------------------------------- daily steps


def _versions(spark, folder):
    return D.history_versions(read_landings(spark, folder))


def workout_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and UTC start date: workout count, strain, energy, minutes and heart rates."""
    return D.workout_daily(_versions(spark, folder).workouts)


def workout_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and date: minutes between start and end, mean and peak heart rate."""
    return D.workout_intensity(_versions(spark, folder).workouts)


def cycle_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle-grain table: each cycle with its recovery, its main sleep and stage hours."""
    v = _versions(spark, folder)
    return D.cycle_facts(v.cycles, v.sleeps, v.recoveries)


def collapsed_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle facts collapsed to one row per subject and date."""
    v = _versions(spark, folder)
    return D.collapse_daily(v.cycles, v.sleeps, v.recoveries)


def daily_with_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed daily rows with each date's workout totals joined after collapsing."""
    v = _versions(spark, folder)
    return D.build_daily(v)


def recovery_joined_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each cycle left-joined to every recovery version that names it (rows may multiply)."""
    v = _versions(spark, folder)
    cycles = D.cycle_base(v.cycles).select("subject_id", "cycle_id")
    rec = keyed_recovery_rows(v.recoveries)
    return cycles.join(rec, ["subject_id", "cycle_id"], "left").select(
        "subject_id", "cycle_id", "recovery_record_id", "recovery_score", "hrv_rmssd_milli", "resting_hr"
    )


def keyed_recovery_rows(recoveries: DataFrame) -> DataFrame:
    r = recoveries.where(F.col("cycle_key").isNotNull())
    return r.select(
        "subject_id", F.col("cycle_key").alias("cycle_id"), "recovery_record_id", "recovery_score", "hrv_rmssd_milli", "resting_hr"
    )


def recovery_joined_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles no recovery names by key, joined to the latest keyless recovery of their date."""
    v = _versions(spark, folder)
    keyed = keyed_recovery_rows(v.recoveries).select("subject_id", "cycle_id")
    cycles = D.cycle_base(v.cycles).select("subject_id", "cycle_id", "date").join(keyed, ["subject_id", "cycle_id"], "left_anti")
    return cycles.join(D.latest_recovery_per_date(v.recoveries), ["subject_id", "date"], "left").select(
        "subject_id",
        "cycle_id",
        "date",
        F.col("rl.created_at").alias("recovery_created_at"),
        F.col("rl.recovery_score").alias("recovery_score"),
        F.col("rl.hrv_rmssd_milli").alias("hrv_rmssd_milli"),
        F.col("rl.resting_hr").alias("resting_hr"),
    )


def sleep_joined_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each cycle left-joined to the main sleep among the sleeps that name it."""
    v = _versions(spark, folder)
    cycles = D.cycle_base(v.cycles).select("subject_id", "cycle_id")
    return cycles.join(D.main_sleep_by_cycle(v.sleeps), ["subject_id", "cycle_id"], "left").select(
        "subject_id",
        "cycle_id",
        *[F.col(f"sk.{c}").alias(c) for c in ("sleep_id", "sleep_start", "sleep_end", "nap", "sleep_perf_pct", "resp_rate")],
    )


def sleep_joined_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles no sleep names by key, joined to the main keyless sleep of their date."""
    v = _versions(spark, folder)
    named = D.main_sleep_by_cycle(v.sleeps).select("subject_id", "cycle_id")
    cycles = D.cycle_base(v.cycles).select("subject_id", "cycle_id", "date").join(named, ["subject_id", "cycle_id"], "left_anti")
    return cycles.join(D.main_sleep_by_date(v.sleeps), ["subject_id", "date"], "left").select(
        "subject_id",
        "cycle_id",
        "date",
        *[F.col(f"sl.{c}").alias(c) for c in ("sleep_id", "sleep_start", "nap", "sleep_perf_pct")],
    )
