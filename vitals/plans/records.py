"""Per-record jobs over the landed tables: parsed times, keys, projections and versions.

Each job returns one row per distinct landing (or per record key) with the
columns named in its docstring; together they expose every step the daily
build composes, so each can be checked and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.functions.times import parse_utc, utc_date
from vitals.operators import daily as D
from vitals.operators import records as R
from vitals.operators import store as S
from vitals.sources.tables import read_landings


def _distinct(spark, folder, kind) -> DataFrame:
    return R.distinct_landings(read_landings(spark, folder).kind(kind))


def parsed_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle start, end and update times parsed to UTC: batch_id, pos, start_ts, end_ts, updated_ts."""
    df = _distinct(spark, folder, "cycle")
    return df.select(
        "batch_id",
        "pos",
        parse_utc("start").alias("start_ts"),
        parse_utc("end").alias("end_ts"),
        parse_utc("updated_at").alias("updated_ts"),
    )


def sleep_stage_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Sleep stage durations in hours and estimated hours asleep, per landing."""
    df = R.project_sleep(_distinct(spark, folder, "sleep"), all_stages=True)
    return R.sleep_hours(df).select(
        "batch_id",
        "pos",
        *[f"stage_total_{s}_time_hours" for s in R.STAGES],
        "sleep_asleep_hours_est",
    )


def flattened_cycle_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle landings with the score object lifted to ``score_*`` columns."""
    return R.flatten_score(_distinct(spark, folder, "cycle"))


def expanded_sleep_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Sleep-need and stage-summary objects as ``sleep_needed_*`` and ``stage_*`` columns."""
    df = _distinct(spark, folder, "sleep").select("batch_id", "pos", "subject_id", "id", "score")
    df = R.expand_struct(df, "score.sleep_needed", "sleep_needed_")
    df = R.expand_struct(df, "score.stage_summary", "stage_")
    return df.drop("score")


def cycle_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The cycle each sleep and recovery landing names: endpoint, batch_id, pos, subject_id, cycle_key."""
    landings = read_landings(spark, folder)
    frames = []
    for kind in ("sleep", "recovery"):
        df = R.distinct_landings(landings.kind(kind))
        frames.append(
            df.select(F.lit(kind).alias("endpoint"), "batch_id", "pos", "subject_id", R.cycle_key(df).alias("cycle_key"))
        )
    return frames[0].unionByName(frames[1])


def record_dates(spark: SparkSession, folder: str) -> DataFrame:
    """UTC date of each sleep (start, else end) and recovery (created_at, else updated_at) landing."""
    landings = read_landings(spark, folder)
    frames = []
    for kind, cands in (("sleep", R.SLEEP_DATE_COLUMNS), ("recovery", R.RECOVERY_DATE_COLUMNS)):
        df = R.distinct_landings(landings.kind(kind))
        frames.append(
            df.select(F.lit(kind).alias("endpoint"), "batch_id", "pos", "subject_id", R.derive_date(df, cands).alias("date"))
        )
    return frames[0].unionByName(frames[1])


def cycle_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Base daily columns of each cycle landing."""
    return R.project_cycles(_distinct(spark, folder, "cycle")).drop("landed_at", "updated_ts")


def recovery_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery landings under their daily names, with cycle key and parsed times."""
    return R.project_recovery(_distinct(spark, folder, "recovery")).drop("landed_at", "recovery_record_id")


def sleep_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Sleep landings under their daily names, with bounds, nap flag, state and stage milliseconds."""
    return R.project_sleep(_distinct(spark, folder, "sleep")).drop("landed_at", "updated_ts")


def recovery_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The synthesised record id of each recovery landing: batch_id, pos, subject_id, record_id."""
    df = _distinct(spark, folder, "recovery")
    return df.select("batch_id", "pos", "subject_id", R.record_key("recovery", df).alias("record_id"))


def workouts_in_range(
    spark: SparkSession,
    folder: str,
    start: str | None = "2025-09-01T00:00:00Z",
    end: str | None = "2025-10-01T00:00:00Z",
) -> DataFrame:
    """Workout landings whose start lies in ``[start, end)`` (September 2025 unless given)."""
    df = _distinct(spark, folder, "workout").select("batch_id", "pos", "subject_id", "id", parse_utc("start").alias("start_ts"))
    if start is None and end is None:
        return df
    cond = F.col("start_ts").isNotNull()
    if start is not None:
        cond = cond & (F.col("start_ts") >= parse_utc(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("start_ts") < parse_utc(F.lit(end)))
    return df.where(cond)


def first_sleep_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and sleep date, the first landing in landing order: batch_id, pos, id."""
    df = read_landings(spark, folder).sleep
    dated = df.withColumn("date", R.derive_date(df, R.SLEEP_DATE_COLUMNS)).where(F.col("date").isNotNull())
    first = dated.groupBy("subject_id", "date").agg(
        F.min_by(F.struct("batch_id", "pos", "id"), R.landing_order()).alias("_f")
    )
    return first.select("subject_id", "date", "_f.batch_id", "_f.pos", "_f.id")


# ------------------------------------------------------------------ versions


def latest_record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every record key of every kind, named by batch_id and pos."""
    landings = read_landings(spark, folder)
    frames = [
        S.latest_versions(kind, df).select(
            F.lit(kind).alias("endpoint"),
            "subject_id",
            "record_id",
            "batch_id",
            "pos",
            F.col("updated_ts").alias("updated_at"),
        )
        for kind, df in landings.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def record_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed landing as an envelope with its JSON payload."""
    return S.all_envelopes(read_landings(spark, folder).map(lambda k, df: R.distinct_landings(df)))


def record_store(spark: SparkSession, folder: str) -> DataFrame:
    """The record store after applying every landing by the merge rule."""
    return S.upsert_store(S.all_envelopes(read_landings(spark, folder)))


def records_new_since(spark: SparkSession, folder: str, cutoff: str = "2025-11-01T00:00:00Z") -> DataFrame:
    """Keys first landed at or after ``cutoff``: not in the store built from earlier landings."""
    env = S.all_envelopes(read_landings(spark, folder))
    t = parse_utc(F.lit(cutoff))
    store = S.upsert_store(env.where(F.col("ingested_at") < t))
    return S.new_records(store, env.where(F.col("ingested_at") >= t))


def main_sleeps(spark: SparkSession, folder: str) -> DataFrame:
    """The main sleep of each cycle among the newest sleep versions: subject_id, cycle_key, sleep_id."""
    sleeps = D.history_versions(read_landings(spark, folder)).sleeps
    return D.main_sleep_by_cycle(sleeps).select(
        "subject_id", F.col("cycle_id").alias("cycle_key"), F.col("sk.sleep_id").alias("sleep_id")
    )


def keyless_recovery_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and date, the keyless recovery created last: batch_id, pos, created_at."""
    rec = R.project_recovery(R.distinct_landings(read_landings(spark, folder).recovery))
    return D.latest_recovery_per_date(rec).select(
        "subject_id", "date", "rl.batch_id", "rl.pos", "rl.created_at"
    )
