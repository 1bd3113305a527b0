"""The daily table: one row per subject and UTC date.

Plan shape: each kind is first reduced to one row per join key (a record's
chosen version, a cycle's main sleep, a cycle's recovery), so every join is
one-to-one on the left and nothing multiplies.  The cycle-keyed joins share
the key (subject_id, cycle_id).  Cycles are collapsed before anything moves by
date, so a date with very many cycles costs no more than others; the collapse,
the date-keyed fallbacks and the workout join then share (subject_id, date),
and Spark keeps the partitioning between them instead of shuffling again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.functions.numbers import nan_null
from vitals.functions.times import millis_between, parse_utc, utc_date
from vitals.operators.records import (
    RECOVERY_METRICS,
    STAGES,
    cycle_key,
    field,
    metric,
    project_cycles,
    project_recovery,
    project_sleep,
    sleep_hours,
)

CYCLE_COLUMNS = (
    "subject_id",
    "cycle_id",
    "date",
    "cycle_start",
    "cycle_end",
    "timezone_offset",
    "cycle_score_state",
    "cycle_strain",
    "cycle_kilojoule",
    "cycle_avg_hr",
    "cycle_max_hr",
)
RECOVERY_COLUMNS = ("recovery_record_id", *RECOVERY_METRICS, "score_user_calibrating")
SLEEP_COLUMNS = (
    "sleep_id",
    "sleep_start",
    "sleep_end",
    "nap",
    "sleep_score_state",
    "sleep_perf_pct",
    "sleep_eff_pct",
    "sleep_consistency_pct",
    "resp_rate",
    "sleep_needed_baseline_milli",
    *[f"stage_total_{s}_time_hours" for s in STAGES],
    "sleep_asleep_hours_est",
)
CYCLE_FACT_COLUMNS = (*CYCLE_COLUMNS, *RECOVERY_COLUMNS, *SLEEP_COLUMNS)

COLLAPSE_METRICS = (
    "recovery_score",
    "hrv_rmssd_milli",
    "resting_hr",
    "spo2_pct",
    "skin_temp_c",
    "score_user_calibrating",
    "sleep_perf_pct",
    "sleep_eff_pct",
    "sleep_consistency_pct",
    "resp_rate",
    "sleep_asleep_hours_est",
    "cycle_strain",
    "cycle_kilojoule",
    "cycle_avg_hr",
    "cycle_max_hr",
)
WORKOUT_TOTALS = ("workout_count", "workout_minutes", "workout_strain_sum", "workout_kj_sum")
WORKOUT_COLUMNS = (*WORKOUT_TOTALS, "workout_avg_hr_mean", "workout_max_hr_max")
DAILY_COLUMNS = ("subject_id", "date", *COLLAPSE_METRICS, *WORKOUT_COLUMNS)
DAILY_TYPES = {
    "subject_id": "string",
    "date": "date",
    "score_user_calibrating": "boolean",
    "workout_count": "bigint",
}


def daily_type(name: str) -> str:
    return DAILY_TYPES.get(name, "double")


# ---------------------------------------------------------------- versions


@dataclass(frozen=True)
class KindFacts:
    """Each kind projected to its typed daily columns (one row per landing or per chosen version)."""

    cycles: DataFrame
    sleeps: DataFrame | None
    recoveries: DataFrame | None
    workouts: DataFrame

    def replace(self, **kw) -> "KindFacts":
        d = dict(cycles=self.cycles, sleeps=self.sleeps, recoveries=self.recoveries, workouts=self.workouts)
        d.update(kw)
        return KindFacts(**d)


def project_kinds(landings) -> KindFacts:
    """Every landing projected to the typed columns the daily build reads.

    Projecting before choosing versions keeps the shuffled rows narrow and
    lets the Parquet scan skip nested fields nobody reads.
    """
    return KindFacts(
        cycles=project_cycles(landings.cycle),
        sleeps=sleep_facts(landings.sleep),
        recoveries=project_recovery(landings.recovery),
        workouts=project_workouts(landings.workout),
    )


def pick_version(df: DataFrame, key, order: Column, keep_null_keys: bool = False) -> DataFrame:
    """One row per (subject, key): the row with the greatest ``order``.

    Rows whose key is NULL drop, unless ``keep_null_keys``: then each distinct
    landing (batch_id, pos) of them stays once.  A grouped ``max_by``
    combines partially before the shuffle, so a hot subject never gathers in
    one task, and exact copies collapse.
    """
    keys = [key] if isinstance(key, str) else list(key)
    row = F.struct(*[F.col(c) for c in df.columns])
    if keep_null_keys:
        missing = F.col(keys[0]).isNull()
        groups = [F.col(k) for k in keys] + [
            F.when(missing, F.col("batch_id")).alias("_b"),
            F.when(missing, F.col("pos")).alias("_p"),
        ]
        src = df
    else:
        groups = [F.col(k) for k in keys]
        src = df.where(F.col(keys[0]).isNotNull())
    return src.groupBy("subject_id", *groups).agg(F.max_by(row, order).alias("_v")).select("_v.*")


def newest_first(time_col: str) -> Column:
    """Version order: greatest known time (unknown last), then the latest landing."""
    t = F.col(time_col)
    return F.struct(t.isNotNull(), t, F.col("landed_at"), F.col("batch_id"), F.col("pos"))


def latest_facts(p: KindFacts) -> KindFacts:
    """The newest version of every record of every kind.

    Recovery rows without a cycle key have no record key; they are kept once
    per distinct landing so the date fallback can still use them.
    """
    return KindFacts(
        cycles=pick_version(p.cycles, "cycle_id", newest_first("updated_ts")),
        sleeps=pick_version(p.sleeps, "sleep_id", newest_first("updated_ts")),
        recoveries=pick_version(p.recoveries, "recovery_record_id", newest_first("updated_at"), keep_null_keys=True),
        workouts=pick_version(p.workouts, "workout_id", newest_first("updated_ts")),
    )


def history_versions(landings) -> KindFacts:
    return latest_facts(project_kinds(landings))


def restrict_to_range(facts: KindFacts, start=None, end=None) -> KindFacts:
    """Keep each kind's rows whose own time lies in ``[start, end)``.

    Cycles, sleeps and workouts use their start, recoveries ``created_at``.
    Unparseable times drop only when a bound is set.
    """
    if start is None and end is None:
        return facts

    def keep(df, col):
        if df is None:
            return None
        t = F.col(col)
        cond = t.isNotNull()
        if start is not None:
            cond = cond & (t >= parse_utc(F.lit(start)))
        if end is not None:
            cond = cond & (t < parse_utc(F.lit(end)))
        return df.where(cond)

    return KindFacts(
        cycles=keep(facts.cycles, "cycle_start"),
        sleeps=keep(facts.sleeps, "sleep_start"),
        recoveries=keep(facts.recoveries, "created_at"),
        workouts=keep(facts.workouts, "start_ts"),
    )


# ------------------------------------------------------------ recovery side


def _recovery_struct(r: DataFrame, keyless: bool) -> Column:
    rid = F.lit(None).cast("string") if keyless else F.col("recovery_record_id")
    return F.struct(rid.alias("recovery_record_id"), *[F.col(c) for c in RECOVERY_COLUMNS[1:]])


def recovery_by_cycle(recoveries: DataFrame) -> DataFrame:
    """One recovery per (subject, cycle key): greatest update time, unknown last, then greatest key."""
    r = recoveries.where(F.col("cycle_key").isNotNull())
    order = F.struct(
        F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("recovery_record_id")
    )
    return r.groupBy("subject_id", F.col("cycle_key").alias("cycle_id")).agg(
        F.max_by(_recovery_struct(r, False), order).alias("rk")
    )


def keyless_recoveries(recoveries: DataFrame) -> DataFrame:
    """Recoveries without a cycle key, dated by created_at, else updated_at."""
    r = recoveries.where(F.col("cycle_key").isNull())
    return r.withColumn("date", utc_date(F.coalesce("created_at", "updated_at"))).where(
        F.col("date").isNotNull()
    )


def latest_recovery_per_date(recoveries: DataFrame) -> DataFrame:
    """Among keyless recoveries, the one created last on each subject and date."""
    r = keyless_recoveries(recoveries)
    order = F.struct(
        F.col("created_at").isNotNull(), F.col("created_at"), *[F.col(c) for c in ("landed_at", "batch_id", "pos")]
    )
    pick = F.struct(
        "batch_id", "pos", "created_at", *[F.col(c) for c in RECOVERY_COLUMNS[1:]]
    )
    return r.groupBy("subject_id", "date").agg(F.max_by(pick, order).alias("rl"))


# --------------------------------------------------------------- sleep side


def sleep_facts(sleeps: DataFrame) -> DataFrame:
    return sleep_hours(project_sleep(sleeps, all_stages=True))


def main_sleep_order() -> Column:
    """Main sleep before nap before unknown; latest start, unknown last; greatest id."""
    nap_rank = F.when(F.col("nap") == F.lit(False), 2).when(F.col("nap") == F.lit(True), 1).otherwise(0)
    return F.struct(nap_rank, F.col("sleep_start").isNotNull(), F.col("sleep_start"), F.col("sleep_id"))


def _sleep_struct() -> Column:
    return F.struct(*[F.col(c) for c in SLEEP_COLUMNS])


def main_sleep_by_cycle(sleeps: DataFrame) -> DataFrame:
    s = sleeps.where(F.col("cycle_key").isNotNull())
    return s.groupBy("subject_id", F.col("cycle_key").alias("cycle_id")).agg(
        F.max_by(_sleep_struct(), main_sleep_order()).alias("sk")
    )


def keyless_sleeps(sleeps: DataFrame) -> DataFrame:
    """Sleeps without a cycle key, dated by start, else end."""
    s = sleeps.where(F.col("cycle_key").isNull())
    return s.withColumn("date", utc_date(F.coalesce("sleep_start", "sleep_end"))).where(
        F.col("date").isNotNull()
    )


def main_sleep_by_date(sleeps: DataFrame) -> DataFrame:
    s = keyless_sleeps(sleeps)
    return s.groupBy("subject_id", "date").agg(F.max_by(_sleep_struct(), main_sleep_order()).alias("sl"))


# -------------------------------------------------------------- cycle facts


def cycle_base(cycles: DataFrame) -> DataFrame:
    return cycles.where(F.col("cycle_start").isNotNull()).select(*CYCLE_COLUMNS)


def matched_cycles(cycles: DataFrame, sleeps: DataFrame | None, recoveries: DataFrame | None) -> DataFrame:
    """Each cycle with the recovery (``rk``) and main sleep (``sk``) that name it, null without one."""
    out = cycle_base(cycles)
    if recoveries is not None:
        out = out.join(recovery_by_cycle(recoveries), ["subject_id", "cycle_id"], "left")
    if sleeps is not None:
        out = out.join(main_sleep_by_cycle(sleeps), ["subject_id", "cycle_id"], "left")
    return out


def date_fallbacks(sleeps: DataFrame | None, recoveries: DataFrame | None) -> list[DataFrame]:
    """Per subject and date, the recovery (``rl``) and the main sleep (``sl``) that name no cycle."""
    found = [] if recoveries is None else [latest_recovery_per_date(recoveries)]
    return found if sleeps is None else [*found, main_sleep_by_date(sleeps)]


def cycle_facts(cycles: DataFrame, sleeps: DataFrame | None, recoveries: DataFrame | None) -> DataFrame:
    """Wide cycle-grain table: each cycle with its recovery and its main sleep.

    A key match wins; only cycles without one take the date fallback.  Every
    cycle gives exactly one row.  Missing inputs give typed NULL columns.
    Both fallbacks come in one join, which adaptive execution can split where
    a date holds very many cycles.
    """
    out = matched_cycles(cycles, sleeps, recoveries)
    fallbacks = date_fallbacks(sleeps, recoveries)
    if fallbacks:
        out = out.join(reduce(lambda a, b: a.join(b, ["subject_id", "date"], "full"), fallbacks), ["subject_id", "date"], "left")

    typed = {c: "string" for c in ("recovery_record_id", "sleep_id", "sleep_score_state")}
    typed.update({"score_user_calibrating": "boolean", "nap": "boolean", "sleep_needed_baseline_milli": "bigint"})
    typed.update({"sleep_start": "timestamp", "sleep_end": "timestamp"})

    def pick(keyed: str, dated: str, name: str, present: bool) -> Column:
        if not present:
            return F.lit(None).cast(typed.get(name, "double")).alias(name)
        if name == "recovery_record_id":
            return F.col(f"{keyed}.{name}").alias(name)
        return F.when(F.col(keyed).isNotNull(), F.col(f"{keyed}.{name}")).otherwise(F.col(f"{dated}.{name}")).alias(name)

    return out.select(
        *CYCLE_COLUMNS,
        *[pick("rk", "rl", c, recoveries is not None) for c in RECOVERY_COLUMNS],
        *[pick("sk", "sl", c, sleeps is not None) for c in SLEEP_COLUMNS],
    )


# ------------------------------------------------------------------ collapse


def collapse_daily(cycles: DataFrame, sleeps: DataFrame | None, recoveries: DataFrame | None) -> DataFrame:
    """One row per subject and date: each metric's first non-null value among its ``cycle_facts``.

    Cycle order is (cycle_start, cycle_id).  Nulls are skipped per column, so
    one row can combine values of different cycles.

    Cycles never move by date: each task first cuts its own to one row per
    date, holding every metric's first value with its place in the order, and
    the first place that is open to the date fallback.  The fallbacks join
    those rows, and count where the open place comes before the value's.
    """
    place = F.struct("cycle_start", "cycle_id")
    sides = {}
    if recoveries is not None:
        sides |= {c: ("rk", "rl") for c in RECOVERY_COLUMNS}
    if sleeps is not None:
        sides |= {c: ("sk", "sl") for c in SLEEP_COLUMNS}
    absent = {*RECOVERY_COLUMNS, *SLEEP_COLUMNS} - set(sides)
    kept = [c for c in COLLAPSE_METRICS if c not in absent]

    def first(c: str) -> Column:
        value = F.col(f"{sides[c][0]}.{c}" if c in sides else c)
        return F.min(F.when(value.isNotNull(), F.struct(place.alias("place"), value.alias("value")))).alias(f"_{c}")

    open_places = [F.min(F.when(F.col(keyed).isNull(), place)).alias(f"_open_{dated}") for keyed, dated in sorted(set(sides.values()))]
    days = matched_cycles(cycles, sleeps, recoveries).groupBy("subject_id", "date").agg(*[first(c) for c in kept], *open_places)
    for fallback in date_fallbacks(sleeps, recoveries):
        days = days.join(fallback, ["subject_id", "date"], "left")

    def chosen(c: str) -> Column:
        if c in absent:
            return F.lit(None).cast(daily_type(c)).alias(c)
        value = F.col(f"_{c}.value")
        if c in sides:
            dated = sides[c][1]
            earlier = F.col(f"_{c}").isNull() | (F.col(f"_open_{dated}") < F.col(f"_{c}.place"))
            value = F.when(F.col(f"_open_{dated}").isNotNull() & F.col(f"{dated}.{c}").isNotNull() & earlier, F.col(f"{dated}.{c}")).otherwise(value)
        return value.alias(c)

    return days.select("subject_id", "date", *[chosen(c) for c in COLLAPSE_METRICS])


# ------------------------------------------------------------------ workouts


def project_workouts(workouts: DataFrame) -> DataFrame:
    """Workout landings with per-row strain, energy, duration and heart rates.

    Top-level strain, kilojoule and duration are used when present, else the
    score's values, else (for duration) the time between start and end.
    """
    start = parse_utc(field(workouts, "start", "string"))
    end = parse_utc(field(workouts, "end", "string"))
    return workouts.select(
        *[F.col(c) for c in ("batch_id", "pos", "landed_at") if c in workouts.columns],
        "subject_id",
        field(workouts, "id", "string").alias("workout_id"),
        parse_utc(field(workouts, "updated_at", "string")).alias("updated_ts"),
        utc_date(start).alias("date"),
        start.alias("start_ts"),
        end.alias("end_ts"),
        F.coalesce(metric(workouts, "strain"), metric(workouts, "score.strain")).alias("strain"),
        F.coalesce(metric(workouts, "kilojoule"), metric(workouts, "score.kilojoule")).alias("kj"),
        F.coalesce(field(workouts, "duration_milli", "double"), millis_between(start, end)).alias("ms"),
        metric(workouts, "score.average_heart_rate").alias("avg_hr"),
        metric(workouts, "score.max_heart_rate").alias("max_hr"),
    )


def workout_rows(workouts: DataFrame) -> DataFrame:
    """Projected workouts whose start parses."""
    return workouts.where(F.col("start_ts").isNotNull())


def workout_daily(workouts: DataFrame) -> DataFrame:
    """Per subject and UTC start date: count, strain, energy and minutes, mean and peak heart rate."""
    w = workout_rows(workouts)
    return w.groupBy("subject_id", "date").agg(
        F.count(F.lit(1)).alias("workout_count"),
        (F.coalesce(F.sum("ms"), F.lit(0.0)) / F.lit(60000.0)).alias("workout_minutes"),
        F.coalesce(F.sum("strain"), F.lit(0.0)).alias("workout_strain_sum"),
        F.coalesce(F.sum("kj"), F.lit(0.0)).alias("workout_kj_sum"),
        F.avg("avg_hr").alias("workout_avg_hr_mean"),
        F.max("max_hr").alias("workout_max_hr_max"),
    )


def workout_intensity(workouts: DataFrame) -> DataFrame:
    """Per subject and date: minutes between start and end, mean and peak heart rate."""
    w = workout_rows(workouts)
    micros = F.when(F.col("end_ts").isNotNull(), F.unix_micros("end_ts") - F.unix_micros("start_ts"))
    return w.groupBy("subject_id", "date").agg(
        (F.coalesce(F.sum(micros), F.lit(0)) / F.lit(60_000_000.0)).alias("minutes_from_bounds"),
        F.avg("avg_hr").alias("workout_avg_hr_mean"),
        F.max("max_hr").alias("workout_max_hr_max"),
    )


def join_workouts(daily: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each date's workout totals; dates without workouts get zero totals."""
    joined = daily.join(totals, ["subject_id", "date"], "left")
    fills = {
        "workout_count": F.lit(0).cast("bigint"),
        "workout_minutes": F.lit(0.0),
        "workout_strain_sum": F.lit(0.0),
        "workout_kj_sum": F.lit(0.0),
    }
    cols = []
    for c in DAILY_COLUMNS:
        if c in fills:
            cols.append(F.coalesce(F.col(c), fills[c]).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)



# --------------------------------------------------------------- composition


def build_daily(facts: KindFacts) -> DataFrame:
    """Cycles with their recovery and sleep, collapsed per date, with the date's workouts joined after collapsing."""
    days = collapse_daily(facts.cycles, facts.sleeps, facts.recoveries)
    return join_workouts(days, workout_daily(facts.workouts))
