"""Record-level projections: keys, flattened scores and typed daily columns.

Landed rows keep the vendor's shape (nested ``score`` objects, times as text).
These operators read that shape per row: a missing object or column gives
NULLs, never a dropped row, and each choice (which key alias, which time
column) is made per row so one subject's data cannot change another's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.functions.numbers import ms_to_hours, nan_null
from vitals.functions.times import first_parsed, parse_utc, utc_date

LANDING_ORDER = ("landed_at", "batch_id", "pos")
LANDING_COLUMNS = ("batch_id", "pos", "landed_at")


def distinct_landings(df: DataFrame) -> DataFrame:
    """One row per landing; rows equal in (batch_id, pos) are copies of one landing."""
    return df.dropDuplicates(["batch_id", "pos"])


def landing_order() -> Column:
    return F.struct(*[F.col(c) for c in LANDING_ORDER])


def _field_type(df: DataFrame, path: str):
    dtype = df.schema
    for part in path.split("."):
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype


def has_field(df: DataFrame, path: str) -> bool:
    return _field_type(df, path) is not None


def field(df: DataFrame, path: str, dtype: str | None = None) -> Column:
    """A nested field by dotted path, or a typed NULL when the schema lacks it."""
    if has_field(df, path):
        c = F.col(path)
    else:
        c = F.lit(None)
    return c.cast(dtype) if dtype else c


def metric(df: DataFrame, path: str) -> Column:
    """A double metric with NaN read as NULL."""
    return nan_null(field(df, path, "double"))


def cycle_key(df: DataFrame) -> Column:
    """The cycle a sleep or recovery row names: ``cycle_id``, else ``cycleId``, else ``cycle.id``."""
    candidates = []
    for path in ("cycle_id", "cycleId", "cycle.id"):
        if has_field(df, path):
            candidates.append(F.col(path).cast("string"))
    if not candidates and _field_type(df, "cycle") is not None and not isinstance(
        _field_type(df, "cycle"), T.StructType
    ):
        candidates.append(F.col("cycle").cast("string"))
    return F.coalesce(*candidates) if candidates else F.lit(None).cast("string")


def recovery_key(cycle: Column, sleep_id: Column) -> Column:
    """Recovery records have no id: ``<cycle>:<sleep>``, or the cycle alone without a sleep."""
    return F.when(
        cycle.isNotNull(),
        F.when(sleep_id.isNotNull(), F.concat(cycle, F.lit(":"), sleep_id)).otherwise(cycle),
    )


def record_key(kind: str, df: DataFrame) -> Column:
    """The record id of a landing: ``id`` for cycles, sleeps and workouts; synthesised for recovery."""
    if kind == "recovery":
        return recovery_key(cycle_key(df), field(df, "sleep_id", "string"))
    return field(df, "id", "string")


def with_record_key(kind: str, df: DataFrame) -> DataFrame:
    return df.withColumn("record_id", record_key(kind, df))


def flatten_score(df: DataFrame, column: str = "score", prefix: str = "score_") -> DataFrame:
    """Lift each field ``k`` of a struct column to ``score_k``, one level deep.

    A NULL struct keeps the row with NULL lifted columns; NaN doubles become
    NULL; nested structs stay structs.  A lifted name replaces an existing
    top-level column of the same name.
    """
    dtype = _field_type(df, column)
    if not isinstance(dtype, T.StructType):
        return df.drop(column) if column in df.columns else df
    lifted = []
    for f in dtype.fields:
        c = F.col(f"{column}.{f.name}")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_null(c)
        lifted.append(c.alias(prefix + f.name))
    names = {prefix + f.name for f in dtype.fields}
    kept = [F.col(c) for c in df.columns if c != column and c not in names]
    return df.select(*kept, *lifted)


def expand_struct(df: DataFrame, path: str, prefix: str) -> DataFrame:
    """Replace a struct column (by dotted path) by prefixed flat columns; no-op when absent."""
    dtype = _field_type(df, path)
    if not isinstance(dtype, T.StructType):
        return df
    cols = [F.col(f"{path}.{f.name}").alias(prefix + f.name) for f in dtype.fields]
    top = path.split(".")[0]
    if "." in path:
        return df.select("*", *cols)
    return df.select(*[F.col(c) for c in df.columns if c != top], *cols)


def project_cycles(df: DataFrame) -> DataFrame:
    """Base columns of the daily table from cycle landings."""
    start = parse_utc(field(df, "start", "string"))
    return df.select(
        *[F.col(c) for c in LANDING_COLUMNS if c in df.columns],
        "subject_id",
        field(df, "id", "string").alias("cycle_id"),
        parse_utc(field(df, "updated_at", "string")).alias("updated_ts"),
        utc_date(start).alias("date"),
        start.alias("cycle_start"),
        parse_utc(field(df, "end", "string")).alias("cycle_end"),
        field(df, "timezone_offset", "string").alias("timezone_offset"),
        field(df, "score_state", "string").alias("cycle_score_state"),
        metric(df, "score.strain").alias("cycle_strain"),
        metric(df, "score.kilojoule").alias("cycle_kilojoule"),
        metric(df, "score.average_heart_rate").alias("cycle_avg_hr"),
        metric(df, "score.max_heart_rate").alias("cycle_max_hr"),
    )


RECOVERY_METRICS = ("recovery_score", "hrv_rmssd_milli", "resting_hr", "spo2_pct", "skin_temp_c")


def project_recovery(df: DataFrame) -> DataFrame:
    """Recovery columns under their daily names, with the cycle key and parsed times."""
    k = cycle_key(df)
    sleep_id = field(df, "sleep_id", "string")
    return df.select(
        *[F.col(c) for c in LANDING_COLUMNS if c in df.columns],
        "subject_id",
        k.alias("cycle_key"),
        sleep_id.alias("sleep_id"),
        recovery_key(k, sleep_id).alias("recovery_record_id"),
        parse_utc(field(df, "created_at", "string")).alias("created_at"),
        parse_utc(field(df, "updated_at", "string")).alias("updated_at"),
        metric(df, "score.recovery_score").alias("recovery_score"),
        metric(df, "score.hrv_rmssd_milli").alias("hrv_rmssd_milli"),
        metric(df, "score.resting_heart_rate").alias("resting_hr"),
        metric(df, "score.spo2_percentage").alias("spo2_pct"),
        metric(df, "score.skin_temp_celsius").alias("skin_temp_c"),
        field(df, "score.user_calibrating", "boolean").alias("score_user_calibrating"),
    )


STAGES = ("in_bed", "awake", "light_sleep", "slow_wave_sleep", "rem_sleep")


def project_sleep(df: DataFrame, all_stages: bool = False) -> DataFrame:
    """Sleep columns under their daily names, with bounds, nap flag, state and stage milliseconds."""
    stages = STAGES if all_stages else ("in_bed", "awake")
    extra = []
    if all_stages:
        extra.append(field(df, "score.sleep_needed.baseline_milli", "bigint").alias("sleep_needed_baseline_milli"))
    return df.select(
        *[F.col(c) for c in LANDING_COLUMNS if c in df.columns],
        "subject_id",
        field(df, "id", "string").alias("sleep_id"),
        parse_utc(field(df, "updated_at", "string")).alias("updated_ts"),
        cycle_key(df).alias("cycle_key"),
        parse_utc(field(df, "start", "string")).alias("sleep_start"),
        parse_utc(field(df, "end", "string")).alias("sleep_end"),
        field(df, "nap", "boolean").alias("nap"),
        field(df, "score_state", "string").alias("sleep_score_state"),
        metric(df, "score.sleep_performance_percentage").alias("sleep_perf_pct"),
        metric(df, "score.sleep_efficiency_percentage").alias("sleep_eff_pct"),
        metric(df, "score.sleep_consistency_percentage").alias("sleep_consistency_pct"),
        metric(df, "score.respiratory_rate").alias("resp_rate"),
        *[
            field(df, f"score.stage_summary.total_{s}_time_milli", "bigint").alias(f"stage_total_{s}_time_milli")
            for s in stages
        ],
        *extra,
    )


def sleep_hours(df: DataFrame) -> DataFrame:
    """Stage milliseconds to ``*_hours``; hours asleep = in bed minus awake."""
    out = df
    for s in STAGES:
        src = f"stage_total_{s}_time_milli"
        out = out.withColumn(f"stage_total_{s}_time_hours", ms_to_hours(F.col(src)) if src in df.columns else F.lit(None).cast("double"))
    return out.withColumn(
        "sleep_asleep_hours_est",
        F.col("stage_total_in_bed_time_hours") - F.col("stage_total_awake_time_hours"),
    )


def derive_date(df: DataFrame, candidates) -> Column:
    """UTC date of the first candidate time column that parses, per row."""
    present = [c for c in candidates if has_field(df, c)]
    if not present:
        return F.lit(None).cast("date")
    return utc_date(first_parsed(*[F.col(c).cast("string") for c in present]))


SLEEP_DATE_COLUMNS = ("start", "end")
RECOVERY_DATE_COLUMNS = ("created_at", "updated_at")
