"""Trend report over the daily table: look-back, baselines, flags and weekly rollups.

All windows are partitioned by subject and ordered by date.  The daily table
holds at most one row per subject and date, so a subject's window partition is
bounded by the length of its history, not by how much it records per day: a
hot subject with many devices still has one row per date here.  The
look-back cut, every rolling frame and the weekly aggregate share that one
partitioning, so the report costs one shuffle after the daily table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals.functions.numbers import fixed_text
from vitals.functions.times import week_end, week_label, week_start

BASELINE_METRICS = ("hrv_rmssd_milli", "resting_hr", "sleep_asleep_hours_est", "cycle_strain", "recovery_score")
# Rolling window lengths in rows, with the minimum count of values each needs.
BASELINE_WINDOWS = ((7, 3), (14, 5), (30, 10))

LOW_HRV_RATIO = 0.9
HIGH_RHR_MARGIN = 3.0
LOW_SLEEP_HOURS = 6.5
HIGH_STRAIN = 14.0

FLAG_COLUMNS = (
    "flag_low_hrv",
    "flag_high_rhr",
    "flag_low_sleep",
    "flag_high_strain",
    "flag_fatigue_red",
    "flag_fatigue_yellow",
)

WEEKLY_MEANS = (
    ("avg_recovery", "recovery_score"),
    ("avg_hrv_rmssd_milli", "hrv_rmssd_milli"),
    ("avg_resting_hr", "resting_hr"),
    ("avg_sleep_hours", "sleep_asleep_hours_est"),
    ("avg_resp_rate", "resp_rate"),
)
WEEKLY_SUMS = (
    ("sum_cycle_strain", "cycle_strain"),
    ("sum_cycle_kj", "cycle_kilojoule"),
    ("sum_workout_count", "workout_count"),
    ("sum_workout_minutes", "workout_minutes"),
    ("sum_workout_strain", "workout_strain_sum"),
    ("sum_workout_kj", "workout_kj_sum"),
)
WEEKLY_COUNTS = (
    "flag_fatigue_red",
    "flag_fatigue_yellow",
    "flag_high_strain",
    "flag_low_sleep",
    "flag_low_hrv",
    "flag_high_rhr",
)
WEEK_COLUMNS = ("week", "week_start", "week_end")
WEEKLY_COLUMNS = (
    "subject_id",
    *WEEK_COLUMNS,
    *[a for a, _ in WEEKLY_MEANS],
    *[a for a, _ in WEEKLY_SUMS],
    *WEEKLY_COUNTS,
)
ALERT_COLUMNS = (
    "subject_id",
    "date",
    "recovery_score",
    "hrv_rmssd_milli",
    "resting_hr",
    "sleep_asleep_hours_est",
    "cycle_strain",
    *FLAG_COLUMNS,
)


def _by_subject() -> Window:
    return Window.partitionBy("subject_id")


def _by_date() -> Window:
    return Window.partitionBy("subject_id").orderBy("date")


def filter_lookback(daily: DataFrame, days_back: int = 90) -> DataFrame:
    """Each subject's rows from its latest date minus ``days_back`` days through its latest date."""
    latest = F.max("date").over(_by_subject())
    return (
        daily.withColumn("_latest", latest)
        .where((F.col("date") >= F.date_sub(F.col("_latest"), days_back)) & (F.col("date") <= F.col("_latest")))
        .drop("_latest")
    )


def lookback_coverage(daily: DataFrame, days_back: int = 90) -> DataFrame:
    """Per subject: look-back bounds, daily rows inside them and days without sleep hours."""
    with_end = daily.withColumn("_end", F.max("date").over(_by_subject()))
    inside = (F.col("date") >= F.date_sub("_end", days_back)) & (F.col("date") <= F.col("_end"))
    return with_end.groupBy("subject_id").agg(
        F.date_sub(F.max("_end"), days_back).alias("window_start"),
        F.max("_end").alias("window_end"),
        F.count_if(inside).alias("rows"),
        F.count_if(inside & F.col("sleep_asleep_hours_est").isNull()).alias("missing_sleep"),
    )


def rolling_mean(c: str, n: int, min_values: int) -> Column:
    """Mean of the last ``n`` rows (current included) once ``min_values`` of them are known."""
    w = _by_date().rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(w) >= min_values, F.avg(c).over(w))


def rolling_baselines(days: DataFrame, metrics=BASELINE_METRICS, windows=BASELINE_WINDOWS) -> DataFrame:
    """``<c>_7d_avg``, ``<c>_14d_avg``, ``<c>_30d_avg`` over rows, not calendar days.

    All frames sit in one ``select`` so Spark evaluates them in one window
    pass over the same sort.
    """
    cols = [rolling_mean(c, n, k).alias(f"{c}_{n}d_avg") for c in metrics for n, k in windows]
    return days.select("*", *cols)


def baseline_deviation(days: DataFrame, metrics=BASELINE_METRICS) -> DataFrame:
    """Difference and percentage of each metric against its 14-row mean; a zero mean gives NULL."""
    cols = []
    for c in metrics:
        base = F.col(f"{c}_14d_avg")
        cols.append((F.col(c) - base).alias(f"{c}_delta_vs_14d"))
        cols.append(((F.try_divide(F.col(c), F.when(base != 0, base)) - 1) * 100).alias(f"{c}_pct_vs_14d"))
    return days.select("*", *cols)


def _flag(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def threshold_flags(
    days: DataFrame,
    low_hrv_ratio: float = LOW_HRV_RATIO,
    high_rhr_margin: float = HIGH_RHR_MARGIN,
    low_sleep_hours: float = LOW_SLEEP_HOURS,
    high_strain: float = HIGH_STRAIN,
) -> DataFrame:
    """Low HRV and high resting HR against the 14-row baseline, short sleep, high strain.

    A comparison with a missing side is false, never NULL.
    """
    return days.select(
        "*",
        _flag(F.col("hrv_rmssd_milli") < F.lit(low_hrv_ratio) * F.col("hrv_rmssd_milli_14d_avg")).alias("flag_low_hrv"),
        _flag(F.col("resting_hr") > F.col("resting_hr_14d_avg") + F.lit(high_rhr_margin)).alias("flag_high_rhr"),
        _flag(F.col("sleep_asleep_hours_est") < F.lit(low_sleep_hours)).alias("flag_low_sleep"),
        _flag(F.col("cycle_strain") >= F.lit(high_strain)).alias("flag_high_strain"),
    )


def fatigue_levels(days: DataFrame) -> DataFrame:
    """Yellow with at least one of low HRV, high resting HR, low sleep; red with two or more."""
    n = sum(F.col(c).cast("int") for c in ("flag_low_hrv", "flag_high_rhr", "flag_low_sleep"))
    return days.select("*", (n >= 2).alias("flag_fatigue_red"), (n >= 1).alias("flag_fatigue_yellow"))


def with_week(days: DataFrame, end_day: str = "Mon") -> DataFrame:
    return days.select(
        "*",
        week_label("date", end_day).alias("week"),
        week_start("date", end_day).alias("week_start"),
        week_end("date", end_day).alias("week_end"),
    )


def report_days(daily: DataFrame, days_back: int = 90) -> DataFrame:
    """Look-back rows with baselines, deviations, flags and week labels.

    The cut comes first, so the first rows of each look-back have no baseline.
    """
    days = filter_lookback(daily, days_back)
    return with_week(fatigue_levels(threshold_flags(baseline_deviation(rolling_baselines(days)))))


def weekly_rollup(days: DataFrame) -> DataFrame:
    """Per subject and week: five means, six sums (0 when all NULL) and six flagged-day counts."""
    aggs = [F.avg(src).alias(name) for name, src in WEEKLY_MEANS]
    aggs += [
        F.coalesce(F.sum(src), F.lit(0).cast("bigint" if src == "workout_count" else "double")).alias(name)
        for name, src in WEEKLY_SUMS
    ]
    aggs += [F.count_if(F.col(c)).alias(c) for c in WEEKLY_COUNTS]
    return days.groupBy("subject_id", *WEEK_COLUMNS).agg(*aggs).select(*WEEKLY_COLUMNS)


def fatigue_alerts(days: DataFrame) -> DataFrame:
    """Days that are yellow-fatigue or high-strain, with key metrics and all flags."""
    return days.where(F.col("flag_fatigue_yellow") | F.col("flag_high_strain")).select(*ALERT_COLUMNS)


def recent_rows(df: DataFrame, n: int, order_col: str = "week_start", rank_name: str = "rank") -> DataFrame:
    """Each subject's last ``n`` rows by ``order_col``, ranked from 1 (latest)."""
    w = Window.partitionBy("subject_id").orderBy(F.col(order_col).desc())
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def order_daily(daily: DataFrame) -> DataFrame:
    """1-based position of each row among its subject's rows by ascending date, NULL dates last."""
    w = Window.partitionBy("subject_id").orderBy(F.col("date").asc_nulls_last())
    return daily.select("subject_id", "date", F.row_number().over(w).cast("bigint").alias("seq"))


def week_over_week(weekly: DataFrame) -> DataFrame:
    """Each subject's last two weeks present, metric by metric, with the change."""
    metrics = [c for c in weekly.columns if c not in ("subject_id", *WEEK_COLUMNS)]
    top = recent_rows(weekly, 2, rank_name="_rank")
    long = top.select("subject_id", "_rank", *[F.col(c).cast("double").alias(c) for c in metrics]).unpivot(
        ["subject_id", "_rank"], metrics, "metric", "value"
    )
    agg = long.groupBy("subject_id", "metric").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("value"))).alias("this_week"),
        F.max(F.when(F.col("_rank") == 2, F.col("value"))).alias("last_week"),
        F.max("_rank").alias("_weeks"),
    )
    return agg.where(F.col("_weeks") == 2).select(
        "subject_id", "metric", "this_week", "last_week", (F.col("this_week") - F.col("last_week")).alias("delta")
    )


SUMMARY_LINES = (
    ("- Avg recovery: ", "avg_recovery", 1),
    ("- Avg HRV (RMSSD milli): ", "avg_hrv_rmssd_milli", 1),
    ("- Avg resting HR: ", "avg_resting_hr", 1),
    ("- Avg sleep (hours est): ", "avg_sleep_hours", 2),
    ("- Total strain: ", "sum_cycle_strain", 1),
    ("- Workouts: ", "sum_workout_count", 0),
    ("- Workout minutes: ", "sum_workout_minutes", 0),
    ("- Red fatigue days: ", "flag_fatigue_red", None),
    ("- Yellow fatigue days: ", "flag_fatigue_yellow", None),
)


def weekly_summary_text(weekly: DataFrame) -> DataFrame:
    """One text per subject for its latest week: a header and nine metric lines."""
    latest = weekly.groupBy("subject_id").agg(F.max_by(F.struct(*weekly.columns), "week_start").alias("w"))
    w = latest.select("subject_id", *[F.col(f"w.{c}").alias(c) for c in weekly.columns if c != "subject_id"])
    parts = [F.concat(F.lit("Week: "), F.col("week"))]
    for label, col, decimals in SUMMARY_LINES:
        value = F.col(col).cast("bigint").cast("string") if decimals is None else fixed_text(col, decimals, "nan")
        parts.append(F.concat(F.lit(label), value))
    return w.select("subject_id", "week", F.concat_ws("\n", *parts).alias("text"))
