"""The weekly trend report and its presentations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.operators import trends as T
from vitals.plans.daily import daily_from_history


def report_days(spark: SparkSession, folder: str, days_back: int = 90) -> DataFrame:
    return T.report_days(daily_from_history(spark, folder), days_back)


def weekly_report(spark: SparkSession, folder: str, days_back: int = 90) -> DataFrame:
    """Per subject and week: means, load sums and flagged-day counts over the look-back."""
    return T.weekly_rollup(report_days(spark, folder, days_back))


def weekly_rollup(spark: SparkSession, folder: str, days_back: int = 90) -> DataFrame:
    """The weekly aggregate of the look-back rows (the body of the weekly report)."""
    return T.weekly_rollup(report_days(spark, folder, days_back))


def lookback_rows(spark: SparkSession, folder: str, days_back: int = 90) -> DataFrame:
    """Keys of the daily rows inside each subject's look-back."""
    return T.filter_lookback(daily_from_history(spark, folder), days_back).select("subject_id", "date")


def lookback_coverage(spark: SparkSession, folder: str, days_back: int = 90) -> DataFrame:
    """Per subject: look-back bounds, rows inside and days without sleep hours."""
    return T.lookback_coverage(daily_from_history(spark, folder), days_back)


def rolling_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """7-, 14- and 30-row means of five metrics over the look-back rows."""
    days = T.rolling_baselines(T.filter_lookback(daily_from_history(spark, folder)))
    cols = [f"{c}_{n}d_avg" for c in T.BASELINE_METRICS for n, _ in T.BASELINE_WINDOWS]
    return days.select("subject_id", "date", *cols)


def baseline_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Difference and percentage of five metrics against their 14-row means."""
    days = T.baseline_deviation(T.rolling_baselines(T.filter_lookback(daily_from_history(spark, folder))))
    cols = [f"{c}_{k}_vs_14d" for c in T.BASELINE_METRICS for k in ("delta", "pct")]
    return days.select("subject_id", "date", *cols)


def threshold_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Low HRV, high resting HR, short sleep and high strain per look-back day."""
    return report_days(spark, folder).select(
        "subject_id", "date", "flag_low_hrv", "flag_high_rhr", "flag_low_sleep", "flag_high_strain"
    )


def fatigue_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow and red fatigue per look-back day."""
    return report_days(spark, folder).select("subject_id", "date", "flag_fatigue_yellow", "flag_fatigue_red")


def fatigue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Look-back days that are yellow-fatigue or high-strain, with key metrics and flags."""
    return T.fatigue_alerts(report_days(spark, folder))


def week_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct daily date with its Tuesday-to-Monday week."""
    dates = daily_from_history(spark, folder).select("date").distinct()
    return T.with_week(dates)


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's last two weeks compared metric by metric."""
    return T.week_over_week(weekly_report(spark, folder))


def recent_weeks(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Each subject's last ``n`` weeks of the report, ranked from the latest."""
    return T.recent_rows(weekly_report(spark, folder), n).select("subject_id", "week", F.col("rank").cast("int"))


def ordered_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily row's position in its subject's date order."""
    return T.order_daily(daily_from_history(spark, folder))


def weekly_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """One plain-text summary per subject of its latest week."""
    return T.weekly_summary_text(weekly_report(spark, folder))
