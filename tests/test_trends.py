"""Trend report: look-back, rolling baselines, flags, weekly rollup and presentations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitals.operators import trends as T
from vitals.operators.daily import DAILY_COLUMNS, daily_type


def daily_rows(spark, rows):
    schema = ", ".join(f"{c} {daily_type(c)}" for c in DAILY_COLUMNS)
    full = [tuple(r.get(c) for c in DAILY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schema)


def day(i, **kw):
    return {"subject_id": "s", "date": dt.date(2025, 1, 1) + dt.timedelta(days=i), "workout_count": 0, **kw}


def test_rolling_mean_needs_minimum_values(spark):
    values = [1.0, None, 2.0, 3.0, None]
    df = daily_rows(spark, [day(i, hrv_rmssd_milli=v) for i, v in enumerate(values)])
    got = [r["m"] for r in df.select("date", T.rolling_mean("hrv_rmssd_milli", 7, 3).alias("m")).orderBy("date").collect()]
    assert got == [None, None, None, 2.0, 2.0]


def test_lookback_keeps_91_dates(spark):
    df = daily_rows(spark, [day(i) for i in range(100)])
    assert T.filter_lookback(df).count() == 91


def test_flags_at_thresholds_and_missing(spark):
    df = daily_rows(spark, [
        day(0, sleep_asleep_hours_est=6.5, cycle_strain=14.0),
        day(1, sleep_asleep_hours_est=6.49, cycle_strain=13.9),
        day(2, sleep_asleep_hours_est=None, cycle_strain=float("nan")),
    ])
    out = T.threshold_flags(T.rolling_baselines(df).withColumn("cycle_strain", F.nanvl("cycle_strain", F.lit(None).cast("double"))))
    got = [(r["flag_low_sleep"], r["flag_high_strain"], r["flag_low_hrv"]) for r in out.orderBy("date").collect()]
    assert got == [(False, True, False), (True, False, False), (False, False, False)]


def test_fatigue_levels(spark):
    df = spark.createDataFrame([(True, True, False), (True, False, False), (False, False, False)],
                               "flag_low_hrv boolean, flag_high_rhr boolean, flag_low_sleep boolean")
    got = [(r["flag_fatigue_yellow"], r["flag_fatigue_red"]) for r in T.fatigue_levels(df).collect()]
    assert got == [(True, True), (True, False), (False, False)]


def test_week_with_only_null_strain_sums_zero(spark):
    df = daily_rows(spark, [day(i, cycle_strain=None) for i in range(3)])
    w = T.weekly_rollup(T.report_days(df)).collect()
    assert all(r["sum_cycle_strain"] == 0.0 for r in w)


def test_zero_baseline_gives_null_percentage(spark):
    df = daily_rows(spark, [day(i, cycle_strain=0.0) for i in range(6)])
    out = T.baseline_deviation(T.rolling_baselines(df)).orderBy(F.col("date").desc()).first()
    assert out["cycle_strain_14d_avg"] == 0.0
    assert out["cycle_strain_pct_vs_14d"] is None and out["cycle_strain_delta_vs_14d"] == 0.0


def test_week_over_week_needs_two_weeks(spark):
    one = T.weekly_rollup(T.report_days(daily_rows(spark, [day(i) for i in range(3)])))
    assert T.week_over_week(one).count() == 0
    two = T.weekly_rollup(T.report_days(daily_rows(spark, [day(i, cycle_strain=float(i)) for i in range(10)])))
    rows = {r["metric"]: r for r in T.week_over_week(two).collect()}
    assert len(rows) == 17
    assert rows["sum_cycle_strain"]["delta"] == rows["sum_cycle_strain"]["this_week"] - rows["sum_cycle_strain"]["last_week"]


def test_summary_text(spark):
    weekly = T.weekly_rollup(T.report_days(daily_rows(spark, [day(i, recovery_score=50.25, sleep_asleep_hours_est=7.125) for i in range(3)])))
    text = T.weekly_summary_text(weekly).first()["text"].split("\n")
    assert text[0].startswith("Week: ")
    assert text[1] == "- Avg recovery: 50.2"
    assert text[4] == "- Avg sleep (hours est): 7.12"
    assert text[2] == "- Avg HRV (RMSSD milli): nan"
    assert len(text) == 10
