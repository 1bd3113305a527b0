"""Jobs over one small folder of tables, all made up for these tests, with the rows they should return worked out by hand."""

import datetime as dt

import pytest

from tests.builders import landing, landings, table
from vitals.plans import daily, records, report

SUBJECT = "ann"
D1, D2, D3 = (dt.date(2025, 9, d) for d in (1, 2, 3))
MIDNIGHT = dt.datetime(2025, 9, 1)
HOUR = 3_600_000


def at(day, hour, minute=0, second=0):
    return dt.datetime(2025, 9, day, hour, minute, second)


def row(batch, pos, **fields):
    return landing(SUBJECT, batch, pos, **fields)


def record_tables():
    strain = lambda x, **more: {"strain": x, **more}
    first = row("cy1", 0, id="c1", start="2025-09-01T05:00:00Z", updated_at="2025-09-02T06:00:00Z", score=strain(15.0, max_heart_rate=float("nan")))
    stages = {"total_in_bed_time_milli": 6 * HOUR, "total_awake_time_milli": HOUR, "total_light_sleep_time_milli": 3 * HOUR,
              "total_slow_wave_sleep_time_milli": HOUR, "total_rem_sleep_time_milli": HOUR, "disturbance_count": 4}
    return {
        "cycle": [first, first, row("cy1", 1, id="c2", start="2025-09-02T05:00:00Z"), row("cy2", 0, id="c3", start="2025-09-03T05:00:00Z", score=strain(3.0))],
        "recovery": [
            row("re1", 0, cycle_id="c1", score={"recovery_score": 80.0}),
            row("re1", 1, created_at="2025-09-02T07:00:00Z", score={"recovery_score": 40.0}),
            row("re1", 2, created_at="2025-09-02T08:00:00Z", score={"recovery_score": 55.0, "resting_heart_rate": 50.0}),
            row("re1", 3, updated_at="2025-09-02T23:00:00Z", score={"recovery_score": 70.0}),
        ],
        "sleep": [
            row("sl1", 0, id="night", cycle_id="c1", start="2025-08-31T22:00:00Z", nap=False, score={"sleep_needed": {"baseline_milli": 7 * HOUR}, "stage_summary": stages}),
            row("sl1", 1, id="nap", start="2025-09-02T15:00:00Z", nap=True, score={"sleep_performance_percentage": 10.0}),
            row("sl1", 2, id="main", start="2025-09-02T01:00:00Z", nap=False, score={"sleep_performance_percentage": 90.0}),
        ],
        "workout": [
            row("wo1", 0, id="early", start="2025-08-31T23:59:59Z"),
            row("wo1", 1, id="run", start="2025-09-01T00:00:00Z", end="2025-09-01T00:30:00Z", score=strain(4.5, kilojoule=300.0, average_heart_rate=120.0, max_heart_rate=150.0)),
            row("wo1", 2, id="lift", start="2025-09-01T10:00:00Z", end="", score={"average_heart_rate": float("nan"), "max_heart_rate": 170.0}),
            row("wo1", 3, id="late", start="2025-10-01T00:00:00Z"),
            row("wo1", 4, id="unknown", start="soon"),
        ],
    }


def requests():
    """A run over two days: the first complete, the second without its recoveries."""
    replies = [(1, "cycle", "cy1", 3), (1, "recovery", "re1", 1), (1, "sleep", "sl1", 2), (1, "workout", "wo1", 0), (2, "cycle", "cy2", 5), (2, "recovery", None, None)]
    return [
        {"request_id": i, "run_id": "fill", "subject_id": SUBJECT, "endpoint": kind, "window_start": at(day, 0), "window_end": at(day + 1, 0), "page_no": 1, "attempt": 1,
         "requested_at": at(5, 0, i), "status_code": 200 if batch else 500, "record_count": count, "batch_id": batch, "error": None if batch else "down"}
        for i, (day, kind, batch, count) in enumerate(replies)
    ]


def events():
    params = '{"since": "2025-09-01T00:00:00Z", "until": "2025-09-03T00:00:00Z", "chunk_hours": 24}'
    event = lambda run, service, name, when, **more: {"run_id": run, "subject_id": SUBJECT, "service": service, "event": name, "at": when, **more}
    return [
        event("fill", "backfill", "start", at(5, 0), params_json=params),
        event("fill", "backfill", "finish", at(5, 0, 2, 30), ok=False, error="one window failed"),
        event("idle", "pull", "start", at(6, 0), params_json="{}"),
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed"))
    for kind, df in landings(spark, **record_tables()).items():
        df.write.parquet(f"{path}/{kind}_records.parquet")
    table(spark, "page_fetches", requests()).write.parquet(f"{path}/page_fetches.parquet")
    table(spark, "run_events", events()).write.parquet(f"{path}/run_events.parquet")
    return path


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_scores_become_columns(spark, folder):
    out = records.flattened_cycle_scores(spark, folder)
    assert "score" not in out.columns
    assert values(out, "batch_id", "pos", "id", "score_strain", "score_max_heart_rate") == [("cy1", 0, "c1", 15.0, None), ("cy1", 1, "c2", None, None), ("cy2", 0, "c3", 3.0, None)]


def test_sleep_objects_become_columns(spark, folder):
    out = records.expanded_sleep_objects(spark, folder)
    assert len(out.columns) == 16
    got = values(out, "id", "sleep_needed_baseline_milli", "stage_total_awake_time_milli", "stage_disturbance_count")
    assert got == [("main", None, None, None), ("nap", None, None, None), ("night", 7 * HOUR, HOUR, 4)]


def test_range_keeps_its_start_and_not_its_end(spark, folder):
    assert values(records.workouts_in_range(spark, folder), "id", "start_ts") == [("lift", at(1, 10)), ("run", MIDNIGHT)]
    assert records.workouts_in_range(spark, folder, None, None).count() == 5


def test_recovery_without_cycle_goes_to_open_cycles_of_its_date(spark, folder):
    want = [("c2", D2, at(2, 8), 55.0, None, 50.0), ("c3", D3, None, None, None, None)]
    assert values(daily.recovery_joined_by_date(spark, folder), "cycle_id", "date", "recovery_created_at", "recovery_score", "hrv_rmssd_milli", "resting_hr") == want


def test_sleep_without_cycle_goes_to_open_cycles_of_its_date(spark, folder):
    want = [("c2", D2, "main", at(2, 1), False, 90.0), ("c3", D3, None, None, None, None)]
    assert values(daily.sleep_joined_by_date(spark, folder), "cycle_id", "date", "sleep_id", "sleep_start", "nap", "sleep_perf_pct") == want


def test_last_created_recovery_of_a_date(spark, folder):
    assert values(records.keyless_recovery_per_date(spark, folder), "subject_id", "date", "batch_id", "pos", "created_at") == [(SUBJECT, D2, "re1", 2, at(2, 8))]


def test_workout_intensity_skips_unknown_values(spark, folder):
    got = values(daily.workout_intensity(spark, folder).where("date = '2025-09-01'"), "minutes_from_bounds", "workout_avg_hr_mean", "workout_max_hr_max")
    assert got == [(30.0, 120.0, 170.0)]


def test_newest_batches_alone_make_the_routine_table(spark, folder):
    got = values(daily.daily_from_latest(spark, folder), "date", "cycle_strain", "recovery_score", "sleep_perf_pct", "workout_count")
    assert got == [(D3, 3.0, None, None, 0)]


def test_alerts_and_recent_weeks(spark, folder):
    assert [tuple(r) for r in report.fatigue_alerts(spark, folder).collect()] == [(SUBJECT, D1, 80.0, None, None, 5.0, 15.0, False, False, True, True, False, True)]
    older, newer = "2025-08-26/2025-09-01", "2025-09-02/2025-09-08"
    assert values(report.recent_weeks(spark, folder), "week", "rank") == [(older, 2), (newer, 1)]
    assert values(report.recent_weeks(spark, folder, 1), "week", "rank") == [(newer, 1)]


def test_missing_kinds_leave_typed_nulls(spark):
    rows = record_tables() | {"recovery": [], "sleep": []}
    out = daily.daily_from_landings(landings(spark, **rows))
    assert dict(out.dtypes)["score_user_calibrating"] == "boolean" and dict(out.dtypes)["resp_rate"] == "double"
    assert values(out, "date", "recovery_score", "sleep_asleep_hours_est", "cycle_strain", "workout_count") == [(D1, None, None, 15.0, 2), (D2, None, None, None, 0), (D3, None, None, 3.0, 0)]
