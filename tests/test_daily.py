"""Daily table: the one-day example, key and date fallbacks, collapse and workout totals."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.builders import landing, landings
from vitals.operators import daily as D
from vitals.operators.records import cycle_key
from vitals.plans.daily import daily_from_landings


def cycle(id="c1", start="2025-12-01T06:00:00Z", end="2025-12-02T06:00:00Z", updated="2025-12-02T07:00:00Z", strain=10.5, **kw):
    kw.setdefault("score", {"strain": strain, "kilojoule": 1200.0, "average_heart_rate": 130.0, "max_heart_rate": 175.0})
    return landing(id=id, start=start, end=end, updated_at=updated, timezone_offset="-06:00", score_state="SCORED", **kw)


def one_day(spark):
    """A made-up Wednesday with a main sleep and a nap, two workouts, and a third one the day before."""
    hour = lambda h: int(h * 3_600_000)
    stages = {"in_bed": 7.5, "awake": 0.75, "light_sleep": 3.5, "slow_wave_sleep": 1.5, "rem_sleep": 1.75}
    night = {"respiratory_rate": 14.25, "sleep_efficiency_percentage": 90.0, "stage_summary": {f"total_{k}_time_milli": hour(v) for k, v in stages.items()}}
    session = lambda id, start, end, strain, kj, avg, top: landing(
        id=id, start=start, end=end, score={"strain": strain, "kilojoule": kj, "average_heart_rate": avg, "max_heart_rate": top}
    )
    return landings(
        spark,
        cycle=[cycle("day", "2025-12-03T04:10:00Z", "2025-12-04T03:30:00Z", strain=13.25)],
        recovery=[landing(cycle_id="day", sleep_id="night", score={"recovery_score": 41.0, "hrv_rmssd_milli": 63.9, "resting_heart_rate": 48.0, "user_calibrating": True})],
        sleep=[
            landing(id="nap", cycle_id="day", start="2025-12-03T15:00:00Z", end="2025-12-03T15:40:00Z", nap=True, score={"respiratory_rate": 11.0}),
            landing(id="night", cycle_id="day", start="2025-12-02T20:00:00Z", end="2025-12-03T03:30:00Z", nap=False, score=night),
        ],
        workout=[
            session("swim", "2025-12-03T06:00:00Z", "2025-12-03T06:30:00Z", 4.5, 800.0, 120.0, 150.0),
            session("ride", "2025-12-03T17:00:00Z", "2025-12-03T17:50:00Z", 6.25, 1400.5, 140.0, 181.0),
            session("late", "2025-12-02T23:50:00Z", "2025-12-03T00:20:00Z", 9.0, 500.0, 160.0, 190.0),
        ],
    )


def test_one_day_end_to_end(spark):
    (day,) = (r.asDict() for r in daily_from_landings(one_day(spark)).collect())
    want = {
        "recovery_score": 41.0, "hrv_rmssd_milli": 63.9, "resting_hr": 48.0, "spo2_pct": None, "score_user_calibrating": True,
        "resp_rate": 14.25, "sleep_eff_pct": 90.0, "sleep_perf_pct": None, "sleep_asleep_hours_est": 6.75, "cycle_strain": 13.25,
        "workout_count": 2, "workout_minutes": 80.0, "workout_strain_sum": 10.75, "workout_kj_sum": 2200.5,
        "workout_avg_hr_mean": 130.0, "workout_max_hr_max": 181.0,
    }
    assert str(day["date"]) == "2025-12-03"
    assert {k: float(day[k]) if isinstance(day[k], float) else day[k] for k in want} == pytest.approx(want)


def test_stage_hours(spark):
    v = D.history_versions(one_day(spark))
    facts = D.cycle_facts(v.cycles, v.sleeps, v.recoveries).first()
    got = [facts[f"stage_total_{s}_time_hours"] for s in ("in_bed", "awake", "light_sleep", "slow_wave_sleep", "rem_sleep")]
    assert got == pytest.approx([7.5, 0.75, 3.5, 1.5, 1.75])


def test_two_cycles_one_workout_first_cycle_without_recovery(spark):
    ls = landings(
        spark,
        cycle=[cycle(id="c1", start="2025-12-01T01:00:00Z", pos=0), cycle(id="c2", start="2025-12-01T09:00:00Z", pos=1)],
        recovery=[landing(cycle_id="c2", score={"recovery_score": 60.0})],
        workout=[landing(id="w1", start="2025-12-01T12:00:00Z", end="2025-12-01T13:00:00Z", score={"strain": 5.0})],
    )
    rows = daily_from_landings(ls).collect()
    assert len(rows) == 1
    assert rows[0]["workout_count"] == 1
    assert rows[0]["recovery_score"] == 60.0


def test_no_cycles_gives_empty_full_schema(spark):
    ls = landings(spark, workout=[landing(id="w1", start="2025-12-01T12:00:00Z")])
    out = daily_from_landings(ls)
    assert out.columns == list(D.DAILY_COLUMNS)
    assert out.count() == 0


def test_missing_score_keeps_row_with_null_metrics(spark):
    ls = landings(spark, cycle=[cycle(score=None)])
    r = daily_from_landings(ls).first()
    assert r["cycle_strain"] is None and r["workout_count"] == 0


def test_main_sleep_before_nap_and_lone_nap(spark):
    ls = landings(
        spark,
        sleep=[
            landing(id="main", cycle_id="c1", start="2025-12-01T22:00:00Z", nap=False, pos=0),
            landing(id="nap", cycle_id="c1", start="2025-12-02T13:00:00Z", nap=True, pos=1),
            landing(id="lone", cycle_id="c2", start="2025-12-02T13:00:00Z", nap=True, pos=2),
        ],
    )
    v = D.history_versions(ls)
    got = {r["cycle_id"]: r["sk"]["sleep_id"] for r in D.main_sleep_by_cycle(v.sleeps).collect()}
    assert got == {"c1": "main", "c2": "lone"}


def test_cycle_key_aliases_per_row(spark):
    ls = landings(
        spark,
        sleep=[
            landing(id="a", cycle_id="c1", cycle={"id": "other"}, start="2025-12-01T22:00:00Z", pos=0),
            landing(id="b", cycle={"id": "c2"}, start="2025-12-01T22:00:00Z", pos=1),
            landing(id="c", start="2025-12-01T22:00:00Z", pos=2),
        ],
    )
    got = {r["id"]: r["k"] for r in ls.sleep.select("id", cycle_key(ls.sleep).alias("k")).collect()}
    assert got == {"a": "c1", "b": "c2", "c": None}


def test_keyless_sleep_joins_by_date_only_without_key_match(spark):
    ls = landings(
        spark,
        cycle=[cycle(id="c1", pos=0), cycle(id="c2", start="2025-12-03T06:00:00Z", pos=1)],
        sleep=[
            landing(id="keyed", cycle_id="c1", start="2025-12-01T22:00:00Z", nap=False, score={"respiratory_rate": 1.0}, pos=0),
            landing(id="free1", start="2025-12-01T23:00:00Z", nap=False, score={"respiratory_rate": 2.0}, pos=1),
            landing(id="free3", start="2025-12-03T02:00:00Z", nap=False, score={"respiratory_rate": 3.0}, pos=2),
        ],
    )
    v = D.history_versions(ls)
    got = {r["cycle_id"]: r["sleep_id"] for r in D.cycle_facts(v.cycles, v.sleeps, v.recoveries).collect()}
    assert got == {"c1": "keyed", "c2": "free3"}


def test_newest_version_wins_and_copies_collapse(spark):
    ls = landings(
        spark,
        cycle=[
            cycle(strain=1.0, updated="2025-12-02T07:00:00Z", batch="b1", minutes=0),
            cycle(strain=1.0, updated="2025-12-02T07:00:00Z", batch="b1", minutes=0),
            cycle(strain=2.0, updated="2025-12-03T07:00:00Z", batch="b2", minutes=10),
            cycle(strain=3.0, updated="2025-12-01T07:00:00Z", batch="b3", minutes=20),
            cycle(strain=4.0, updated="", batch="b4", minutes=30),
        ],
    )
    rows = daily_from_landings(ls).collect()
    assert len(rows) == 1 and rows[0]["cycle_strain"] == 2.0


def test_subjects_are_independent(spark):
    a = landings(spark, cycle=[cycle(subject="a")])
    both = landings(spark, cycle=[cycle(subject="a"), cycle(subject="b", strain=99.0, batch="x")])
    only_a = [r.asDict() for r in daily_from_landings(a).collect()]
    from_both = [r.asDict() for r in daily_from_landings(both).where(F.col("subject_id") == "a").collect()]
    assert only_a == from_both


def test_range_bounds_are_half_open(spark):
    ls = landings(
        spark,
        cycle=[cycle(id="in", start="2025-12-01T00:00:00Z", pos=0), cycle(id="out", start="2025-12-02T00:00:00Z", pos=1)],
    )
    rows = daily_from_landings(ls, "2025-12-01T00:00:00Z", "2025-12-02T00:00:00Z").collect()
    assert [str(r["date"]) for r in rows] == ["2025-12-01"]


def busy_dates(spark, seed=5):
    """Made-up cycles, many on each of two dates, of which some have no recovery, sleep or metric of their own."""
    rng = random.Random(seed)
    some = lambda *names: {n: float(rng.randrange(1, 99)) for n in names if rng.random() < 0.4}
    cycles, recoveries, sleeps = [], [], []
    for subject in ("a", "b", "c", "d"):
        for day in ("2025-12-01", "2025-12-02"):
            for k in range(rng.randrange(1, 9)):
                id, at = f"{subject}{day[-1]}{k}", f"{day}T0{rng.randrange(4)}:00:00Z"
                cycles.append(cycle(id, at, subject=subject, score=some("strain", "kilojoule", "average_heart_rate"), pos=len(cycles)))
                if rng.random() < 0.5:
                    recoveries.append(landing(subject, cycle_id=id, score=some("recovery_score", "hrv_rmssd_milli", "spo2_percentage"), pos=len(recoveries)))
                if rng.random() < 0.5:
                    sleeps.append(landing(subject, id=f"s{id}", cycle_id=id, start=at, nap=False, score=some("respiratory_rate", "sleep_efficiency_percentage"), pos=len(sleeps)))
            if rng.random() < 0.7:
                recoveries.append(landing(subject, created_at=f"{day}T09:00:00Z", score=some("recovery_score", "hrv_rmssd_milli", "spo2_percentage"), pos=len(recoveries)))
                sleeps.append(landing(subject, id=f"f{subject}{day}", start=f"{day}T05:00:00Z", nap=False, score=some("respiratory_rate", "sleep_efficiency_percentage"), pos=len(sleeps)))
    return D.history_versions(landings(spark, cycle=cycles, recovery=recoveries, sleep=sleeps))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_collapse_takes_first_value_in_cycle_order(spark, seed):
    v = busy_dates(spark, seed)
    want = {}
    for r in sorted(D.cycle_facts(v.cycles, v.sleeps, v.recoveries).collect(), key=lambda r: (r["cycle_start"], r["cycle_id"])):
        day = want.setdefault((r["subject_id"], r["date"]), dict.fromkeys(D.COLLAPSE_METRICS))
        day.update({c: r[c] for c in D.COLLAPSE_METRICS if day[c] is None})
    got = D.collapse_daily(v.cycles, v.sleeps, v.recoveries).collect()
    assert len(got) == len(want)
    assert {(r["subject_id"], r["date"]): {c: r[c] for c in D.COLLAPSE_METRICS} for r in got} == want


def test_cycles_are_collapsed_before_they_move_by_date(spark):
    v = busy_dates(spark)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = D.build_daily(v)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = [plan[i + 1 : i + 3] for i, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(subject_id#\d+, (date#\d+|_groupingexpression#\d+),", line)]
    assert len(moved) >= 4
    assert all(any("Aggregate(" in line and "partial_" in line for line in below) for below in moved), moved
