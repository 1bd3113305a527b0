"""Coverage, percentiles, join sizes and restated values against plain versions. Windows and values are made up for the tests."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tests.builders import T0
from tests.conftest import data_dir
from vitals.functions.times import parse_utc
from vitals.operators import cohort, coverage
from vitals.operators.daily import DAILY_COLUMNS, daily_type
from vitals.operators.records import distinct_landings
from vitals.plans import reviews
from vitals.plans.reference_sql import load
from vitals.sources.tables import read_landings


def test_repairs_equal_a_timeline(spark):
    r, rows, want = random.Random(6), [], set()
    hour = lambda h: T0 + dt.timedelta(hours=h)
    for subject in range(60):
        spans = [(a, a + r.randrange(1, 30), r.random() < 0.6) for a in (r.randrange(100) for _ in range(r.randrange(1, 9)))]
        rows += [(str(subject), hour(a), hour(b), done) for a, b, done in spans]
        first, last = min(a for a, _, _ in spans), max(b for _, b, _ in spans)
        free = [h for h in range(first, last) if not any(a <= h < b for a, b, done in spans if done)]
        for start in [h for h in free if h - 1 not in free]:
            end = next(h for h in range(start, last + 1) if h not in free)
            want |= {(str(subject), hour(start), hour(end), hour(a), hour(min(a + 24, end))) for a in range(start, end, 24)}
    windows = spark.createDataFrame(rows, "subject_id string, window_start timestamp, window_end timestamp, complete boolean")
    got = coverage.repair_windows(coverage.gaps(windows)).collect()
    assert len(want) > 60 and len(got) == len(want) and {tuple(x) for x in got} == want


def test_percentiles_equal_sorting(spark):
    r = random.Random(7)
    groups = {g: [float(r.choice([0, r.randrange(5), r.random()])) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 7), ("d", 900))}
    rows = [(g, str(k), v) for g, values in groups.items() for k, v in enumerate(values)]
    found = cohort.spread(spark.createDataFrame(rows, "g string, who string, value double").repartition(4), ["g"], "who").collect()
    assert {x.g: x.subjects for x in found} == {g: len(v) for g, v in groups.items()}
    for x in found:
        assert np.allclose([x["mean"], x.p10, x.median, x.p90], [np.mean(groups[x.g]), *np.percentile(groups[x.g], [10, 50, 90])])


def test_old_workout_totals_equal_the_real_join(spark):
    folder = data_dir("sf0.001")
    landings = read_landings(spark, folder).map(lambda _, df: distinct_landings(df))
    dated = lambda df: df.withColumn("date", parse_utc("start").cast("date")).filter("date IS NOT NULL")
    recoveries = landings.recovery.select("subject_id", F.col("cycle_id").alias("id"))
    joined = dated(landings.cycle).select("subject_id", "date", "id").join(recoveries, ["subject_id", "id"], "left")
    workouts = joined.join(dated(landings.workout).select("subject_id", "date", F.lit(1).alias("one"), F.nanvl("strain", F.lit(None)).alias("s")), ["subject_id", "date"], "left")
    rows = {(x.subject_id, x.date): x.n for x in joined.groupBy("subject_id", "date").agg(F.count("*").alias("n")).collect()}
    totals = {(x.subject_id, x.date): (x.n, x.s) for x in workouts.groupBy("subject_id", "date").agg(F.count("one").alias("n"), F.sum("s").alias("s")).collect()}
    got = reviews.multiplied_workout_totals(spark, folder).collect()
    assert {(x.subject_id, x.date): x.joined_rows for x in got} == rows
    assert {(x.subject_id, x.date): x.old_workout_count for x in got} == {k: n for k, (n, _) in totals.items()}
    known = {x.subject_id for x in landings.workout.filter("strain IS NOT NULL AND NOT isnan(strain)").select("subject_id").distinct().collect()}
    for x in got:
        n, strain = totals[x.subject_id, x.date]
        assert np.isclose(x.old_workout_strain_sum, (strain or 0) if x.subject_id in known else n)
