"""Properties checked against brute-force versions on generated input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import T0, landings
from tests.conftest import data_dir
from vitals.functions.times import parse_utc
from vitals.plans.daily import daily_from_landings
from vitals.sources.tables import read_landings

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# An update time as minutes after a base instant, or unknown (None) or empty text.
times = st.one_of(st.none(), st.just(""), st.integers(min_value=0, max_value=5))
landing_rows = st.lists(st.tuples(st.sampled_from(["k1", "k2"]), times), min_size=1, max_size=8)


def text_of(t):
    if t is None or t == "":
        return t
    return (T0 + dt.timedelta(minutes=t)).strftime("%Y-%m-%dT%H:%M:%SZ")


def sequential_store(rows):
    """Apply landings one by one with the store's rule (the brute-force form)."""
    state = {}
    for i, (key, t) in enumerate(rows):
        u = None if t in (None, "") else t
        if key not in state:
            state[key] = (u, i)
            continue
        stored_u, _ = state[key]
        if u is not None and stored_u is not None and u < stored_u:
            continue
        state[key] = (u if u is not None else stored_u, i)
    return state


instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60).map(lambda m: m - m % 15)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(instants, offsets, st.booleans()), min_size=1, max_size=50))
def test_parse_matches_python(spark, items):
    rows, want = [], []
    for t, off, frac in items:
        t = t.replace(microsecond=(t.microsecond // 1000) * 1000 if frac else 0)
        local = t + dt.timedelta(minutes=off)
        sign = "+" if off >= 0 else "-"
        zone = f"{sign}{abs(off) // 60:02d}:{abs(off) % 60:02d}"
        body = local.strftime("%Y-%m-%dT%H:%M:%S") + (f".{local.microsecond // 1000:03d}" if frac else "")
        rows.append((body + zone,))
        want.append(t)
    got = [r["t"] for r in spark.createDataFrame(rows, "s string").select(parse_utc("s").alias("t")).collect()]
    assert got == want


def test_input_partitioning_does_not_matter(spark):
    base = read_landings(spark, data_dir("sf0.001"))
    shuffled = base.map(lambda k, df: df.repartition(7).sortWithinPartitions(F.col("pos").desc(), F.col("batch_id").desc()))
    a = daily_from_landings(base)
    b = daily_from_landings(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
