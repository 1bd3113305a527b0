import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitals.functions.numbers import fixed_text, nan_null
from vitals.functions.times import parse_utc, week_label


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-08-05T06:12:03.250Z", dt.datetime(2025, 8, 5, 6, 12, 3, 250000)),
        ("2025-08-05T08:12:03.250+02:00", dt.datetime(2025, 8, 5, 6, 12, 3, 250000)),
        ("2025-08-05T01:12:03-05:00", dt.datetime(2025, 8, 5, 6, 12, 3)),
        ("2025-08-05T06:12:03", dt.datetime(2025, 8, 5, 6, 12, 3)),
        ("2025-08-05", dt.datetime(2025, 8, 5)),
        ("", None),
        ("NaT", None),
        ("unknown", None),
        ("2025-02-30T25:61:00Z", None),
        ("2025-02-30T10:00:00Z", None),
        ("0000-01-01T00:00:00Z", None),
        ("2025", None),
        ("2025-08-05 06:12:03Z", None),
        (None, None),
    ],
)
def test_parse_utc(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_utc("s").alias("t")).first()["t"]
    assert got == expected


def test_same_instant_parses_equal(spark):
    rows = [("2025-08-05T06:00:00Z",), ("2025-08-05T01:00:00-05:00",), ("2025-08-05T06:00:00.000",)]
    got = {r["t"] for r in spark.createDataFrame(rows, "s string").select(parse_utc("s").alias("t")).collect()}
    assert got == {dt.datetime(2025, 8, 5, 6)}


def test_week_runs_tuesday_to_monday(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 1),), (dt.date(2025, 12, 2),)], "d date")
    got = [r["w"] for r in df.select(week_label("d").alias("w")).orderBy("d").collect()]
    assert got == ["2025-11-25/2025-12-01", "2025-12-02/2025-12-08"]


def test_fixed_text_rounds_the_stored_double(spark):
    df = spark.createDataFrame([(2.675,), (0.25,), (None,), (float("nan"),)], "x double")
    got = [r["t"] for r in df.select(fixed_text("x", 2, "nan").alias("t")).collect()]
    assert got == ["2.67", "0.25", "nan", "nan"]
    one = [r["t"] for r in df.select(fixed_text("x", 1, "").alias("t")).collect()]
    assert one[:2] == ["2.7", "0.2"]


def test_nan_reads_as_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], "x double")
    assert [r["y"] for r in df.select(nan_null("x").alias("y")).collect()] == [None, 1.5]


def test_iso_text_round_trip(spark):
    from vitals.functions.times import iso_text

    df = spark.createDataFrame([("2025-08-05T08:12:03.250+02:00",)], "s string")
    text = df.select(iso_text(parse_utc("s")).alias("t")).first()["t"]
    assert text == "2025-08-05T06:12:03.250000Z"
    back = spark.createDataFrame([(text,)], "s string").select(parse_utc("s").alias("t")).first()["t"]
    assert back == dt.datetime(2025, 8, 5, 6, 12, 3, 250000)


def test_trailing_newline_is_malformed(spark):
    rows = spark.createDataFrame([("2025-08-05T06:12:03Z",), ("2025-08-05T06:12:03Z\n",), ("2025-08-05\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_utc("t")).collect()] == [False, True, True]
