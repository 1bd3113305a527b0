"""Plan shape of the central jobs: pruned scans, no Python in the hot path, no pairwise joins."""

import re

import pytest

from tests.conftest import data_dir
from vitals.plans import daily, report


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_windows_are_partitioned_by_subject(spark):
    text = plan_text(report.weekly_report(spark, data_dir("sf0.001")))
    windows = [line for line in text.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    assert windows
    assert all(re.search(r"windowspecdefinition\(subject_id", w) for w in windows)


def test_scans_read_only_used_nested_fields(spark):
    text = plan_text(daily.daily_from_history(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    sleep = [s for s in schemas if "stage_summary" in s]
    assert sleep and all("total_no_data_time_milli" not in s and "disturbance_count" not in s for s in sleep)
    assert all("need_from_sleep_debt_milli" not in s for s in schemas)
