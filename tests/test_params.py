"""Parameter defaults and output folders of the jobs (rows made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from lakewatch.plans import params
from lakewatch.sources import fs, schemas
from tests.builders import DAY, pv


def test_defaults_come_from_the_table(spark):
    rows = [pv("p1", received_date=date(2026, 9, 3), ts=datetime(2026, 9, 2, 23, 0)),
            pv("p2", received_date=date(2026, 9, 9), ts=datetime(2026, 9, 7, 1, 0)),
            pv("p3", received_date=date(2026, 9, 5), ts=None)]
    df = spark.createDataFrame(rows, schemas.PAGEVIEW)
    assert params.resolve_range(df, None, None) == (date(2026, 9, 3), date(2026, 9, 9))
    assert params.resolve_range(df, "2026-09-04", None) == (date(2026, 9, 4), date(2026, 9, 9))
    assert params.resolve_day(df, None) == date(2026, 9, 7)
    assert params.resolve_as_of(df, None) == date(2026, 9, 8)
    assert params.resolve_day(df, DAY) == DAY
    with pytest.raises(ValueError):
        params.resolve_range(df, "2026-09-09", "2026-09-01")


def test_empty_table_needs_dates(spark):
    empty = spark.createDataFrame([], schemas.PAGEVIEW)
    with pytest.raises(ValueError):
        params.resolve_range(empty, None, None)


def test_job_folders_are_stable_and_separate(spark):
    a = fs.job_dir(spark, "/lake/one", "daily_monitoring_run")
    assert a == fs.job_dir(spark, "/lake/one/", "daily_monitoring_run")
    assert a != fs.job_dir(spark, "/lake/two", "daily_monitoring_run")
    assert a.startswith(fs.work_root(spark))
