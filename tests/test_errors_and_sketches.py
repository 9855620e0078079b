"""Error alarm edge cases and the accuracy of the approximate counts (rows made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from lakewatch.operators import errors
from lakewatch.plans import monitoring
from lakewatch.sources import schemas


def test_alarm_periods_sums_and_nulls(spark):
    rows = [
        (datetime(2026, 9, 1, 0, 4, 59), "worker", 1, 3),   # period 00:00
        (datetime(2026, 9, 1, 0, 5, 0), "worker", 0, 3),    # period 00:05, only zero
        (datetime(2026, 9, 1, 0, 10, 0), "worker", None, 3),  # period 00:10, only NULL
        (datetime(2026, 9, 1, 0, 15, 0), "worker", 2, 3),
        (datetime(2026, 9, 1, 0, 15, 0), "worker", 2, 3),   # exact copy counts again
        (datetime(2026, 9, 1, 0, 16, 0), "worker", None, 3),
        (datetime(2026, 9, 1, 0, 20, 30), "worker", 1, 3),
        (datetime(2026, 9, 1, 0, 0, 0), "Worker", 5, 5),    # other component
    ]
    df = spark.createDataFrame(rows, schemas.FUNCTION_ERRORS)
    alarms = {(r.component, r.window_start.strftime("%H:%M")): (r.errors, r.window_end.strftime("%H:%M"))
              for r in errors.alarm(df).collect()}
    assert alarms == {("worker", "00:00"): (1, "00:05"), ("worker", "00:15"): (4, "00:20"),
                      ("worker", "00:20"): (1, "00:25"), ("Worker", "00:00"): (5, "00:05")}
    episodes = sorted((r.component, r.episode_start.strftime("%H:%M"), r.episode_end.strftime("%H:%M"),
                       r.n_windows, r.errors) for r in errors.episodes(errors.alarm(df)).collect())
    assert episodes == [("Worker", "00:00", "00:05", 1, 5), ("worker", "00:00", "00:05", 1, 1),
                        ("worker", "00:15", "00:25", 2, 5)]
    hourly = errors.by_hour(df).collect()
    worker = next(r for r in hourly if r.component == "worker")
    assert (worker.errors, worker.invocations) == (6, 21)


def test_approx_counts_within_bound(spark, sf001):
    exact = {(r.report_date, r.feature_id, r.platform_id, r.browser_version): r.impressions
             for r in monitoring.impressions_by_version(spark, sf001).collect()}
    approx = {(r.report_date, r.feature_id, r.platform_id, r.browser_version): r.impressions_estimate
              for r in monitoring.approx_impressions_by_version(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, value in exact.items():
        allowed = 1.0 if value < 20 else 0.05 * value
        assert abs(approx[key] - value) <= allowed, (key, value, approx[key])
