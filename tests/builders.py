"""Builders of small hand-made tables for the tests (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime

from lakewatch.sources import schemas

DAY = date(2026, 9, 15)


def pv(page_view_id="p1", received_date=DAY, ts=datetime(2026, 9, 15, 10, 0), path="/article/1",
       device_type="APP_ANDROID_PHONE", browser_version="6.50", ab_tests=None, component_events=None):
    return (page_view_id, received_date, ts, path, device_type, browser_version, ab_tests, component_events)


def ab(name, completed):
    return (name, completed)


def ce(component_type, action):
    return ((component_type,) if component_type is not None else None, action)


def write_tables(spark, folder: str, pageview=(), monitor_checks=None, run_log=None, function_errors=None,
                 custom_monitors=None, with_checks=True) -> str:
    """Write the given rows as ``<folder>/<name>.parquet`` tables and return the folder.

    ``with_checks=False`` leaves the check catalog out."""
    spark.createDataFrame(list(pageview), schemas.PAGEVIEW).write.mode("overwrite").parquet(f"{folder}/pageview.parquet")
    checks = monitor_checks if monitor_checks is not None else [
        ("olgil_epic", "android", 0, "TotalImpressionsIsGreaterThan", 1),
        ("olgil_epic", "ios", 0, "TotalImpressionsIsGreaterThan", 1),
        ("braze_epic", "android", 0, "TotalImpressionsIsGreaterThan", 1),
        ("braze_epic", "ios", 0, "TotalImpressionsIsGreaterThan", 1),
        ("olgil_banner", "ios", 0, "TotalImpressionsIsGreaterThan", 1),
    ]
    if with_checks:
        spark.createDataFrame(checks, schemas.MONITOR_CHECKS).write.mode("overwrite").parquet(
            f"{folder}/monitor_checks.parquet")
    spark.createDataFrame(run_log or [], schemas.RUN_LOG).write.mode("overwrite").parquet(f"{folder}/run_log.parquet")
    spark.createDataFrame(function_errors or [], schemas.FUNCTION_ERRORS).write.mode("overwrite").parquet(
        f"{folder}/function_errors.parquet")
    spark.createDataFrame(custom_monitors or [], schemas.CUSTOM_MONITORS).write.mode("overwrite").parquet(
        f"{folder}/custom_monitors.parquet")
    return folder
