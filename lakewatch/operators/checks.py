"""Checks: pair each monitor-day total with each of the monitor's thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.catalog import MONITORS, Monitor
from lakewatch.functions import verdict_text as vt
from lakewatch.operators.monitors import monitor_pairs_filter
from lakewatch.sources.schemas import VERDICTS


def monitor_checks_of(checks: DataFrame, monitors: Sequence[Monitor] = MONITORS) -> DataFrame:
    """The catalog rows that belong to ``monitors``; rows for other pairs are ignored."""
    return checks.where(monitor_pairs_filter(monitors))


def verdict_columns(actual, expected) -> dict:
    change = vt.percentage_change(actual, expected)
    return {
        "is_acceptable": vt.is_acceptable(actual, expected),
        "percentage_change": change,
        "result_information": vt.result_information(actual, expected, change),
    }


def apply_checks(totals: DataFrame, checks: DataFrame) -> DataFrame:
    """One verdict per (monitor-day total, check of that monitor).

    ``totals`` has report_date, feature_id, platform_id, total_impressions and is at most one
    row per monitor and day; ``checks`` is the catalog. Both are small, and adaptive execution
    picks a broadcast from their measured sizes.
    """
    joined = totals.join(checks, ["feature_id", "platform_id"])
    actual = F.col("total_impressions").cast("long")
    expected = F.col("expected").cast("long")
    cols = verdict_columns(actual, expected)
    return joined.select(
        "report_date",
        "feature_id",
        "platform_id",
        F.col("check_index").cast("int").alias("check_index"),
        "check_name",
        actual.alias("actual"),
        expected.alias("expected"),
        cols["is_acceptable"].alias("is_acceptable"),
        cols["percentage_change"].alias("percentage_change"),
        cols["result_information"].alias("result_information"),
    )


def failed_checks(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(~F.col("is_acceptable"))


VERDICT_COLUMNS = [f.name for f in VERDICTS.fields]
