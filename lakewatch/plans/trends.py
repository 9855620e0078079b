"""Trend and threshold jobs built on monitor-day totals, per-version counts and verdicts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions import timeutil
from lakewatch.operators import monitors as mon
from lakewatch.operators import trends
from lakewatch.plans import monitoring, params
from lakewatch.sources import tables

# Features monitored on both platforms, whose platforms can be compared.
TWO_PLATFORM_FEATURES = ("olgil_epic", "braze_epic")


def _range(spark: SparkSession, data_dir: str, start_date, end_date):
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    return pv, start, end


def monitor_daily_trend(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Daily totals of every monitor with the change from the day before."""
    pv, start, end = _range(spark, data_dir, start_date, end_date)
    totals = monitoring.daily_totals_between(spark, pv, start - timedelta(days=1), end)
    return trends.with_previous_total(totals).where(F.col("report_date") >= F.lit(start))


def version_share(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Each app version's share of its monitor's daily impressions."""
    pv, start, end = _range(spark, data_dir, start_date, end_date)
    return trends.version_share(mon.impressions_by_version(pv, start, end))


def top_versions_per_day(spark: SparkSession, data_dir: str, start_date=None, end_date=None, k: int = 3) -> DataFrame:
    """The ``k`` app versions with most impressions per monitor and day."""
    pv, start, end = _range(spark, data_dir, start_date, end_date)
    return trends.top_versions(mon.impressions_by_version(pv, start, end), k)


def rolling_baseline_drop(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                          ratio: float = 0.5) -> DataFrame:
    """Monitor days whose total falls below ``ratio`` times the mean of the previous seven days."""
    pv, start, end = _range(spark, data_dir, start_date, end_date)
    totals = monitoring.daily_totals_between(spark, pv, start - timedelta(days=7), end)
    return trends.rolling_baseline(totals, ratio).where(F.col("report_date") >= F.lit(start))


def failure_streaks(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Runs of consecutive days on which a monitor failed a check."""
    return trends.streaks(trends.failing_days(monitoring.backfill_verdicts(spark, data_dir, start_date, end_date)))


def alert_history(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Per monitor with checks: alerted days in the period, first and last alert day."""
    pv, start, end = _range(spark, data_dir, start_date, end_date)
    verdicts = monitoring.backfill_verdicts(spark, data_dir, start, end)
    return trends.alert_history(verdicts, len(timeutil.days_between(start, end)))


def threshold_backtest(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Replay each configured threshold over the period: how often it would have alerted."""
    pv, start, end = _range(spark, data_dir, start_date, end_date)
    verdicts = monitoring.backfill_verdicts(spark, data_dir, start, end)
    return trends.threshold_backtest(verdicts, len(timeutil.days_between(start, end)))


def threshold_from_history(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                           p: float = 0.05) -> DataFrame:
    """Suggest per monitor a threshold that all but a share ``p`` of past days would pass."""
    pv, start, end = _range(spark, data_dir, start_date, end_date)
    return trends.threshold_from_history(monitoring.daily_totals_between(spark, pv, start, end), p)


def platform_ratio(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Android against iOS totals per two-platform feature and day."""
    pv, start, end = _range(spark, data_dir, start_date, end_date)
    return trends.platform_ratio(monitoring.daily_totals_between(spark, pv, start, end), TWO_PLATFORM_FEATURES)
