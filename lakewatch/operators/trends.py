"""Operators over monitor-day totals, per-version counts and verdicts: trends, shares, streaks.

Their inputs are already aggregated (one row per monitor and day, or per version and day), so the
windows below partition small tables: a monitor has one row per day, a monitor-day a few hundred
versions at most.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.sources.schemas import MONITOR_KEY

MONITOR = ["feature_id", "platform_id"]


def with_previous_total(totals: DataFrame) -> DataFrame:
    """Add previous_total (the same monitor's total one day earlier), day_change and change_ratio.

    ``totals`` must hold every day (a spine), including the day before the first reported one.
    """
    w = Window.partitionBy(*MONITOR).orderBy("report_date")
    prev = F.lag("total_impressions").over(w)
    prev_day = F.lag("report_date").over(w)
    previous = F.when(prev_day == F.date_sub(F.col("report_date"), 1), prev)
    return totals.select(*MONITOR_KEY, "total_impressions", previous.alias("previous_total")).select(
        *MONITOR_KEY,
        "total_impressions",
        "previous_total",
        (F.col("total_impressions") - F.col("previous_total")).alias("day_change"),
        F.when(F.col("previous_total") != 0, F.col("total_impressions") / F.col("previous_total") - 1)
        .cast("double").alias("change_ratio"),
    )


def version_share(counts: DataFrame) -> DataFrame:
    """Each version's share of its monitor-day total (NULL when the total is 0)."""
    total = F.sum("impressions").over(Window.partitionBy(*MONITOR_KEY)).cast("long")
    return counts.select(*MONITOR_KEY, "browser_version", "impressions", total.alias("total_impressions")).select(
        "*",
        F.when(F.col("total_impressions") != 0, F.col("impressions") / F.col("total_impressions"))
        .cast("double").alias("share"),
    )


def top_versions(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` versions with most impressions per monitor-day; ties by version, NULL last."""
    w = Window.partitionBy(*MONITOR_KEY).orderBy(F.desc("impressions"), F.asc_nulls_last("browser_version"))
    return counts.select(*MONITOR_KEY, F.row_number().over(w).cast("int").alias("rank"), "browser_version",
                         "impressions").where(F.col("rank") <= k)


def rolling_baseline(totals: DataFrame, ratio: float, days: int = 7) -> DataFrame:
    """Mean of the previous ``days`` daily totals and whether today fell below ``ratio`` of it.

    ``totals`` must hold every day from ``days`` before the first reported one (a spine), so the
    range frame always covers exactly ``days`` rows.
    """
    w = Window.partitionBy(*MONITOR).orderBy(F.unix_date("report_date")).rangeBetween(-days, -1)
    baseline = (F.coalesce(F.sum("total_impressions").over(w), F.lit(0)) / F.lit(float(days))).cast("double")
    return totals.select(*MONITOR_KEY, "total_impressions", baseline.alias("baseline")).withColumn(
        "is_drop",
        F.when(F.col("baseline") == 0, F.lit(False)).otherwise(F.col("total_impressions") < F.lit(ratio) * F.col("baseline")),
    )


def failing_days(verdicts: DataFrame) -> DataFrame:
    """(report_date, feature_id, platform_id) on which any check failed."""
    return verdicts.groupBy(*MONITOR_KEY).agg(F.bool_or(~F.col("is_acceptable")).alias("failed")).where("failed").drop(
        "failed"
    )


def streaks(days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days per monitor (gaps and islands)."""
    w = Window.partitionBy(*MONITOR).orderBy("report_date")
    island = F.unix_date("report_date") - F.row_number().over(w)
    return (
        days.select(*MONITOR, "report_date", island.alias("island"))
        .groupBy(*MONITOR, "island")
        .agg(
            F.min("report_date").alias("streak_start"),
            F.max("report_date").alias("streak_end"),
            F.count(F.lit(1)).cast("long").alias("n_days"),
        )
        .drop("island")
    )


def alert_history(verdicts: DataFrame, n_days: int) -> DataFrame:
    """Per monitor with checks: days in the period, days alerted, first and last alert day."""
    failed = F.when(~F.col("is_acceptable"), F.col("report_date"))
    return verdicts.groupBy(*MONITOR).agg(
        F.lit(n_days).cast("long").alias("n_days"),
        F.count_distinct(failed).cast("long").alias("n_alert_days"),
        F.min(failed).alias("first_alert_date"),
        F.max(failed).alias("last_alert_date"),
    )


def threshold_backtest(verdicts: DataFrame, n_days: int) -> DataFrame:
    """Per check: how many days of the period it would have failed, and the range of totals."""
    agg = verdicts.groupBy(*MONITOR, "check_index", "expected").agg(
        F.count_if(~F.col("is_acceptable")).cast("long").alias("n_failures"),
        F.min("actual").alias("min_actual"),
        F.max("actual").alias("max_actual"),
    )
    return agg.select(
        *MONITOR, "check_index", "expected", F.lit(n_days).cast("long").alias("n_days"), "n_failures",
        (F.col("n_failures") / F.lit(float(n_days))).cast("double").alias("failure_share"),
        "min_actual", "max_actual",
    )


def threshold_from_history(totals: DataFrame, p: float) -> DataFrame:
    """Per monitor: the k-th smallest daily total (k = ceil(p * n)) and the threshold one below it."""
    if not 0 < p <= 1:
        raise ValueError(f"p must be in (0, 1], got {p}")
    w_all = Window.partitionBy(*MONITOR)
    w_sorted = w_all.orderBy("total_impressions", "report_date")
    ranked = totals.select(
        *MONITOR, "total_impressions",
        F.row_number().over(w_sorted).alias("pos"),
        F.count(F.lit(1)).over(w_all).alias("n"),
    )
    k = F.ceil(F.lit(Decimal(str(p))) * F.col("n"))  # in decimals: 0.07 * 100 is 7
    return ranked.where(F.col("pos") == k).select(
        *MONITOR,
        F.col("n").cast("long").alias("n_days"),
        F.col("total_impressions").alias("kth_total"),
        F.greatest(F.col("total_impressions") - 1, F.lit(0)).cast("long").alias("suggested_expected"),
    )


def platform_ratio(totals: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Android against iOS totals per feature and day, for features monitored on both."""
    android = F.sum(F.when(F.col("platform_id") == "android", F.col("total_impressions")))
    ios = F.sum(F.when(F.col("platform_id") == "ios", F.col("total_impressions")))
    agg = totals.where(F.col("feature_id").isin(*features)).groupBy("report_date", "feature_id").agg(
        F.coalesce(android, F.lit(0)).cast("long").alias("android_total"),
        F.coalesce(ios, F.lit(0)).cast("long").alias("ios_total"),
    )
    return agg.withColumn(
        "ratio", F.when(F.col("ios_total") != 0, F.col("android_total") / F.col("ios_total")).cast("double")
    )
