"""The service error alarm over per-minute function error metrics.

The alarm fires per function for every 300-second period (aligned to the Unix epoch, UTC) whose
errors sum to one or more; periods without rows, or with only zero or NULL errors, never fire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.functions import timeutil

PERIOD_SECONDS = 300
THRESHOLD = 1


def period_sums(errors: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Errors summed per (component, period); NULL errors add nothing (a NULL sum never fires)."""
    return errors.groupBy("component", F.window("ts", f"{period_seconds} seconds").alias("w")).agg(
        F.sum("errors").alias("errors")
    ).select(
        "component",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("errors").cast("long").alias("errors"),
    )


def firing(sums: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    return sums.where(F.col("errors") >= threshold)


def alarm(errors: DataFrame, period_seconds: int = PERIOD_SECONDS, threshold: int = THRESHOLD) -> DataFrame:
    """One row per (component, period) in which the alarm fires."""
    return firing(period_sums(errors, period_seconds), threshold)


def episodes(alarms: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Back-to-back firing periods of a component merged into incidents.

    Periods are numbered from the epoch; within a component, consecutive numbers minus their
    rank are constant over a run (gaps and islands). The input is one row per firing period, so
    a component holds at most one row per five minutes.
    """
    k = F.floor(F.unix_micros("window_start") / F.lit(period_seconds * 1_000_000))
    w = Window.partitionBy("component").orderBy("window_start")
    return (
        alarms.select("*", (k - F.row_number().over(w)).alias("island"))
        .groupBy("component", "island")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count(F.lit(1)).cast("long").alias("n_windows"),
            F.sum("errors").cast("long").alias("errors"),
        )
        .drop("island")
    )


def by_hour(errors: DataFrame) -> DataFrame:
    """Errors, invocations and error rate per component and UTC hour."""
    agg = errors.groupBy("component", timeutil.utc_hour(F.col("ts")).alias("hour")).agg(
        F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("errors"),
        F.sum("invocations").cast("long").alias("invocations"),
    )
    return agg.withColumn(
        "error_rate", F.when(F.col("invocations") != 0, F.col("errors") / F.col("invocations")).cast("double")
    )
