"""Counting operators of the monitors: one shared scan for any number of monitors and days.

Every monitor reads the same day of the same table, so rather than running one query per
monitor, each page-view row is tagged with the indexes of the monitors it matches
(``explode(array_compact(array(when(cond_i, i), ...)))``) and all monitors are counted in one
aggregation. The distinct count is planned by Spark as two aggregations: the first shuffle is
keyed by (day, monitor, version, id), which spreads a dominant version over all tasks, and the
second only moves one partial count per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.catalog import MONITORS, Monitor
from lakewatch.functions import predicates, timeutil
from lakewatch.sources.schemas import MONITOR_KEY


def tag_monitors(
    pageview: DataFrame,
    monitors: Sequence[Monitor] = MONITORS,
    day: Column | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per (page-view row, monitor it matches): report_date, monitor_idx, version, id.

    ``day`` is the column that dates a row, ``received_date`` unless given (for example the UTC
    date or hour of ``ts``). Every monitor selects one platform, so rows on neither platform are
    filtered before the array predicates run.
    """
    day = F.col("received_date") if day is None else day
    tags = F.array_compact(F.array(*[F.when(m.condition(), F.lit(i)) for i, m in enumerate(monitors)]))
    return pageview.where(predicates.on_any_platform()).select(
        day.alias("report_date"),
        F.explode(tags).alias("monitor_idx"),
        "browser_version",
        "page_view_id",
        *extra,
    )


def label_monitors(df: DataFrame, monitors: Sequence[Monitor] = MONITORS) -> DataFrame:
    """Replace ``monitor_idx`` by ``feature_id`` and ``platform_id``."""
    features = F.array(*[F.lit(m.feature_id) for m in monitors])
    platforms = F.array(*[F.lit(m.platform_id) for m in monitors])
    cols = [c for c in df.columns if c != "monitor_idx"]
    pos = F.col("monitor_idx") + 1
    head = [c for c in cols if c == "report_date"]
    rest = [c for c in cols if c != "report_date"]
    return df.select(
        *head,
        F.element_at(features, pos).alias("feature_id"),
        F.element_at(platforms, pos).alias("platform_id"),
        *rest,
    )


def count_by_version(tagged: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL page views per (report_date, monitor_idx, browser_version, extra keys).

    A NULL version is a group of its own, and a group whose ids are all NULL counts 0. A page
    view seen under two versions counts in both, as the monitors define their totals.
    """
    return tagged.groupBy("report_date", "monitor_idx", "browser_version", *extra_keys).agg(
        F.count_distinct("page_view_id").alias("impressions")
    )


def impressions_by_version(
    pageview: DataFrame, start: date, end: date, monitors: Sequence[Monitor] = MONITORS
) -> DataFrame:
    """Per-version counts of ``monitors`` for every received day of ``[start, end]``, one scan."""
    rows = pageview.where(predicates.received_between(start, end))
    return label_monitors(count_by_version(tag_monitors(rows, monitors)), monitors)


def monitor_counts(pageview: DataFrame, m: Monitor, day: date) -> DataFrame:
    """Per-version counts of a single monitor on one received day (no tagging needed)."""
    rows = pageview.where(predicates.received_on(day) & m.condition())
    return rows.groupBy("browser_version").agg(F.count_distinct("page_view_id").alias("impressions")).select(
        F.lit(day).alias("report_date"),
        F.lit(m.feature_id).alias("feature_id"),
        F.lit(m.platform_id).alias("platform_id"),
        "browser_version",
        "impressions",
    )


def monitor_spine(
    spark: SparkSession, start: date, end: date, monitors: Sequence[Monitor] = MONITORS
) -> DataFrame:
    """One row per (day, monitor) of the range: the rows that must exist even without data."""
    return label_monitors(
        timeutil.day_spine(spark, start, end, len(monitors)).withColumnRenamed("group_idx", "monitor_idx"),
        monitors,
    )


def daily_totals(counts: DataFrame, spine: DataFrame) -> DataFrame:
    """Sum of per-version impressions per monitor and day, 0 for spine rows without counts.

    The zeros come from a union with the spine followed by one aggregation, so no join is
    needed; counts outside the spine are dropped by a semi join with it (both sides are tiny).
    """
    counts = counts.join(spine, MONITOR_KEY, "left_semi").select(*MONITOR_KEY, "impressions")
    zeros = spine.select(*MONITOR_KEY, F.lit(0).cast("long").alias("impressions"))
    return (
        counts.unionByName(zeros)
        .groupBy(*MONITOR_KEY)
        .agg(F.sum("impressions").cast("long").alias("total_impressions"))
    )


def monitor_pairs_filter(monitors: Sequence[Monitor] = MONITORS) -> Column:
    """True for rows whose (feature_id, platform_id) is one of ``monitors`` (exact match)."""
    cond = F.lit(False)
    for m in monitors:
        cond = cond | ((F.col("feature_id") == m.feature_id) & (F.col("platform_id") == m.platform_id))
    return cond
