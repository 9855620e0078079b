"""Data-quality jobs over the page-view table, run before or beside the monitors."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions import timeutil
from lakewatch.operators import monitors as mon
from lakewatch.operators import profiling
from lakewatch.plans import params
from lakewatch.sources import tables
from lakewatch.sources.schemas import MONITOR_KEY


def _pv(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_pageview(spark, data_dir)


def unnest_ab_tests(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """One row per A/B test element of each page view received in the range."""
    pv = _pv(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    return profiling.unnest_ab_tests(pv, start, end)


def unnest_component_events(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """One row per component event element of each page view received in the range."""
    pv = _pv(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    return profiling.unnest_component_events(pv, start, end)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per received day by days of delay, to choose how long to wait before checking."""
    return profiling.late_arrival_profile(_pv(spark, data_dir))


def late_data_impact(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Each monitor's daily total by received day (as checked) against its total by event day.

    One scan of the rows received or dated within the range. Rows are tagged with their monitors
    first; only matches are then dated twice, by ``received_date`` and by the UTC date of ``ts``.
    """
    pv = _pv(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    lo, hi = (datetime(d.year, d.month, d.day, tzinfo=timezone.utc) for d in (start, end + timedelta(days=1)))
    near = pv.where(F.col("received_date").between(F.lit(start), F.lit(end)) | ((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))))
    matches = mon.tag_monitors(near, extra=[timeutil.utc_date(F.col("ts")).alias("event_date")])
    dated = F.inline(F.array(
        F.struct(F.lit("received").alias("kind"), F.col("report_date")),
        F.struct(F.lit("event").alias("kind"), F.col("event_date").alias("report_date")),
    ))
    tagged = matches.select("monitor_idx", "browser_version", "page_view_id", dated)
    tagged = tagged.where(F.col("report_date").between(F.lit(start), F.lit(end)))
    counts = mon.label_monitors(mon.count_by_version(tagged, ["kind"]))
    spine = mon.monitor_spine(spark, start, end)
    totals = counts.join(spine, MONITOR_KEY, "left_semi").unionByName(
        spine.select(*MONITOR_KEY, F.lit(None).cast("string").alias("browser_version"),
                     F.lit(None).cast("string").alias("kind"), F.lit(0).cast("long").alias("impressions")),
        allowMissingColumns=False,
    ).groupBy(*MONITOR_KEY).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "received", F.col("impressions"))), F.lit(0)).cast("long")
        .alias("by_received"),
        F.coalesce(F.sum(F.when(F.col("kind") == "event", F.col("impressions"))), F.lit(0)).cast("long")
        .alias("by_event"),
    )
    return totals.withColumn("difference", F.col("by_event") - F.col("by_received"))


def duplicate_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received day: repeated deliveries, exact copies and rows without an id."""
    return profiling.duplicate_pageviews(_pv(spark, data_dir))


def ids_under_many_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page view ids recorded under more than one app version."""
    return profiling.ids_under_many_versions(_pv(spark, data_dir))


def array_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received day and device type, how often the nested arrays are missing or empty."""
    return profiling.array_quality_by_day(_pv(spark, data_dir))


def ab_test_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which A/B tests appear each day, in how many page views, and how often completed."""
    return profiling.ab_test_inventory(_pv(spark, data_dir))


def component_event_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which component types and actions occur each day, and in how many page views."""
    return profiling.component_event_inventory(_pv(spark, data_dir))


def device_platform_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which device types count as Android, iOS, both or neither, with their row counts."""
    return profiling.device_platform_map(_pv(spark, data_dir))


def audio_path_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received day, the share of rows on audio paths."""
    return profiling.audio_path_share(_pv(spark, data_dir))


def hourly_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per platform and event hour over the whole span, with empty hours marked as gaps."""
    return profiling.hourly_volume_gaps(_pv(spark, data_dir))


def pageview_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received day, the row count and the NULL count of every column."""
    return profiling.pageview_null_profile(_pv(spark, data_dir))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views, platform share and first day seen of each app version per platform."""
    return profiling.version_adoption(_pv(spark, data_dir))


def version_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """App versions spelled several ways (spaces, case), which the monitors count apart."""
    return profiling.version_spelling_variants(_pv(spark, data_dir))


def ab_test_coverage_drop(spark: SparkSession, data_dir: str, ratio: float = 0.5) -> DataFrame:
    """Days on which a platform's share of rows with A/B test data fell well below its last week."""
    return profiling.ab_test_coverage_drop(_pv(spark, data_dir), ratio)
