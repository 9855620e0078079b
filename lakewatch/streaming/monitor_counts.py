"""Hourly impression counts of the monitors from a page-view stream, exact or approximate.

Rows are dated by the UTC hour of ``ts`` (rows without ``ts`` are ignored) and tagged with the
monitors they match, as the batch monitors do by received day.

* Exact: each batch's distinct (hour, monitor, version, id) keys go to a table, from which the
  hours of the touched days are counted again (:mod:`lakewatch.streaming.seen_views`).
* Approximate: one HyperLogLog sketch (``hll_sketch_agg``, 2^14 buckets, about 0.8% standard
  error) per batch, hour and monitor over (version, id) pairs. A sketch holds at most a few KB
  whatever the traffic, and small groups stay in its exact sparse modes. Repeated rows
  do not change a sketch, and merging sketches across batches gives the sketch of the union.

Neither keeps streaming state, and no row is ever dropped as late. Exact counts are upserted into an
exactly-once log (:class:`~lakewatch.streaming.sinks.UpsertLog`); sketches are stored per batch and
merged when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions import timeutil
from lakewatch.operators import monitors as mon
from lakewatch.sources import fs, tables
from lakewatch.streaming import runner
from lakewatch.streaming.seen_views import SeenViews
from lakewatch.streaming.sinks import UpsertLog

KEY = ["hour", "feature_id", "platform_id"]


def tagged_by_hour(rows: DataFrame) -> DataFrame:
    tagged = mon.tag_monitors(rows.where(F.col("ts").isNotNull()), day=timeutil.utc_hour(F.col("ts")))
    return tagged.where(F.col("page_view_id").isNotNull())


def version_and_id(version, page_view_id):
    """One string per (version, id) pair; a NULL version differs from every real one."""
    return F.concat(F.coalesce(F.concat(F.lit("v"), version), F.lit("n")), F.lit("\u0000"), page_view_id)


def hourly_sketches(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One sketch of the distinct (version, id) pairs per hour and monitor."""
    pair = version_and_id(F.col("browser_version"), F.col("page_view_id"))
    sketches = tagged_by_hour(rows).groupBy("report_date", "monitor_idx").agg(F.hll_sketch_agg(pair, lg_config_k).alias("sketch"))
    return mon.label_monitors(sketches).withColumnRenamed("report_date", "hour")


def _run(spark: SparkSession, data_dir: str, out: str, write, max_files_per_trigger: int | None) -> None:
    source = tables.read_stream(spark, data_dir, "pageview", max_files_per_trigger)
    runner.run_to_end(runner.start(source, write, f"{out}/checkpoint"))


def hourly_monitor_counts_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Exact hourly impressions of each monitor from page views read as a stream."""
    out = output_dir or fs.job_dir(spark, data_dir, "hourly_monitor_counts_stream")
    log, seen = UpsertLog(f"{out}/sink", KEY), SeenViews(f"{out}/seen_views")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = mon.label_monitors(seen.count_with(tagged_by_hour(batch), batch_id))
        log.write(counts.withColumnRenamed("report_date", "hour"), batch_id)

    _run(spark, data_dir, out, write, max_files_per_trigger)
    latest = log.read_latest(spark, "hour timestamp, feature_id string, platform_id string, impressions long")
    return latest.where(F.col("impressions") > 0).select(*KEY, "impressions")


def approx_hourly_monitor_counts_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Approximate hourly impressions of each monitor, from one small sketch per batch and hour."""
    out = output_dir or fs.job_dir(spark, data_dir, "approx_hourly_monitor_counts_stream")
    log = UpsertLog(f"{out}/sketches", [*KEY, "batch_id"], snapshot_every=0)
    _run(spark, data_dir, out, lambda batch, batch_id: log.write(hourly_sketches(batch), batch_id), max_files_per_trigger)
    if not log.exists(spark):
        return spark.createDataFrame([], "hour timestamp, feature_id string, platform_id string, impressions_estimate double")
    merged = log.read_all(spark).groupBy(*KEY).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*KEY, F.hll_sketch_estimate("sketch").cast("double").alias("impressions_estimate"))
