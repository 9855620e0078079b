"""Monitoring jobs: counts, totals, verdicts, summaries and alerts.

Each job takes ``(spark, data_dir, ...)``, reads the tables it needs from ``data_dir`` and returns
a DataFrame. Jobs that store counts or alerts write to ``result_store`` / ``outbox`` paths, which
default to stable folders under ``spark.checkpoint.dir`` (see :func:`lakewatch.sources.fs.job_dir`).

The daily run, the backfill and the recheck all follow one plan: scan page views once for the
range, write the per-version counts to the result store, and compute verdicts and alerts from the
stored counts. The store write cuts the lineage, and the page-view scan happens exactly once.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch import catalog
from lakewatch.catalog import MONITORS, Monitor
from lakewatch.functions import timeutil
from lakewatch.operators import alerts as alert_ops
from lakewatch.operators import checks as check_ops
from lakewatch.operators import monitors as mon
from lakewatch.plans import params
from lakewatch.sources import fs, outbox, result_store, schemas, tables
from lakewatch.sources.schemas import MONITOR_KEY


def _path(spark: SparkSession, data_dir: str, job: str, table: str, given: str | None) -> str:
    """``given``, or the job's default folder for ``table`` under ``spark.checkpoint.dir``."""
    return given or f"{fs.job_dir(spark, data_dir, job)}/{table}"


def verdicts_from_counts(spark: SparkSession, counts: DataFrame, checks: DataFrame, start: date, end: date,
                         monitors=MONITORS) -> DataFrame:
    """Verdicts of every check of ``monitors`` for every day of the range, from per-version counts."""
    spine = mon.monitor_spine(spark, start, end, monitors)
    totals = mon.daily_totals(counts, spine)
    return check_ops.apply_checks(totals, check_ops.monitor_checks_of(checks, monitors))


def evaluate_range(spark: SparkSession, pageview: DataFrame, checks: DataFrame, start: date, end: date,
                   monitors=MONITORS) -> DataFrame:
    """Verdicts of ``monitors`` (all five unless a subset is given) and their checks for every
    received day of a range, from one scan; writes nothing."""
    counts = mon.impressions_by_version(pageview, start, end, monitors)
    return verdicts_from_counts(spark, counts, checks, start, end, monitors)


def backfill_verdicts(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Verdict rows of all monitors and checks for a range, computed straight from page views."""
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    return evaluate_range(spark, pv, tables.read_monitor_checks(spark, data_dir), start, end)


def _store_range(spark: SparkSession, pageview: DataFrame, start: date, end: date, store_path: str) -> None:
    spine = mon.monitor_spine(spark, start, end)
    counts = mon.impressions_by_version(pageview, start, end)
    n_monitor_days = len(timeutil.days_between(start, end)) * len(MONITORS)
    result_store.write_counts(result_store.with_fillers(counts, spine, n_monitor_days), store_path)


def _check_and_alert(spark, checks, start, end, stage, store_path, outbox_path) -> DataFrame:
    stored = result_store.read_counts(spark, store_path, start, end)
    verdicts = verdicts_from_counts(spark, stored, checks, start, end)
    outbox.merge_alerts(alert_ops.build_alerts(verdicts, stage), outbox_path, start, end)
    return verdicts


# ---------------------------------------------------------------------------------------------
# The five monitors, one received day each


def _single_monitor(spark: SparkSession, data_dir: str, feature_id: str, platform_id: str, report_date) -> DataFrame:
    pv = tables.read_pageview(spark, data_dir)
    return mon.monitor_counts(pv, catalog.monitor(feature_id, platform_id), params.resolve_day(pv, report_date))


def olgil_epic_android(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Android page views per app version that completed an epic A/B test, outside audio paths."""
    return _single_monitor(spark, data_dir, "olgil_epic", "android", report_date)


def olgil_epic_ios(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """iOS page views per app version in an epic A/B test not completed, outside audio paths."""
    return _single_monitor(spark, data_dir, "olgil_epic", "ios", report_date)


def braze_epic_android(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Android page views per app version that viewed the in-app epic component."""
    return _single_monitor(spark, data_dir, "braze_epic", "android", report_date)


def braze_epic_ios(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """iOS page views per app version that viewed the in-app epic component."""
    return _single_monitor(spark, data_dir, "braze_epic", "ios", report_date)


def olgil_banner_ios(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """iOS page views per app version in a banner A/B test not completed, outside audio paths."""
    return _single_monitor(spark, data_dir, "olgil_banner", "ios", report_date)


# ---------------------------------------------------------------------------------------------
# All monitors over a range


def impressions_by_version(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Per-version counts of all five monitors for every received day of a range, in one scan."""
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    return mon.impressions_by_version(pv, start, end)


def approx_impressions_by_version(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                                  relative_sd: float = 0.01) -> DataFrame:
    """Per-version counts of all five monitors estimated with HyperLogLog++ (a few KB per group).

    Cheaper than the exact counts: each task folds its rows into one sketch per group, so a
    single shuffle moves sketches instead of (group, id) pairs. With ``relative_sd=0.01`` the
    standard error is about 1%, and small groups are counted almost exactly by the sketch's
    linear-counting range.
    """
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    tagged = mon.tag_monitors(pv.where(F.col("received_date").between(F.lit(start), F.lit(end))))
    est = tagged.groupBy("report_date", "monitor_idx", "browser_version").agg(
        F.approx_count_distinct("page_view_id", relative_sd).cast("double").alias("impressions_estimate")
    )
    return mon.label_monitors(est)


def monitor_daily_totals(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Total impressions per monitor and day of the range, 0 on days a monitor saw nothing."""
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    return daily_totals_between(spark, pv, start, end)


def daily_totals_between(spark: SparkSession, pageview: DataFrame, start: date, end: date,
                         day=None) -> DataFrame:
    """Totals of the five monitors per day of ``[start, end]``; ``day`` dates rows (received_date)."""
    if day is None:
        rows = pageview.where(F.col("received_date").between(F.lit(start), F.lit(end)))
    else:
        rows = pageview.where(day.between(F.lit(start), F.lit(end)))
    counts = mon.label_monitors(mon.count_by_version(mon.tag_monitors(rows, MONITORS, day)))
    return mon.daily_totals(counts, mon.monitor_spine(spark, start, end))


# ---------------------------------------------------------------------------------------------
# Scheduled run, backfill, ad hoc run, recheck


def daily_monitoring_run(spark: SparkSession, data_dir: str, as_of=None, stage: str = "PROD",
                         result_store_path: str | None = None, outbox_path: str | None = None) -> DataFrame:
    """The scheduled daily job: verdicts of every check for ``as_of - 1``.

    Stores that day's per-version counts (replacing its partitions) and appends the alerts of
    failing monitors to the outbox once per key and kind, so a rerun changes nothing. A day
    without page views fails every check, since totals come from a spine of monitors.
    """
    store_path = _path(spark, data_dir, "daily_monitoring_run", "result_store", result_store_path)
    outbox_path = _path(spark, data_dir, "daily_monitoring_run", "outbox", outbox_path)
    pv = tables.read_pageview(spark, data_dir)
    day = params.resolve_as_of(pv, as_of) - timedelta(days=1)
    _store_range(spark, pv, day, day, store_path)
    return _check_and_alert(spark, tables.read_monitor_checks(spark, data_dir), day, day, stage, store_path, outbox_path)


def monitor_backfill(spark: SparkSession, data_dir: str, start_date=None, end_date=None, stage: str = "PROD",
                     result_store_path: str | None = None, outbox_path: str | None = None,
                     chunk_days: int = 31, resume: bool = True) -> DataFrame:
    """Re-evaluate every monitor and check for each day of a range, storing counts and alerts.

    Days are processed in chunks of ``chunk_days`` (size it so that one job reads a sensible
    share of the table): each chunk's counts replace its store partitions, its alerts are merged
    into the outbox, and then the chunk is recorded as done.
    With ``resume`` a run that stopped midway continues where it stopped, if range, stage, store
    and outbox are the same. After a finished run the next call evaluates every day afresh, so
    late page views count.
    """
    store_path = _path(spark, data_dir, "monitor_backfill", "result_store", result_store_path)
    outbox_path = _path(spark, data_dir, "monitor_backfill", "outbox", outbox_path)
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    checks = tables.read_monitor_checks(spark, data_dir)
    days = timeutil.days_between(start, end)
    key = hashlib.sha1(f"{start} {end} {stage} {store_path} {outbox_path}".encode()).hexdigest()[:12]
    progress_path = f"{store_path}_progress/{key}"
    schema = "finished_at timestamp, run int, report_date date"
    run, done = 0, set()
    if fs.has_parquet_data(spark, progress_path):
        # The finished days of the last run over this range: bounded by the range length.
        progress = spark.read.schema(schema).parquet(progress_path)
        run = progress.agg(F.max("run")).first()[0]
        done = {r["report_date"] for r in progress.where(F.col("run") == run).select("report_date").collect()}
        if not resume or done.issuperset(days):
            run, done = run + 1, set()
    step = max(1, chunk_days)
    for i in range(0, len(days), step):
        chunk = days[i:i + step]
        if all(d in done for d in chunk):
            continue
        lo, hi = chunk[0], chunk[-1]
        _store_range(spark, pv, lo, hi, store_path)
        _check_and_alert(spark, checks, lo, hi, stage, store_path, outbox_path)
        # The chunk is done: one progress partition per day, rewritten (not added) on a rerun.
        finished = timeutil.day_spine(spark, lo, hi).select(
            F.current_timestamp().alias("finished_at"), F.lit(run).alias("run"), "report_date")
        finished.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "report_date").parquet(
            progress_path)
    stored = result_store.read_counts(spark, store_path, start, end)
    return verdicts_from_counts(spark, stored, checks, start, end)


def selected_monitors_run(spark: SparkSession, data_dir: str, as_of=None, stage: str = "PROD",
                          monitors: Iterable[tuple[str, str]] = (("olgil_epic", "ios"), ("braze_epic", "android")),
                          result_store_path: str | None = None, outbox_path: str | None = None) -> DataFrame:
    """The daily job for chosen (feature_id, platform_id) pairs only, with its store and outbox.

    All names are checked before anything runs: an unknown feature or platform raises
    ``ValueError``. An unsupported pair is logged and gives no rows. A pair given twice counts once.
    """
    chosen = []
    for feature_id, platform_id in sorted(set(monitors)):
        if catalog.reject_reason(feature_id, platform_id) == "unsupported_pair":
            logging.getLogger(__name__).warning("no monitor for feature %r on platform %r", feature_id, platform_id)
        else:
            chosen.append(catalog.monitor(feature_id, platform_id))
    store_path = _path(spark, data_dir, "selected_monitors_run", "result_store", result_store_path)
    outbox_path = _path(spark, data_dir, "selected_monitors_run", "outbox", outbox_path)
    if not chosen:
        return spark.createDataFrame([], schemas.VERDICTS)
    pv = tables.read_pageview(spark, data_dir)
    day = params.resolve_as_of(pv, as_of) - timedelta(days=1)
    return run_and_alert(spark, pv, tables.read_monitor_checks(spark, data_dir), day, chosen, stage, store_path, outbox_path)


def run_and_alert(spark: SparkSession, pageview: DataFrame, checks: DataFrame, day: date, monitors, stage: str,
                  store_path: str, outbox_path: str) -> DataFrame:
    """Verdicts of ``monitors`` for one day; stores their counts and sends their alerts."""
    counts, spine = mon.impressions_by_version(pageview, day, day, monitors), mon.monitor_spine(spark, day, day, monitors)
    result_store.write_counts(result_store.with_fillers(counts, spine, len(monitors)), store_path)
    stored = result_store.read_counts(spark, store_path, day, day).where(mon.monitor_pairs_filter(monitors))
    verdicts = verdicts_from_counts(spark, stored, checks, day, day, monitors)
    outbox.merge_alerts(alert_ops.build_alerts(verdicts, stage), outbox_path, day, day)
    return verdicts


def ad_hoc_monitor_run(spark: SparkSession, data_dir: str, feature_id: str = "olgil_epic",
                       platform_id: str = "android", report_date=None) -> DataFrame:
    """Run one named monitor for one day and return its verdicts.

    The names are validated before any page view is read: an unknown feature, then an unknown
    platform, then an unsupported pair raises ``ValueError`` naming that reason.
    """
    m: Monitor = catalog.monitor(feature_id, platform_id)
    pv = tables.read_pageview(spark, data_dir)
    day = params.resolve_day(pv, report_date)
    counts = mon.monitor_counts(pv, m, day)
    return verdicts_from_counts(spark, counts, tables.read_monitor_checks(spark, data_dir), day, day, [m])


def result_store_write(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                       result_store_path: str | None = None) -> DataFrame:
    """Store per-version counts of all monitors for a range, replacing only those days.

    A monitor-day without matches stores one (NULL, 0) row. Returns the stored rows of the range
    read back with their declared types.
    """
    store_path = _path(spark, data_dir, "result_store_write", "result_store", result_store_path)
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    _store_range(spark, pv, start, end, store_path)
    return result_store.read_counts(spark, store_path, start, end)


def recheck_from_result_store(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                              result_store_path: str | None = None) -> DataFrame:
    """Write the range's counts to the result store, then check them from the store alone."""
    store_path = _path(spark, data_dir, "recheck_from_result_store", "result_store", result_store_path)
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    _store_range(spark, pv, start, end, store_path)
    return recheck_stored(spark, store_path, tables.read_monitor_checks(spark, data_dir), start, end)


def recheck_stored(spark: SparkSession, store_path: str, checks: DataFrame, start: date, end: date) -> DataFrame:
    """Verdicts computed only from stored counts (no page-view scan)."""
    stored = result_store.read_counts(spark, store_path, start, end)
    return verdicts_from_counts(spark, stored, checks, start, end)


# ---------------------------------------------------------------------------------------------
# Summaries and alerts


def check_summary(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Per monitor and day: all check lines in check order, and whether every check passed."""
    return alert_ops.check_summary(backfill_verdicts(spark, data_dir, start_date, end_date))


def failure_message(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Per monitor and day with a failed check: the alert body listing only the failed checks."""
    return alert_ops.failure_message(backfill_verdicts(spark, data_dir, start_date, end_date))


def build_alerts(spark: SparkSession, data_dir: str, start_date=None, end_date=None, stage: str = "PROD",
                 outbox_path: str | None = None) -> DataFrame:
    """Routed alert rows, one per failing monitor and day; also merged into the outbox once."""
    outbox_path = _path(spark, data_dir, "build_alerts", "outbox", outbox_path)
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    # Checkpointed so the alerts are computed once, for the merge and for the caller.
    alerts = alert_ops.build_alerts(backfill_verdicts(spark, data_dir, start, end), stage).checkpoint()
    outbox.merge_alerts(alerts, outbox_path, start, end)
    return alerts


def alert_outbox_merge(spark: SparkSession, data_dir: str, start_date=None, end_date=None, stage: str = "PROD",
                       outbox_path: str | None = None) -> DataFrame:
    """Add a range's alerts to the outbox exactly once; returns the outbox rows of the range."""
    outbox_path = _path(spark, data_dir, "alert_outbox_merge", "outbox", outbox_path)
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    alerts = alert_ops.build_alerts(backfill_verdicts(spark, data_dir, start, end), stage)
    outbox.merge_alerts(alerts, outbox_path, start, end)
    return outbox.read_outbox(spark, outbox_path, start, end)


# ---------------------------------------------------------------------------------------------
# Catalog jobs


def scheduler_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitors a scheduled run evaluates, with their number of checks; runs nothing."""
    checks = check_ops.monitor_checks_of(tables.read_monitor_checks(spark, data_dir))
    n = checks.groupBy("feature_id", "platform_id").agg(F.count(F.lit(1)).alias("n_checks"))
    pairs = spark.createDataFrame([(m.feature_id, m.platform_id) for m in MONITORS],
                                  "feature_id string, platform_id string")
    return pairs.join(n, ["feature_id", "platform_id"], "left").select(
        "feature_id", "platform_id", F.coalesce(F.col("n_checks"), F.lit(0)).cast("long").alias("n_checks")
    )


def validate_check_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row with the first reason it names no monitor, or NULL when it is valid."""
    checks = tables.read_monitor_checks(spark, data_dir)
    return checks.select("feature_id", "platform_id", "check_index", "expected",
                         catalog.reject_reason_col().alias("reject_reason"))


_CHECK_LINE = r"[^\n]*: Actual impressions: ([0-9]+) \| Expected impressions: ([0-9]+) \| Percentage: "


def alert_outbox_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent alerts whose monitor and day now pass, because page views arrived after the alert.

    The thresholds are those written in the alert. An alert is listed when today's total is above
    every one of them. The outbox is only read.
    """
    sent = spark.read.parquet(tables.table_path(data_dir, "alert_outbox"))
    sent = sent.where((F.col("kind") == "check_failed") & mon.monitor_pairs_filter())

    def numbers(group: int) -> Column:
        found = F.regexp_extract_all("message", F.lit(_CHECK_LINE), F.lit(group))
        return F.transform(found, lambda x: x.cast("long"))

    sent = sent.select(*MONITOR_KEY, F.array_max(numbers(2)).alias("expected"), F.element_at(numbers(1), 1).alias("actual_then"))
    pv = tables.read_pageview(spark, data_dir)
    days = [r[0] for r in sent.select("report_date").distinct().collect()]  # at most one a day of alerts
    counts = mon.label_monitors(mon.count_by_version(mon.tag_monitors(pv.where(F.col("received_date").isin(days)))))
    totals = counts.groupBy(*MONITOR_KEY).agg(F.sum("impressions").cast("long").alias("total"))
    now = F.coalesce("total", F.lit(0)).alias("actual_now")
    return sent.join(totals, MONITOR_KEY, "left").select(*MONITOR_KEY, "expected", "actual_then", now).where("actual_now > expected")
