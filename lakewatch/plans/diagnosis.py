"""Jobs that explain failing monitors and watch over the monitoring itself.

They tell missing data from a broken feature or a wrong threshold, find releases and features that
lost page views, and find and make up for days whose results nobody checked.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.catalog import MONITORS
from lakewatch.operators import alerts as alert_ops
from lakewatch.operators import checks as check_ops
from lakewatch.operators import diagnosis, runlog
from lakewatch.operators import monitors as mon
from lakewatch.plans import monitoring, params
from lakewatch.sources import fs, outbox, result_store, schemas, tables
from lakewatch.sources.schemas import MONITOR_KEY

WEEK = timedelta(days=diagnosis.BASELINE_DAYS)


def monitor_funnel(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Page views left after each condition of every monitor and day, to see which one lost them."""
    pv = tables.read_pageview(spark, data_dir)
    return diagnosis.funnel(pv, *params.resolve_range(pv, start_date, end_date)).drop("total_impressions")


def failure_diagnosis(spark: SparkSession, data_dir: str, start_date=None, end_date=None, ratio: float = 0.5) -> DataFrame:
    """The condition that lost the page views of each monitor and day with a failed check.

    A condition is at fault when its share of the page views fell below ``ratio`` times its share in
    the seven days before. None at fault (NULL) points to the threshold, or to missing history. The
    totals that fail and the funnel come from one scan.
    """
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    values = [*diagnosis.FUNNEL, "total_impressions"]
    daily = diagnosis.funnel(pv, start - WEEK, end)
    counts = diagnosis.with_baseline(daily, MONITOR_KEY[1:], values, start, end)
    checks = check_ops.monitor_checks_of(tables.read_monitor_checks(spark, data_dir))
    lowest = checks.groupBy("feature_id", "platform_id").agg(F.max("expected").alias("expected"))
    failing = counts.join(lowest, ["feature_id", "platform_id"]).where("total_impressions <= expected")
    return diagnosis.lost_condition(failing, ratio)


def release_regression(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Impressions per page view of each monitor and app version, beside all other versions' rate."""
    pv = tables.read_pageview(spark, data_dir)
    return diagnosis.release_regression(pv, *params.resolve_range(pv, start_date, end_date))


def feature_drop_scan(spark: SparkSession, data_dir: str, start_date=None, end_date=None, ratio: float = 0.5,
                      min_baseline: float = 20) -> DataFrame:
    """Days on which an A/B test or an in-app component lost most of its page views on a platform.

    No monitor needs to exist for it. Tests that ended on purpose are found too.
    """
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    return diagnosis.feature_drops(pv, start, end, ratio, min_baseline)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = runlog.validate(runlog.decode(tables.read_run_log(spark, data_dir)))
    return runlog.latest_state(runlog.triage(validated))


def monitoring_coverage(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Whether each monitor's results were ever checked, for each day of a range.

    Queries that never start or never end alert nobody; here they show as ``not_started`` and
    ``unfinished``. Without dates the range covers all report days of the run log.
    """
    latest = _latest(spark, data_dir)
    start, end = params.as_date(start_date), params.as_date(end_date)
    if start is None or end is None:
        first, last = diagnosis.report_span(latest)
        start, end = start or first, end or last
    return diagnosis.coverage(latest, start, end)


def missed_days_catch_up(spark: SparkSession, data_dir: str, start_date=None, end_date=None, stage: str = "PROD",
                         result_store_path: str | None = None, outbox_path: str | None = None) -> DataFrame:
    """Run the monitors for the days of a range on which their results were never checked.

    Stores counts and sends alerts for those monitors and days only. The run log does not change, so
    a second run gives the same rows and no new alert.
    """
    out = fs.job_dir(spark, data_dir, "missed_days_catch_up")
    store_path, outbox_path = result_store_path or f"{out}/result_store", outbox_path or f"{out}/outbox"
    pv = tables.read_pageview(spark, data_dir)
    start, end = params.resolve_range(pv, start_date, end_date)
    # Checkpointed: the run log is read once for the days, the spine and the outcomes.
    missed = diagnosis.coverage(_latest(spark, data_dir), start, end).where("outcome <> 'checked'").checkpoint()
    days = sorted(r[0] for r in missed.select("report_date").distinct().collect())  # at most the range
    if not days:
        return spark.createDataFrame([], schemas.VERDICTS).withColumn("outcome", F.lit(""))
    spine = missed.select(*MONITOR_KEY)
    counts = mon.label_monitors(mon.count_by_version(mon.tag_monitors(pv.where(F.col("received_date").isin(days)))))
    counts = counts.join(spine, MONITOR_KEY, "left_semi")
    result_store.write_counts(result_store.with_fillers(counts, spine, len(days) * len(MONITORS)), store_path)
    stored = result_store.read_counts(spark, store_path, days[0], days[-1])
    checks = check_ops.monitor_checks_of(tables.read_monitor_checks(spark, data_dir))
    verdicts = check_ops.apply_checks(mon.daily_totals(stored, spine), checks)
    outbox.merge_alerts(alert_ops.build_alerts(verdicts, stage), outbox_path, days[0], days[-1])
    return verdicts.join(missed.select(*MONITOR_KEY, "outcome"), MONITOR_KEY)


def guarded_daily_run(spark: SparkSession, data_dir: str, as_of=None, stage: str = "PROD", min_share: float = 0.5,
                      result_store_path: str | None = None, outbox_path: str | None = None) -> DataFrame:
    """The daily run for platforms whose page views have arrived; one alert for each that is held.

    A platform is held when its page views of the day are below ``min_share`` times their mean over
    the seven days before. A later run can find the rows there and check the monitors after all.
    """
    out = fs.job_dir(spark, data_dir, "guarded_daily_run")
    store_path, outbox_path = result_store_path or f"{out}/result_store", outbox_path or f"{out}/outbox"
    pv = tables.read_pageview(spark, data_dir)
    day = params.resolve_as_of(pv, as_of) - timedelta(days=1)
    views = diagnosis.with_baseline(diagnosis.platform_views(pv, day - WEEK, day), ["platform_id"], ["page_views"], day, day)
    seen = {r["platform_id"]: (r["page_views"], r["before_page_views"] / diagnosis.BASELINE_DAYS) for r in views.collect()}
    seen = {p: seen.get(p, (0, 0.0)) for p in {m.platform_id for m in MONITORS}}
    held = {p for p, (now, baseline) in seen.items() if now < min_share * baseline}
    checked = [m for m in MONITORS if m.platform_id not in held]
    failed: dict[tuple[str, str], int] = {}
    if checked:
        checks = tables.read_monitor_checks(spark, data_dir)
        verdicts = monitoring.run_and_alert(spark, pv, checks, day, checked, stage, store_path, outbox_path)
        failing = verdicts.where(~F.col("is_acceptable")).groupBy("feature_id", "platform_id").count()
        failed = {(r[0], r[1]): r[2] for r in failing.collect()}
    if held:
        keys = spark.createDataFrame([(day, "page_views", p, *seen[p]) for p in sorted(held)], f"{schemas.KEY_DDL}, now long, baseline double")
        message = F.format_string("Only %d page views have arrived; the mean of the seven days before is %.1f. The monitors of this platform were not run.", "now", "baseline")
        outbox.merge_alerts(alert_ops.alert_rows(keys, "data_incomplete", message, stage), outbox_path, day, day)
    rows = [
        (day, m.feature_id, m.platform_id, *seen[m.platform_id], "held" if m.platform_id in held else "checked",
         None if m.platform_id in held else failed.get((m.feature_id, m.platform_id), 0))
        for m in MONITORS
    ]
    return spark.createDataFrame(rows, f"{schemas.KEY_DDL}, page_views long, baseline double, state string, n_failed long")
