"""Jobs of the SQL-text monitors: validate the texts, run them for a day, alert on them."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.catalog import CHECK_NAME
from lakewatch.functions import timeutil
from lakewatch.functions import verdict_text as vt
from lakewatch.operators import alerts as alert_ops
from lakewatch.operators import custom
from lakewatch.plans import params
from lakewatch.sources import fs, outbox, schemas, tables

# Date bound to ``:day`` when only compiling: validity must not depend on the day or the data.
COMPILE_DAY = date(1970, 1, 1)


def validate_custom_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does each text parse and resolve against ``pageview`` and return a label and a count?

    The texts are compiled against an empty table with the page-view schema, so the answer does
    not depend on the data and no page-view row is read.
    """
    catalog = custom.load_catalog(tables.read_custom_monitors(spark, data_dir))
    session = custom.monitor_session(spark, lambda s: s.createDataFrame([], schemas.PAGEVIEW))
    rows = []
    for m in catalog:
        c = custom.compile_monitor(session, m, COMPILE_DAY)
        rows.append((m.feature_id, c.is_valid, c.n_columns))
    return spark.createDataFrame(rows, custom.VALIDATION_SCHEMA)


def custom_monitor_run(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Run every SQL-text monitor for one day and check its summed count against its threshold.

    A text that does not compile or fails while running becomes a FAILED run; the others still
    give verdicts.
    """
    day = params.resolve_day(tables.read_pageview(spark, data_dir), report_date)
    return spark.createDataFrame(_run(spark, data_dir, day), custom.RUN_SCHEMA)


def _run(spark: SparkSession, data_dir: str, day: date) -> list[tuple]:
    catalog = custom.load_catalog(tables.read_custom_monitors(spark, data_dir))
    session = custom.monitor_session(spark, lambda s: tables.read_pageview(s, data_dir))
    compiled = [custom.compile_monitor(session, m, day) for m in catalog]
    return custom.run_rows(compiled, custom.run_totals({c.monitor.feature_id: c for c in compiled}), day)


def custom_monitor_trial(spark: SparkSession, data_dir: str, start_date=None, end_date=None, p: float = 0.05) -> DataFrame:
    """How often each SQL-text monitor would have alerted in a range, and a threshold that fits.

    Every text runs for every day, one job per text, so each job reads a day at a time as the daily
    run would. ``suggested_expected`` lets the share ``p`` of the days that ran fail. Nothing is
    stored and no alert is sent.
    """
    if not 0 < p <= 1:
        raise ValueError(f"p must be above 0 and at most 1, not {p}")
    days = timeutil.days_between(*params.resolve_range(tables.read_pageview(spark, data_dir), start_date, end_date))
    session = custom.monitor_session(spark, lambda s: tables.read_pageview(s, data_dir))
    rows = []
    for m in custom.load_catalog(tables.read_custom_monitors(spark, data_dir)):
        totals = custom.run_totals({str(day): custom.compile_monitor(session, m, day) for day in days})
        ran = sorted(t for t in totals.values() if t is not None)
        failed = len(days) - len(ran)
        low = failed + sum(t <= m.expected for t in ran)
        # In decimal, so that a share of the days that is a whole number is not rounded up.
        fit = ran[math.ceil(Decimal(str(p)) * len(ran)) - 1] if ran else None
        bounds = (ran[0], ran[-1], max(fit - 1, 0)) if ran else (None,) * 3
        rows.append((m.feature_id, m.platform_id, len(days), failed, low, *bounds))
    counts = ("n_days", "n_run_failed", "n_alert_days", "min_actual", "max_actual", "suggested_expected")
    return spark.createDataFrame(rows, "feature_id string, platform_id string, " + ", ".join(f"{c} long" for c in counts))


def custom_monitor_alerts(spark: SparkSession, data_dir: str, report_date=None, stage: str = "PROD",
                          outbox_path: str | None = None) -> DataFrame:
    """Alerts of the SQL-text monitors for one day: ``run_failed`` for texts that could not run,
    ``check_failed`` for totals at or below the threshold; appended to the outbox once."""
    outbox_path = outbox_path or f"{fs.job_dir(spark, data_dir, 'custom_monitor_alerts')}/outbox"
    day = params.resolve_day(tables.read_pageview(spark, data_dir), report_date)
    runs = spark.createDataFrame(_run(spark, data_dir, day), custom.RUN_SCHEMA)
    failed = alert_ops.alert_rows(runs.where(F.col("state") == "FAILED"), "run_failed",
                                  F.lit(vt.RUN_FAILED_MESSAGE), stage)
    below = runs.where((F.col("state") == "SUCCEEDED") & ~F.col("is_acceptable"))
    change = vt.percentage_change(F.col("actual"), F.col("expected"))
    message = F.concat(
        F.lit(vt.FAILURE_HEADING + "\n\n"),
        vt.summary_line(F.lit(CHECK_NAME), vt.result_information(F.col("actual"), F.col("expected"), change)),
    )
    alerts = failed.unionByName(alert_ops.alert_rows(below, "check_failed", message, stage))
    outbox.merge_alerts(alerts, outbox_path, day, day)
    return alerts


def custom_monitor_checks_run(spark: SparkSession, data_dir: str, report_date=None, stage: str = "PROD",
                              outbox_path: str | None = None) -> DataFrame:
    """Run every SQL-text monitor for one day and apply its whole list of checks.

    Checks come from ``custom_monitor_checks``. Returns one row per monitor and check; a text that
    fails gives FAILED rows without values. At most one alert per monitor goes to the outbox:
    ``run_failed`` for a failed text, even without checks, or ``check_failed`` with the failed checks.
    """
    outbox_path = outbox_path or f"{fs.job_dir(spark, data_dir, 'custom_monitor_checks_run')}/outbox"
    day = params.resolve_day(tables.read_pageview(spark, data_dir), report_date)
    runs = spark.createDataFrame(_run(spark, data_dir, day), custom.RUN_SCHEMA).drop("expected", "is_acceptable")
    checks = spark.read.parquet(tables.table_path(data_dir, "custom_monitor_checks"))
    checks = checks.select("feature_id", "check_index", "check_name", "expected").distinct()
    actual, expected = F.col("actual"), F.col("expected")
    information = vt.result_information(actual, expected, vt.percentage_change(actual, expected))
    rows = runs.join(checks, "feature_id").select(
        "report_date", "feature_id", "platform_id", "state", "check_index", "check_name", "actual", "expected",
        (actual > expected).alias("is_acceptable"), F.when(actual.isNotNull(), information).alias("result_information"),
    )
    failed = alert_ops.run_failed_alerts(runs.where(F.col("state") == "FAILED"), stage)
    alerts = failed.unionByName(alert_ops.build_alerts(rows.where(F.col("state") == "SUCCEEDED"), stage))
    outbox.merge_alerts(alerts, outbox_path, day, day)
    return rows
