"""Run-log jobs: decode, validate, triage and the worker that turns finished runs into alerts."""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.catalog import MONITORS
from lakewatch.operators import alerts as alert_ops
from lakewatch.operators import monitors as mon
from lakewatch.operators import runlog
from lakewatch.plans import monitoring, params
from lakewatch.sources import fs, outbox, tables
from lakewatch.sources.schemas import MONITOR_KEY


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.validate(runlog.decode(tables.read_run_log(spark, data_dir)))


def decode_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with typed feature, platform and execution ids, or flagged as malformed."""
    return runlog.decode(tables.read_run_log(spark, data_dir))


def validate_run_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each message accepted or with its first rejection reason.

    Writes the accepted records and a quarantine of the rejected ones (with their reason) under
    ``output_dir``, each run in a partition of its own, and returns this run's rows read back.
    """
    out = output_dir or fs.job_dir(spark, data_dir, "validate_run_log")
    validated = _validated(spark, data_dir)
    run = _new_run(spark, data_dir)
    _write_run(runlog.accepted(validated), run, f"{out}/accepted")
    _write_run(runlog.rejected(validated), run, f"{out}/quarantine")
    # Read back with the known schema: either table may hold no rows.
    columns = validated.columns
    schema = T.StructType([*validated.schema.fields, T.StructField("run", T.StringType())])
    parts = [spark.read.schema(schema).parquet(f"{out}/{t}").where(F.col("run") == run) for t in ("accepted", "quarantine")]
    return parts[0].unionByName(parts[1]).select(*columns)


def _new_run(spark: SparkSession, data_dir: str) -> str:
    """Name of a run's partitions: the newest message it covers, then the time it started.

    The greatest name is the newest state of the log, so consumers of the requeue table read that
    partition alone; rows of earlier runs are never mixed in.
    """
    newest = tables.read_run_log(spark, data_dir).agg(F.max(F.unix_micros("sent_at"))).first()[0] or 0
    return f"sent-{newest:020}-at-{time.time_ns()}"


def _write_run(rows: DataFrame, run: str, path: str) -> None:
    """Add ``rows`` as the partition ``run``, in as many files as their size asks for."""
    rows.withColumn("run", F.lit(run)).hint("rebalance").write.mode("append").partitionBy("run").parquet(path)


def encode_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages as canonical JSON queue messages."""
    return runlog.encode(runlog.accepted(_validated(spark, data_dir)))


def _triaged(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.triage(_validated(spark, data_dir))


def triage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages labelled check, alert or pending."""
    return _triaged(spark, data_dir).select(*runlog.TRIAGE_COLUMNS)


def run_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every monitoring-query execution, with its number of messages."""
    return runlog.latest_state(_triaged(spark, data_dir)).select(*runlog.LATEST_COLUMNS)


def stuck_runs(spark: SparkSession, data_dir: str, as_of=None, max_age_minutes: int = 60) -> DataFrame:
    """Executions polled without end: latest state not final and older than the age limit.

    ``as_of`` defaults to the time of the newest message in the log.
    """
    triaged = _triaged(spark, data_dir)
    as_of = params.as_timestamp(as_of)
    if as_of is None:
        as_of = tables.read_run_log(spark, data_dir).agg(F.max("sent_at")).first()[0]
    return runlog.stuck(triaged, as_of, max_age_minutes)


def run_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of executions that failed or were cancelled, per monitor and report day."""
    return runlog.failure_rate(runlog.latest_state(_triaged(spark, data_dir)))


def run_poll_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions, polls per execution and time to a final state, per monitor."""
    return runlog.poll_stats(runlog.latest_state(_triaged(spark, data_dir)))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered again within 10 seconds with the same body and state."""
    return runlog.redelivered(tables.read_run_log(spark, data_dir))


def requeue_pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll messages, due 180 seconds after the latest message, for unfinished executions."""
    return runlog.requeue(_triaged(spark, data_dir))


def worker_alerts(spark: SparkSession, triaged: DataFrame, pageview: DataFrame, checks: DataFrame,
                  stage: str) -> DataFrame:
    """Alerts for triaged messages: ``run_failed`` for failed runs, ``check_failed`` for checked
    runs whose monitor fails a check on its report day. One row per key and kind.

    Only the days and monitors that some message asks to check are counted. They are at most the five
    monitors of each day that the log covers, so they are collected and the days pushed into the scan.
    """
    run_failed = alert_ops.run_failed_alerts(triaged.where(F.col("action") == "alert"), stage)
    to_check = triaged.where(F.col("action") == "check").select(*MONITOR_KEY).distinct()
    asked = to_check.collect()
    days: list[date] = sorted({r["report_date"] for r in asked})
    if not days:
        return run_failed
    rows = pageview.where(F.col("received_date").isin(days))
    pairs = {(r["feature_id"], r["platform_id"]) for r in asked}
    monitors = [m for m in MONITORS if (m.feature_id, m.platform_id) in pairs]
    counts = mon.label_monitors(mon.count_by_version(mon.tag_monitors(rows, monitors)), monitors)
    verdicts = monitoring.verdicts_from_counts(spark, counts, checks, days[0], days[-1], monitors)
    checked = alert_ops.build_alerts(verdicts, stage).join(to_check, MONITOR_KEY, "left_semi")
    return run_failed.unionByName(checked)


def run_log_worker(spark: SparkSession, data_dir: str, stage: str = "PROD", output_dir: str | None = None) -> DataFrame:
    """The worker over the whole run log.

    Quarantines rejected messages with their reason, writes poll messages for pending runs (both
    in a partition for this run), appends the alerts to the outbox once per key and kind, and returns the
    alert rows.
    """
    out = output_dir or fs.job_dir(spark, data_dir, "run_log_worker")
    validated = _validated(spark, data_dir)
    run = _new_run(spark, data_dir)
    _write_run(runlog.rejected(validated), run, f"{out}/quarantine")
    triaged = runlog.triage(validated)
    _write_run(runlog.requeue(triaged), run, f"{out}/requeue")
    # Checkpointed so the alerts are computed once, for the merge and for the caller.
    alerts = worker_alerts(spark, triaged, tables.read_pageview(spark, data_dir),
                           tables.read_monitor_checks(spark, data_dir), stage).checkpoint()
    outbox.merge_alerts(alerts, f"{out}/outbox")
    return alerts


def run_log_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected queue messages per sent day and reason, to watch the quarantine."""
    return runlog.reject_summary(_validated(spark, data_dir))
