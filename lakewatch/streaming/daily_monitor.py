"""Continuous monitoring: verdicts per UTC event day once the day has settled.

Two streaming queries read the page-view stream:

* ``progress`` keeps, per event day, the greatest ``ts`` seen (one tiny state row per day).
  Day E is settled once a row with ``ts >= E + 1 day + 12 hours`` has been seen, the same wait the
  scheduled run has before it checks yesterday at noon.
* ``counts`` adds each batch's distinct page views to a table and counts the touched event days
  again from it (:mod:`lakewatch.streaming.seen_views`), so a late row always updates its day.

Once both queries have caught up, the settled days whose totals changed, and settled days not
yet reported, get their verdicts recomputed from the small per-day totals and upserted into an
exactly-once verdict log; alerts of failing settled days go to the outbox once per key and kind.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions import timeutil
from lakewatch.operators import alerts as alert_ops
from lakewatch.operators import checks as check_ops
from lakewatch.operators import monitors as mon
from lakewatch.sources import fs, outbox, schemas, tables
from lakewatch.streaming import runner
from lakewatch.streaming.seen_views import SeenViews
from lakewatch.streaming.sinks import UpsertLog

SETTLE_AFTER = timedelta(days=1, hours=12)
COUNTS_SCHEMA = "report_date date, feature_id string, platform_id string, impressions long"
VERDICT_KEY = ["report_date", "feature_id", "platform_id", "check_index"]


def progress_stream(source: DataFrame) -> DataFrame:
    rows = source.where(F.col("ts").isNotNull())
    return rows.groupBy(timeutil.utc_date(F.col("ts")).alias("report_date")).agg(F.max("ts").alias("max_ts"))


def settled_range(spark: SparkSession, progress: UpsertLog) -> tuple[date, date] | None:
    """(earliest event day, last settled day), or None before any day has settled."""
    if not progress.exists(spark):
        return None
    # In hours: an interval of days would follow the session's clock changes.
    wait = F.make_interval(hours=F.lit(int(SETTLE_AFTER.total_seconds()) // 3600))
    row = progress.read_latest(spark).agg(
        F.min("report_date").alias("first"),
        timeutil.utc_date(F.max("max_ts") - wait).alias("last"),
    ).first()
    if row["first"] is None or row["last"] < row["first"]:
        return None
    return row["first"], row["last"]


class DailyMonitorStream:
    """Paths and state of one continuous monitoring job."""

    def __init__(self, spark: SparkSession, out: str, checks: DataFrame, stage: str):
        self.spark = spark
        self.out = out
        self.checks = checks
        self.stage = stage
        self.progress = UpsertLog(f"{out}/progress", ["report_date"])
        self.counts = UpsertLog(f"{out}/counts", ["report_date", "feature_id", "platform_id"])
        self.seen = SeenViews(f"{out}/seen_views")
        self.verdicts = UpsertLog(f"{out}/verdicts", VERDICT_KEY)
        self.reports = UpsertLog(f"{out}/reports", ["report_id"], snapshot_every=0)
        self.outbox_path = f"{out}/outbox"

    def write_progress(self, batch: DataFrame, batch_id: int) -> None:
        self.progress.write(batch, batch_id)

    def write_counts(self, batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("ts").isNotNull())
        counts = self.seen.count_with(mon.tag_monitors(dated, day=timeutil.utc_date(F.col("ts"))), batch_id)
        self.counts.write(mon.label_monitors(counts), batch_id)

    def report(self) -> None:
        """Upsert verdicts (and alerts) of settled days whose totals changed or were never reported.

        Runs after the counts query has caught up with at least the input the progress query has
        seen, so a settled day is reported with all of its rows. Each report records the last
        counts batch it took into account (``reports``); the next report looks only at counts
        batches after it, plus days that have settled since.
        """
        span = settled_range(self.spark, self.progress)
        if span is None:
            return
        first, last = span
        seen_upto, report_id, reported = -1, 0, set()
        if self.reports.exists(self.spark):
            row = self.reports.read_all(self.spark).agg(F.max("counts_upto"), F.max("report_id")).first()
            seen_upto, report_id = row[0], row[1] + 1
            if self.verdicts.exists(self.spark):
                # Verdicts of a report that stopped before its alerts do not count as reported.
                finished = self.verdicts.read_latest(self.spark, upto=row[1])
                verdict_days = finished.select("report_date").distinct()
                reported = {r[0] for r in verdict_days.collect()}
        touched, counts_upto = set(), None
        if self.counts.exists(self.spark):  # without any match every settled day has a total of 0
            fresh_counts = self.counts.read_all(self.spark).where(F.col("batch_id") > seen_upto)
            touched_row = fresh_counts.agg(F.collect_set("report_date"), F.max("batch_id")).first()
            touched, counts_upto = set(touched_row[0] or []), touched_row[1]
        days = [d for d in timeutil.days_between(first, last) if d in touched or d not in reported]
        if days:
            counts = self.counts.read_latest(self.spark, COUNTS_SCHEMA).where(F.col("report_date").isin(days))
            spine = mon.monitor_spine(self.spark, days[0], days[-1]).where(F.col("report_date").isin(days))
            verdicts = check_ops.apply_checks(mon.daily_totals(counts, spine), check_ops.monitor_checks_of(self.checks))
            self.verdicts.write(verdicts, report_id)
            written = self.verdicts.read_all(self.spark).where(F.col("batch_id") == report_id).drop("batch_id")
            outbox.merge_alerts(alert_ops.build_alerts(written, self.stage), self.outbox_path, days[0], days[-1])
        upto = counts_upto if counts_upto is not None else seen_upto
        marker = self.spark.createDataFrame([(report_id, upto)], "report_id long, counts_upto long")
        self.reports.write(marker, report_id)

    def latest_verdicts(self) -> DataFrame:
        return self.verdicts.read_latest(self.spark, schemas.VERDICTS).select(*[f.name for f in schemas.VERDICTS.fields])


def daily_monitor_stream(spark: SparkSession, data_dir: str, stage: str = "PROD", output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Monitor the page views available now and return the verdict sink; run it periodically.

    Order matters: the progress query runs first, then the counts query, whose input is the same
    files plus any that arrived meanwhile, and only then are settled days reported. Counts thus
    always cover the rows that settled a day, and no alert comes from a partly counted day. Each
    run continues from the checkpoints, so triggering the job every few minutes gives continuous
    monitoring with exactly-once verdicts and alerts, and no row is ever dropped as late.
    """
    out = output_dir or fs.job_dir(spark, data_dir, "daily_monitor_stream")
    job = DailyMonitorStream(spark, out, tables.read_monitor_checks(spark, data_dir), stage)

    def source() -> DataFrame:
        return tables.read_stream(spark, data_dir, "pageview", max_files_per_trigger)

    runner.run_to_end(runner.start(progress_stream(source()), job.write_progress, f"{out}/checkpoint_progress"))
    runner.run_to_end(runner.start(source(), job.write_counts, f"{out}/checkpoint_counts"))
    job.report()
    return job.latest_verdicts()
