"""The run-log worker on the queue read as a stream.

Each micro-batch is decoded, validated and triaged as in the batch worker. Rejected messages go
to a quarantine partition of that batch and poll messages for pending runs to a requeue partition
(both overwritten on replay), and alerts are merged into the outbox with an anti join on
(report_date, feature_id, platform_id, kind). A key whose records arrive in several batches, or a
batch replayed after a restart, therefore adds each alert once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import runlog
from lakewatch.plans.runs import worker_alerts
from lakewatch.sources import fs, outbox, tables
from lakewatch.streaming import runner
from lakewatch.streaming.sinks import UpsertLog


def run_log_stream_worker(spark: SparkSession, data_dir: str, stage: str = "PROD", output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the run log as a stream; returns the alerts in the outbox."""
    out = output_dir or fs.job_dir(spark, data_dir, "run_log_stream_worker")
    quarantine = UpsertLog(f"{out}/quarantine", ["record_id"])
    requeue = UpsertLog(f"{out}/requeue", ["query_execution_id"])
    outbox_path = f"{out}/outbox"
    pageview = tables.read_pageview(spark, data_dir)
    checks = tables.read_monitor_checks(spark, data_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        validated = runlog.validate(runlog.decode(batch))
        quarantine.write(runlog.rejected(validated), batch_id)
        triaged = runlog.triage(validated)
        requeue.write(runlog.requeue(triaged), batch_id)
        # Checkpointed: the merge reads the alerts twice (their dates, then the rows).
        outbox.merge_alerts(worker_alerts(spark, triaged, pageview, checks, stage).checkpoint(), outbox_path)

    source = tables.read_stream(spark, data_dir, "run_log", max_files_per_trigger)
    runner.run_to_end(runner.start(source, process, f"{out}/checkpoint", output_mode="append"))
    return outbox.read_outbox(spark, outbox_path)
