"""The error alarm over function error metrics read as a stream.

Per-(component, five-minute period) sums are kept in Spark's state store and emitted in update
mode; every update is upserted into an exactly-once log, so the sink ends with each period's
final sum. No watermark is set because rows are never dropped as late: state holds one small row
per component and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import errors
from lakewatch.sources import fs, tables
from lakewatch.streaming import runner
from lakewatch.streaming.sinks import UpsertLog

KEY = ["component", "window_start"]


def error_rate_alarm_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alarm over the function error table as a stream; returns the firing periods.

    Reruns continue from the checkpoint: input already processed is not counted again.
    """
    out = output_dir or fs.job_dir(spark, data_dir, "error_rate_alarm_stream")
    log = UpsertLog(f"{out}/sink", KEY)
    source = tables.read_stream(spark, data_dir, "function_errors", max_files_per_trigger)
    query = runner.start(errors.period_sums(source), log.write, f"{out}/checkpoint")
    runner.run_to_end(query)
    return firing_periods(spark, log)


def firing_periods(spark: SparkSession, log: UpsertLog) -> DataFrame:
    schema = "component string, window_start timestamp, window_end timestamp, errors long"
    return errors.firing(log.read_latest(spark, schema)).select("component", "window_start", "window_end", "errors")
