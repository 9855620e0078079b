"""Jobs over the service's own function error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import errors
from lakewatch.sources import tables


def error_rate_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five-minute period in which a function had at least one error."""
    return errors.alarm(tables.read_function_errors(spark, data_dir))


def error_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back firing periods of each function merged into incidents."""
    return errors.episodes(errors.alarm(tables.read_function_errors(spark, data_dir)))


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly errors, invocations and error rate per function."""
    return errors.by_hour(tables.read_function_errors(spark, data_dir))
