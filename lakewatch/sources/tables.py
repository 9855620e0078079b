"""Readers of the input tables, batch and streaming.

A table is named ``<data_dir>/<name>.parquet``: one file or a directory of part files (for
``pageview`` usually partitioned by ``received_date``). Each reader declares its schema, so a
filter on ``received_date`` becomes a partition filter or a pushed parquet filter, and only the
columns a plan uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch import catalog
from lakewatch.sources import fs, schemas

TABLE_SCHEMAS = {
    "pageview": schemas.PAGEVIEW,
    "run_log": schemas.RUN_LOG,
    "function_errors": schemas.FUNCTION_ERRORS,
    "monitor_checks": schemas.MONITOR_CHECKS,
    "custom_monitors": schemas.CUSTOM_MONITORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_pageview(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pageview")


def read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def read_function_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "function_errors")


def read_monitor_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check catalog. Exact copies of a row would check a monitor twice, so they are dropped.

    Without a ``monitor_checks`` table the production thresholds apply, one check per monitor.
    """
    if not fs.exists(spark, table_path(data_dir, "monitor_checks")):
        rows = [(f, p, 0, catalog.CHECK_NAME, int(t)) for (f, p), t in catalog.DEFAULT_THRESHOLDS.items()]
        return spark.createDataFrame(rows, schemas.MONITOR_CHECKS)
    return read_table(spark, data_dir, "monitor_checks").distinct()


def read_custom_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "custom_monitors")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one input table.

    A directory table is watched as a whole. A table kept as a single file is read through its
    folder with a glob filter, since a file stream source needs a directory.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
