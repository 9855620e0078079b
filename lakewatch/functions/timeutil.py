"""UTC calendar helpers that do not depend on the session time zone, and day spines."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (an instant)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC day."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)) * F.lit(_MICROS_PER_DAY))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def days_between(start: date, end: date) -> list[date]:
    if end < start:
        raise ValueError(f"empty date range {start} .. {end}")
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def day_spine(spark: SparkSession, start: date, end: date, n_groups: int = 1) -> DataFrame:
    """One row per (day, group index) for every day of ``[start, end]``.

    Generated from ``spark.range`` with arithmetic, not from the data, so a day without rows
    still has its row.
    """
    n_days = len(days_between(start, end))
    return spark.range(n_days * n_groups).select(
        F.date_add(F.lit(start), (F.col("id") / n_groups).cast("int")).alias("report_date"),
        (F.col("id") % n_groups).cast("int").alias("group_idx"),
    )
