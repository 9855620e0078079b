"""Parameter defaults of the jobs, resolved from the tables when the caller passes none.

Production callers pass explicit dates. Without them a job covers the whole table: a range job
takes every received day from the first to the last, and a single-day job takes the last UTC
day on which events occurred (the day a daily run started right after it would check). The
span is one small aggregate: a range reads only ``received_date`` (the partition key), a day
only ``ts``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.functions import timeutil


def as_date(value: date | str | None) -> date | None:
    if value is None or isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, datetime):
        return value.date()
    return date.fromisoformat(str(value))


def as_timestamp(value: datetime | str | None) -> datetime | None:
    """An instant; a time without a zone is UTC."""
    if value is None:
        return None
    given = value if isinstance(value, datetime) else datetime.fromisoformat(str(value))
    return given if given.tzinfo else given.replace(tzinfo=timezone.utc)


def received_span(pageview: DataFrame) -> tuple[date, date]:
    """First and last ``received_date`` (reads that one column, the partition key)."""
    row = pageview.agg(F.min("received_date").alias("lo"), F.max("received_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the page view table is empty; pass explicit dates")
    return row["lo"], row["hi"]


def last_event_day(pageview: DataFrame) -> date:
    """The last UTC day on which an event occurred (reads ``ts`` only)."""
    day = pageview.agg(F.max(timeutil.utc_date(F.col("ts")))).first()[0]
    return day if day is not None else received_span(pageview)[1]


def resolve_range(pageview: DataFrame, start_date, end_date) -> tuple[date, date]:
    start, end = as_date(start_date), as_date(end_date)
    if start is None or end is None:
        first, last = received_span(pageview)
        start = start or first
        end = end or last
    if end < start:
        raise ValueError(f"empty date range {start} .. {end}")
    return start, end


def resolve_day(pageview: DataFrame, day) -> date:
    resolved = as_date(day)
    return resolved if resolved is not None else last_event_day(pageview)


def resolve_as_of(pageview: DataFrame, as_of) -> date:
    """``as_of`` of a daily run; its report day is the day before."""
    resolved = as_date(as_of)
    return resolved if resolved is not None else last_event_day(pageview) + timedelta(days=1)
