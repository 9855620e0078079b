"""Monitors given as Spark SQL text: the extension point of the catalog.

A custom monitor is a query over the view ``pageview`` with a named ``:day`` date parameter whose
first column is a label and whose second is an integer count; its total is the sum of the count
column, checked against the monitor's threshold. The texts run in a separate session (sharing the
SparkContext), so the ``pageview`` view never clashes with the caller's views, and each text is
wrapped as a subquery, so that only queries run: a statement such as ``DROP TABLE`` fails to
parse instead of executing.

The catalog of texts is configuration (a handful of rows), so it is collected to the driver and
each text becomes its own DataFrame; the scans and aggregations themselves run in Spark, all
monitors of a run in one job.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_AFTER_THE_END = re.compile(r"(?:\s|--[^\n]*(?:\n|\Z))*\Z")
COMPILE_ERRORS = (PySparkException, Py4JError)


@dataclass(frozen=True)
class CustomMonitor:
    feature_id: str
    platform_id: str
    sql_text: str
    expected: int


@dataclass(frozen=True)
class Compiled:
    monitor: CustomMonitor
    frame: DataFrame | None
    n_columns: int | None
    error: str | None

    @property
    def is_valid(self) -> bool:
        return self.error is None


def load_catalog(custom_monitors: DataFrame) -> list[CustomMonitor]:
    """The catalog rows, in feature order (a small configuration table)."""
    rows = custom_monitors.select("feature_id", "platform_id", "sql_text", "expected").orderBy("feature_id").collect()
    return [CustomMonitor(r["feature_id"], r["platform_id"], r["sql_text"], r["expected"]) for r in rows]


def monitor_session(spark: SparkSession, pageview_factory: Callable[[SparkSession], DataFrame]) -> SparkSession:
    """A fresh session whose ``pageview`` view is ``pageview_factory(session)``.

    It carries the caller's runtime SQL settings (time zone, ANSI mode, ...), so a text means the
    same thing in both sessions.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    pageview_factory(session).createOrReplaceTempView("pageview")
    return session


def _as_written(text: str) -> Iterator[str]:
    """``text`` itself, then without what may be its final semicolon.

    A semicolon with nothing but a comment behind it can also stand in a literal or in a comment, so
    each such place is tried, the last one first.
    """
    yield text
    for at in range(len(text) - 1, -1, -1):
        if text[at] == ";" and _AFTER_THE_END.match(text, at + 1):
            yield text[:at]


def compile_monitor(session: SparkSession, monitor: CustomMonitor, day: date) -> Compiled:
    """Parse and resolve one text; valid when it has two or more columns, the second an integer."""
    error, fields = "", None
    for text in _as_written(monitor.sql_text):
        try:
            # On lines of its own, so that a closing comment does not hide the parenthesis.
            frame = session.sql(f"SELECT * FROM (\n{text}\n) AS custom_monitor", args={"day": day})
            fields = frame.schema.fields
            break
        except COMPILE_ERRORS as exc:
            error = error or type(exc).__name__
    if fields is None:
        return Compiled(monitor, None, None, error)
    if len(fields) < 2:
        return Compiled(monitor, None, len(fields), "fewer than two columns")
    if not isinstance(fields[1].dataType, INTEGER_TYPES):
        return Compiled(monitor, None, len(fields), f"second column is {fields[1].dataType.simpleString()}")
    return Compiled(monitor, frame, len(fields), None)


def _total(c: Compiled, name: str) -> DataFrame:
    """One row: ``name`` and the sum of the monitor's count column (0 without rows)."""
    # Rename positionally: a text may return duplicate or awkward column names.
    positional = c.frame.toDF(*[f"c{i}" for i in range(len(c.frame.columns))])
    total = F.coalesce(F.sum("c1"), F.lit(0)).cast("long").alias("actual")
    # Every column takes part in the result, so that an error in any of them fails the run.
    whole = F.max(F.length(F.struct(*positional.columns).cast("string"))).alias("longest_row")
    return positional.agg(total, whole).select(F.lit(name).alias("name"), "actual", "longest_row")


def run_totals(compiled: dict[str, Compiled]) -> dict[str, int | None]:
    """Summed count of each valid text by its name; ``None`` for one that fails while running.

    All totals are computed in one job (a union of one-row aggregates). If that job fails, each half
    runs again by itself, so that one failing text never stops the others.
    """
    totals: dict[str, int | None] = {}
    frames: dict[str, DataFrame] = {}
    for name, c in compiled.items():
        if c.is_valid:
            totals[name] = None
            with suppress(*COMPILE_ERRORS):
                frames[name] = _total(c, name)
    waiting = [list(frames)] if frames else []
    while waiting:
        names = waiting.pop()
        try:
            totals |= {r["name"]: r["actual"] for r in reduce(DataFrame.unionByName, [frames[n] for n in names]).collect()}
        except COMPILE_ERRORS:
            half = len(names) // 2
            waiting += [names[:half], names[half:]] if half else []
    return totals


RUN_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("feature_id", T.StringType()),
    T.StructField("platform_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("actual", T.LongType()),
    T.StructField("expected", T.LongType()),
    T.StructField("is_acceptable", T.BooleanType()),
])

VALIDATION_SCHEMA = T.StructType([
    T.StructField("feature_id", T.StringType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("n_columns", T.IntegerType()),
])


def run_rows(compiled: list[Compiled], totals: dict[str, int | None], day: date) -> list[tuple]:
    rows = []
    for c in compiled:
        m = c.monitor
        actual = totals.get(m.feature_id) if c.is_valid else None
        if actual is None:
            rows.append((day, m.feature_id, m.platform_id, "FAILED", None, m.expected, None))
        else:
            rows.append((day, m.feature_id, m.platform_id, "SUCCEEDED", actual, m.expected, actual > m.expected))
    return rows
