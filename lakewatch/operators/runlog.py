"""Operators over the run log, the queue of monitoring-query messages.

Each message names a monitor and a query execution and carries the execution's state when the
message was handled. Executions are polled until they end, so one execution has many messages.
Per-execution state is computed with ``max(struct(sent_at, record_id, ...))`` aggregations, which
combine on the map side, so an execution polled without end does not load one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch import catalog
from lakewatch.functions import runjson, timeutil

FINAL_STATES = ("SUCCEEDED", "FAILED", "CANCELLED")
FAILED_STATES = ("FAILED", "CANCELLED")
REQUEUE_DELAY_SECONDS = 180


def _is_in(col, values) -> F.Column:
    return F.coalesce(col.isin(*values), F.lit(False))


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``value`` for the plans built inside; the session's own value comes back afterwards."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def decode(run_log: DataFrame) -> DataFrame:
    """Typed ids of each message; malformed messages are flagged, not dropped.

    The parsed body and the decoded fields each pass through a one-element generator, which keeps
    the optimizer from copying the JSON parse into every expression that uses a field. Of a field
    given twice the last one counts.
    """
    parsed = F.explode(F.array(runjson.parse_body(F.col("body")))).alias("parsed")
    fields = F.struct(*[c.alias(name) for name, c in runjson.fields_of(F.col("parsed")).items()])
    with _setting(run_log.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        messages = run_log.select("record_id", "sent_at", "state", parsed)
    return messages.select(
        "record_id", "sent_at", "state", F.inline(F.array(fields))
    )


def validate(decoded: DataFrame) -> DataFrame:
    """Each message with the first reason it is rejected, or NULL when accepted."""
    reason = F.when(F.col("is_malformed"), F.lit("malformed")).otherwise(catalog.reject_reason_col())
    return decoded.select(
        "record_id", "sent_at", "state", "feature_id", "platform_id", "query_execution_id",
        reason.alias("reject_reason"),
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNotNull())


def encode(accepted_rows: DataFrame) -> DataFrame:
    """Accepted messages re-encoded in the canonical JSON shape."""
    return accepted_rows.select(
        "record_id",
        runjson.encode_body(F.col("feature_id"), F.col("platform_id"), F.col("query_execution_id")).alias("body"),
    )


def action_of(state) -> F.Column:
    return (
        F.when(F.coalesce(state == F.lit("SUCCEEDED"), F.lit(False)), F.lit("check"))
        .when(_is_in(state, FAILED_STATES), F.lit("alert"))
        .otherwise(F.lit("pending"))
    )


def triage(validated: DataFrame) -> DataFrame:
    """Label accepted messages ``check``, ``alert`` or ``pending``; report day = sent day - 1."""
    return accepted(validated).select(
        "record_id",
        F.date_sub(timeutil.utc_date(F.col("sent_at")), 1).alias("report_date"),
        "feature_id",
        "platform_id",
        "query_execution_id",
        "state",
        action_of(F.col("state")).alias("action"),
        "sent_at",
    )


TRIAGE_COLUMNS = ["record_id", "report_date", "feature_id", "platform_id", "query_execution_id", "state", "action"]


def latest_state(triaged: DataFrame) -> DataFrame:
    """Per execution: its latest message (greatest sent_at, then record_id), its message count and
    whether any of its messages let its results be checked or told of a failed run."""
    last = F.max(F.struct("sent_at", "record_id", "state", "feature_id", "platform_id")).alias("last")
    agg = triaged.groupBy("query_execution_id").agg(
        last, F.min("sent_at").alias("first_sent_at"), F.count(F.lit(1)).alias("n_messages"),
        *[F.bool_or(action_of(F.col("state")) == F.lit(a)).alias(f"any_{a}") for a in ("check", "alert")],
    )
    return agg.select(
        "query_execution_id",
        F.col("last.feature_id").alias("feature_id"),
        F.col("last.platform_id").alias("platform_id"),
        F.date_sub(timeutil.utc_date(F.col("first_sent_at")), 1).alias("report_date"),
        "first_sent_at",
        F.col("last.sent_at").alias("last_sent_at"),
        F.col("last.state").alias("last_state"),
        F.col("n_messages").cast("long").alias("n_messages"),
        _is_in(F.col("last.state"), FINAL_STATES).alias("is_final"),
        F.col("last.record_id").alias("last_record_id"),
        "any_check",
        "any_alert",
    )


LATEST_COLUMNS = ["query_execution_id", "feature_id", "platform_id", "report_date", "first_sent_at",
                  "last_sent_at", "last_state", "n_messages", "is_final"]


def stuck(triaged: DataFrame, as_of: datetime, max_age_minutes: int = 60) -> DataFrame:
    """Executions whose latest message up to ``as_of`` is not final and is old enough."""
    latest = latest_state(triaged.where(F.col("sent_at") <= F.lit(as_of)))
    cutoff = F.lit(as_of) - F.make_interval(mins=F.lit(max_age_minutes))
    return latest.where(~F.col("is_final") & (F.col("last_sent_at") <= cutoff)).select(
        "query_execution_id", "feature_id", "platform_id", "last_state", "last_sent_at", "n_messages"
    )


def failure_rate(latest: DataFrame) -> DataFrame:
    agg = latest.groupBy("report_date", "feature_id", "platform_id").agg(
        F.count(F.lit(1)).alias("n_executions"),
        F.count_if(_is_in(F.col("last_state"), FAILED_STATES)).alias("n_failed"),
        F.count_if(~F.col("is_final")).alias("n_open"),
    )
    return agg.select(
        "report_date", "feature_id", "platform_id",
        F.col("n_executions").cast("long"), F.col("n_failed").cast("long"), F.col("n_open").cast("long"),
        (F.col("n_failed") / F.col("n_executions")).cast("double").alias("failed_share"),
    )


def poll_stats(latest: DataFrame) -> DataFrame:
    seconds = F.floor((F.unix_micros("last_sent_at") - F.unix_micros("first_sent_at")) / F.lit(1_000_000))
    agg = latest.groupBy("feature_id", "platform_id").agg(
        F.count(F.lit(1)).alias("n_executions"),
        F.count_if("is_final").alias("n_final"),
        F.max("n_messages").alias("max_messages"),
        F.avg("n_messages").alias("avg_messages"),
        F.max(F.when(F.col("is_final"), seconds)).alias("max_seconds_to_final"),
    )
    return agg.select(
        "feature_id", "platform_id",
        F.col("n_executions").cast("long"), F.col("n_final").cast("long"), F.col("max_messages").cast("long"),
        F.col("avg_messages").cast("double"), F.col("max_seconds_to_final").cast("long"),
    )


def redelivered(run_log: DataFrame, max_gap_seconds: int = 10, chunk_micros: int = 1_000) -> DataFrame:
    """Messages whose predecessor with the same body and state was sent at most the gap earlier.

    Rows are ordered within (body, state) by (sent_at, record_id), and only a predecessor less
    than one gap away matters. The work is split so that no group lands in one task:

    * Each row is a target in its gap-sized time bucket and a candidate predecessor in the next
      bucket, so a bucket holds every predecessor its targets can have.
    * Inside a bucket rows fall into ``chunk_micros``-wide chunks, which keep the sort order
      because ``sent_at`` leads it. The predecessor is found by a window per chunk; the first row
      of a chunk takes the last row of the chunk before it, from a window over one summary row per
      chunk (at most gap / chunk rows per bucket).

    A burst of copies of one message therefore spreads over many tasks; only copies stamped
    within the same chunk share one.
    """
    gap_us = max_gap_seconds * 1_000_000
    us = F.unix_micros("sent_at")
    rows = run_log.select("record_id", "sent_at", "body", "state", F.floor(us / F.lit(gap_us)).alias("bucket"))
    both = rows.withColumn("is_target", F.lit(True)).unionByName(
        rows.withColumn("bucket", F.col("bucket") + 1).withColumn("is_target", F.lit(False))
    ).withColumn("chunk", F.floor(us / F.lit(chunk_micros)))
    group = ["body", "state", "bucket"]
    in_chunk = Window.partitionBy(*group, "chunk").orderBy("sent_at", "record_id")
    ranked = both.select(
        *group, "chunk", "record_id", "sent_at", "is_target",
        F.lag(F.struct("sent_at", "record_id")).over(in_chunk).alias("prev"),
    )
    last_per_chunk = both.groupBy(*group, "chunk").agg(F.max(F.struct("sent_at", "record_id")).alias("last"))
    by_chunk = Window.partitionBy(*group).orderBy("chunk")
    chunk_prev = last_per_chunk.select(*group, "chunk", F.lag("last").over(by_chunk).alias("chunk_prev"))
    first_rows = ranked.where(F.col("prev").isNull() & F.col("is_target")).alias("h")
    # NULL is a state of its own, so the keys are compared null-safely.
    same_chunk = [F.col(f"h.{c}").eqNullSafe(F.col(f"c.{c}")) for c in [*group, "chunk"]]
    heads = first_rows.join(chunk_prev.alias("c"), same_chunk).select(
        F.col("h.record_id").alias("record_id"), F.col("h.sent_at").alias("sent_at"), F.col("c.chunk_prev").alias("prev")
    )
    candidates = ranked.where(F.col("prev").isNotNull() & F.col("is_target")).select(
        "record_id", "sent_at", "prev"
    ).unionByName(heads)
    diff_us = F.unix_micros("sent_at") - F.unix_micros("prev.sent_at")
    return candidates.where(F.col("prev").isNotNull() & (diff_us <= F.lit(gap_us))).select(
        "record_id",
        F.col("prev.record_id").alias("previous_record_id"),
        (diff_us / F.lit(1_000_000.0)).alias("seconds_after"),
    )


def requeue(triaged: DataFrame, delay_seconds: int = REQUEUE_DELAY_SECONDS) -> DataFrame:
    """Poll messages for executions whose latest message is still pending."""
    latest = latest_state(triaged)
    pending = latest.where(action_of(F.col("last_state")) == F.lit("pending"))
    return pending.select(
        "query_execution_id",
        F.col("last_record_id").alias("record_id"),
        runjson.encode_body(F.col("feature_id"), F.col("platform_id"), F.col("query_execution_id")).alias("body"),
        (F.col("last_sent_at") + F.make_interval(secs=F.lit(delay_seconds))).alias("send_after"),
    )


def reject_summary(validated: DataFrame) -> DataFrame:
    """Rejected messages per UTC sent day and reason, with the distinct executions they name."""
    return rejected(validated).groupBy(
        timeutil.utc_date(F.col("sent_at")).alias("sent_date"), "reject_reason"
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_messages"),
        F.count_distinct("query_execution_id").cast("long").alias("n_executions"),
    )
