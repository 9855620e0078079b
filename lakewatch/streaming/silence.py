"""Alarm for a monitored feature that goes silent, hours before the daily run would notice.

The stream keeps, per monitor and time slot as long as the shortest silence, only the first and last
matching page view. A silence is then a gap between the points of neighbouring slots, so a late row
corrects it whenever it arrives, and the state stays small however many page views there are.

Alerts follow the clock, not the data: a silence that lasts is found even if no page view arrives at
all. An alert is written once per silence, in a table of its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.catalog import MONITORS
from lakewatch.operators import monitors as mon
from lakewatch.plans import params
from lakewatch.sources import fs, tables
from lakewatch.streaming import runner
from lakewatch.streaming.sinks import UpsertLog

ALL_ROWS = -1  # the number under which the first and last ts of the whole stream are kept
ALERT_DDL = "feature_id string, platform_id string, silent_from timestamp, noticed_at timestamp, subject string, message string"


def slot_points(source: DataFrame, slot_micros: int) -> DataFrame:
    """First and last ts of every monitor's matches, and of all rows, per slot of the time line."""
    hits = F.array(F.lit(ALL_ROWS), *[F.when(m.condition() & F.col("page_view_id").isNotNull(), F.lit(i)) for i, m in enumerate(MONITORS)])
    tagged = source.where(F.col("ts").isNotNull()).select("ts", F.explode(F.array_compact(hits)).alias("monitor_idx"))
    slot = F.floor(F.unix_micros("ts") / F.lit(slot_micros)).alias("slot")
    return tagged.groupBy("monitor_idx", slot).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))


def silences(points: DataFrame, min_hours: float) -> DataFrame:
    """Gaps of at least ``min_hours`` between a monitor's matches, from the first to the last row of
    the stream. ``is_open`` marks a silence that no match has ended."""
    edges = points.where(F.col("monitor_idx") == ALL_ROWS).agg(F.min("first").alias("start"), F.max("last").alias("end"))
    ends = edges.where("start is not null").select("start", "end", F.explode(F.array(*[F.lit(i) for i in range(len(MONITORS))])).alias("monitor_idx"))
    stops = ends.select("monitor_idx", F.inline(F.array(*[
        F.struct(F.col(c).alias("first"), F.col(c).alias("last"), F.lit(False).alias("is_hit")) for c in ("start", "end")])))
    hits = points.where(F.col("monitor_idx") >= 0).select("monitor_idx", "first", "last", F.lit(True).alias("is_hit"))
    every = hits.unionByName(stops).groupBy("monitor_idx", "first", "last").agg(F.bool_or("is_hit").alias("is_hit"))
    # A row per slot and monitor, in the order of time.
    order = Window.partitionBy("monitor_idx").orderBy("first", "last")
    gaps = every.select(
        "monitor_idx", F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("silent_from"),
        F.col("first").alias("silent_until"), F.max(F.when(F.col("is_hit"), F.col("last"))).over(Window.partitionBy("monitor_idx")).alias("last_hit"),
    )
    long = F.unix_micros("silent_until") - F.unix_micros("silent_from") >= int(min_hours * 3_600_000_000)
    is_open = F.coalesce(F.col("last_hit") < F.col("silent_until"), F.lit(True)).alias("is_open")
    return mon.label_monitors(gaps.where(long).select("monitor_idx", "silent_from", "silent_until", is_open))


def new_alerts(points: DataFrame, sent: DataFrame, min_hours: float, now: datetime) -> DataFrame:
    """An alert for each monitor that has been silent for ``min_hours`` at ``now``, unless one was
    sent since the silence began; late rows can move its start without a second alert."""
    start = F.min(F.when(F.col("monitor_idx") == ALL_ROWS, F.col("first")))
    numbers = F.array(*[F.lit(i) for i in range(len(MONITORS))])
    begun = points.agg(start.alias("start")).where("start is not null").select("start", F.explode(numbers).alias("monitor_idx"))
    last = points.where(F.col("first") <= F.lit(now)).groupBy("monitor_idx").agg(F.max("last").alias("last"))
    silent = mon.label_monitors(begun.join(last, "monitor_idx", "left").select("monitor_idx", F.coalesce("last", "start").alias("silent_from")))
    silent = silent.where(F.unix_micros(F.lit(now)) - F.unix_micros("silent_from") >= int(min_hours * 3_600_000_000))
    before = sent.groupBy("feature_id", "platform_id").agg(F.max("noticed_at").alias("alerted"))
    fresh = silent.join(before, ["feature_id", "platform_id"], "left").where("alerted is null or alerted <= silent_from")
    since = F.date_format(F.to_utc_timestamp("silent_from", F.current_timezone()), "yyyy-MM-dd HH:mm")
    return fresh.select(
        "feature_id", "platform_id", "silent_from", F.lit(now).alias("noticed_at"),
        F.concat(F.lit("No page views for "), "feature_id").alias("subject"),
        F.format_string("No matching page view on %s since %s UTC.", "platform_id", since).alias("message"),
    )


def monitor_silence_alarm_stream(spark: SparkSession, data_dir: str, min_hours: float = 6, now=None,
                                 output_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the page views that have arrived, alert on features silent at ``now``, return all silences.

    Run it every few minutes: each run continues from its checkpoint, also when nothing has arrived.
    ``now`` is the current time unless given. Alerts are added to ``alerts`` under ``output_dir``, one
    per silence. The job's folder depends on ``min_hours``, which sets the slots of its state.
    """
    out = output_dir or fs.job_dir(spark, data_dir, f"monitor_silence_alarm_stream_{min_hours:g}")
    slots = UpsertLog(f"{out}/slots", ["monitor_idx", "slot"])
    points = slot_points(tables.read_stream(spark, data_dir, "pageview", max_files_per_trigger), int(min_hours * 3_600_000_000))
    runner.run_to_end(runner.start(points, slots.write, f"{out}/checkpoint"))
    known = slots.read_latest(spark, "monitor_idx int, slot long, first timestamp, last timestamp")
    moment = params.as_timestamp(now) or datetime.now().astimezone()
    has_sent = fs.has_parquet_data(spark, f"{out}/alerts")
    sent = spark.read.schema(ALERT_DDL).parquet(f"{out}/alerts") if has_sent else spark.createDataFrame([], ALERT_DDL)
    new_alerts(known, sent, min_hours, moment).coalesce(1).write.mode("append").parquet(f"{out}/alerts")
    return silences(known, min_hours)
