"""The result store: per-version counts partitioned by (report_date, feature_id, platform_id).

Checks can be rerun from the store without scanning page views again. A write replaces whole
partitions (dynamic partition overwrite), and every requested monitor-day writes at least one
row, a ``(NULL, 0)`` filler when nothing matched, so a rerun always replaces each partition of
its range and leaves other days untouched. The filler changes no total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.sources import fs
from lakewatch.sources.schemas import COUNTS, MONITOR_KEY


def with_fillers(counts: DataFrame, spine: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """``counts`` plus one (NULL version, 0) row for each spine monitor-day without counts,
    clustered by (report_date, feature_id, platform_id).

    Counts and one candidate filler per spine row are unioned and hash-partitioned by the
    monitor-day once; a window over that same partitioning drops the filler of every monitor-day
    that has real rows. The counts are computed once and no join is needed.

    ``n_partitions`` (typically the number of monitor-days) fixes the number of write tasks:
    the rows are few, and left to adaptive coalescing they would land in one task that writes
    every partition file in turn.
    """
    real = counts.select(*[f.name for f in COUNTS.fields], F.lit(False).alias("filler"))
    fillers = spine.select(
        *MONITOR_KEY,
        F.lit(None).cast("string").alias("browser_version"),
        F.lit(0).cast("long").alias("impressions"),
        F.lit(True).alias("filler"),
    )
    union = real.unionByName(fillers)
    clustered = union.repartition(n_partitions, *MONITOR_KEY) if n_partitions else union.repartition(*MONITOR_KEY)
    has_real = F.max((~F.col("filler")).cast("int")).over(Window.partitionBy(*MONITOR_KEY))
    return (
        clustered.withColumn("has_real", has_real)
        .where(~F.col("filler") | (F.col("has_real") == 0))
        .select(*[f.name for f in COUNTS.fields])
    )


def write_counts(rows: DataFrame, path: str) -> None:
    """Replace the partitions present in ``rows`` (clustered by monitor-day, as
    :func:`with_fillers` leaves them, so each partition gets one file); others stay as they were.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*MONITOR_KEY)
        .parquet(path)
    )


def read_counts(spark: SparkSession, path: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Stored counts with their declared types; the date range prunes partitions."""
    if not fs.has_parquet_data(spark, path):
        return spark.createDataFrame([], COUNTS)
    df = spark.read.schema(COUNTS).parquet(path)
    if start is not None and end is not None:
        df = df.where(F.col("report_date").between(F.lit(start), F.lit(end)))
    return df.select(*[f.name for f in COUNTS.fields])
