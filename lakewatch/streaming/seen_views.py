"""Distinct page views of a stream as a table, so that late rows always count.

Each micro-batch adds its distinct (period, monitor, version, id) keys under its own batch number,
partitioned by day. The periods of the days it touched are then counted again from the table. No
streaming state grows with the input, no row is too late, and a replayed batch overwrites itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.functions import timeutil


class SeenViews:
    def __init__(self, path: str):
        self.path = path

    def count_with(self, tagged: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch of tagged page views; impressions of every period on the days it touched.

        ``tagged`` has ``report_date`` (the period, a date or a timestamp), ``monitor_idx``,
        ``browser_version`` and ``page_view_id``.
        """
        spark, period = tagged.sparkSession, tagged.schema["report_date"]
        day = F.col("report_date") if period.dataType.typeName() == "date" else timeutil.utc_date(F.col("report_date"))
        keys = tagged.where(F.col("page_view_id").isNotNull()).distinct()
        keys = keys.withColumn("day", day).withColumn("batch_id", F.lit(batch_id).cast("long"))
        writer = keys.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", "batch_id").parquet(self.path)
        seen = spark.read.schema(keys.schema).parquet(self.path)
        days = [r[0] for r in seen.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        distinct = seen.where(F.col("day").isin(days)).select(*tagged.columns).distinct()
        return distinct.groupBy("report_date", "monitor_idx").agg(F.count("page_view_id").cast("long").alias("impressions"))
