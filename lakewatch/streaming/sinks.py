"""Exactly-once upsert sink for ``foreachBatch``.

Each micro-batch writes its rows into its own ``batch_id=N`` partition with dynamic partition
overwrite. When a query restarts from its checkpoint, Structured Streaming replays an unfinished
batch with the same id and the same input, so the replay overwrites exactly what the failed
attempt may have written: nothing is lost or written twice. Readers see, per key, the row of the
greatest batch id (``max_by``, combined on the map side).

Every ``snapshot_every`` batches the latest rows are also written as a snapshot
(``<path>_snapshots/snapshot_id=N``); readers start from the newest snapshot and add only the
batches after it, so reading stays proportional to the live keys, not to the number of batches.
Snapshots are rewritten, not appended, on replay, and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.sources import fs


class UpsertLog:
    def __init__(self, path: str, key: Sequence[str], snapshot_every: int = 50):
        self.path = path
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.snapshot_path = f"{path}_snapshots"
        self.marker_path = f"{path}_finished_snapshots"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._write_partition(rows, "batch_id", batch_id, self.path)
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            spark = rows.sparkSession
            self._write_partition(self._latest(spark, upto=batch_id), "snapshot_id", batch_id, self.snapshot_path)
            # Readers trust a snapshot only once this marker says that all its files are in place.
            marker = spark.createDataFrame([(batch_id,)], "finished long")
            self._write_partition(marker, "snapshot_id", batch_id, self.marker_path)

    @staticmethod
    def _write_partition(rows: DataFrame, column: str, value: int, path: str) -> None:
        (
            rows.withColumn(column, F.lit(value).cast("long"))
            .hint("rebalance")  # as many files as the batch's size asks for
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )

    def exists(self, spark: SparkSession) -> bool:
        return fs.has_parquet_data(spark, self.path)

    def read_all(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def _newest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        ids = [
            int(name.split("=", 1)[1])
            for name in fs.list_names(spark, self.marker_path)
            if name.startswith("snapshot_id=")
        ]
        ids = [i for i in ids if upto is None or i < upto]
        return max(ids) if ids else None

    def _latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        log = self.read_all(spark)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        snapshot = self._newest_snapshot(spark, upto)
        if snapshot is not None:
            base = spark.read.parquet(self.snapshot_path).where(F.col("snapshot_id") == snapshot)
            base = base.withColumnRenamed("snapshot_id", "batch_id")
            log = base.unionByName(log.where(F.col("batch_id") > snapshot))
        values = [c for c in log.columns if c not in self.key and c != "batch_id"]
        latest = log.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        return latest.select(*self.key, *[F.col(f"v.{c}").alias(c) for c in values])

    def read_latest(self, spark: SparkSession, schema=None, upto: int | None = None) -> DataFrame:
        """The newest row of every key, of batches up to ``upto`` if given.

        ``schema`` gives the empty result before any batch.
        """
        if not self.exists(spark):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        return self._latest(spark, upto)
