"""Written intermediate tables: they cut lineage and survive the loss of executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakewatch.sources import fs


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared ``spark.checkpoint.dir`` that no other run uses."""
    return f"{fs.work_root(spark)}/lakewatch/llm/{name}-{uuid.uuid4().hex}"


_made: set[str] = set()


def saved_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet in the shared folder; the table read back, and its path."""
    path = new_folder(df.sparkSession, name)
    _made.add(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back."""
    return saved_at(df, name)[0]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table of :func:`saved_at` that nothing reads any more; other paths are refused."""
    _made.remove(path)
    fs.delete(spark, path)
