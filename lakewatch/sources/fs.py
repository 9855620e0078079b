"""File-system helpers over the Hadoop FileSystem API, so they work on any Spark-supported store."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Version of the layout and row formats of the tables jobs write; a change starts new folders.
STORE_LAYOUT = "v2"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fsys, hpath = _fs_and_path(spark, path)
    return bool(fsys.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fsys, hpath = _fs_and_path(spark, path)
    return bool(fsys.exists(hpath) and fsys.getFileStatus(hpath).isDirectory())


def has_parquet_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file (written tables start empty)."""
    fsys, hpath = _fs_and_path(spark, path)
    if not fsys.exists(hpath):
        return False
    files = fsys.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            return True
    return False


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints: ``spark.checkpoint.dir``, or
    the folder given to ``SparkContext.setCheckpointDir``.

    On a cluster this names storage every executor can reach. The library never falls back to a
    machine-local folder; a session without the setting must get one from its owner.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder or pass explicit "
            "output paths to the job"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Default output folder of ``job`` over the tables in ``data_dir``.

    Outputs of different input folders never mix, and the folder is stable, so rerunning a job
    over the same tables finds its earlier store, outbox and stream checkpoints.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/lakewatch/{STORE_LAYOUT}/{tag}/{job}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fsys, hpath = _fs_and_path(spark, path)
    if not fsys.exists(hpath):
        return []
    return [status.getPath().getName() for status in fsys.listStatus(hpath)]


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fsys, hpath = _fs_and_path(spark, path)
    fsys.delete(hpath, True)
