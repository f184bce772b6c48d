"""Driver-side folder listing through Hadoop's file-system API.

Used only for metadata (which versions or batches are committed); data is
always read and written by Spark. Works for any file system Spark can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """A Spark write to ``path`` finished (its job commit wrote ``_SUCCESS``)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
