"""Numbered snapshots ``version=<n>`` of a table, each counting once its write has committed."""

from __future__ import annotations

from pyspark.sql import SparkSession

VERSION_PREFIX = "version="


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its object."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Snapshot numbers whose write has left Spark's ``_SUCCESS`` marker, ascending."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            versions.append(int(name[len(VERSION_PREFIX) :]))
    return sorted(versions)
