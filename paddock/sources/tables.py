"""Reading the landed tables of a source folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.session import scan_session

FAN_EVENTS = "fan_events"
FAN_LINES = "fan_lines"
COUNTRY_LINES = "country_lines"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def _read_in_parts(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` read in small parts. The result follows the settings of ``spark``, to whose empty
    read the rows are added; Spark leaves that read out of the plan."""
    return read_table(spark, source_dir, name).where("false").union(read_table(scan_session(spark), source_dir, name))


def fan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed fan event table, read in tasks of bounded size."""
    return _read_in_parts(spark, source_dir, FAN_EVENTS)


def fan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw event lines: (file_name, line_no, file_time, line), read in tasks of bounded size."""
    return _read_in_parts(spark, source_dir, FAN_LINES)


def country_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw country CSV lines: (file_name, line_no, line)."""
    return read_table(spark, source_dir, COUNTRY_LINES)
