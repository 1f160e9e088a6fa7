"""Line scans of raw text files into the (file_name, line_no, line) shape of the tables.

Line numbers are computed without gathering a file into one task: each file split
counts its lines, a small per-file prefix sum over split offsets gives each split's
first line number, and rows are numbered within their split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.spread import scratch_table


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as (file_name, line_no, file_time, line), 1-based line numbers.

    Only a line feed ends a line. ``file_name`` is the base name of the file and ``file_time``
    its modification time.
    """
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    # A task reads each of its splits as one contiguous run of rows, so within
    # (file_path, block_start) the row_id order is line order.
    splits = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("row_id").alias("first_row_id")
    )
    by_offset = Window.partitionBy("file_path").orderBy("block_start")
    splits = splits.withColumn(
        "lines_before",
        F.coalesce(F.sum("split_lines").over(by_offset.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    # One small row per file split. Written first, so that Spark knows the size and
    # broadcasts it unless very many files make it large.
    numbered = raw.join(scratch_table(splits, "file-splits"), ["file_path", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        F.col("file_time").cast("timestamp_ntz").alias("file_time"),
        "line",
    )
    return numbered


def skip_first_line(lines: DataFrame) -> DataFrame:
    """Drop line 1 of every file, whatever it holds."""
    return lines.where(F.col("line_no") != 1)
