"""JSON Lines sinks: one JSON object per line, explicit nulls, literal non-ASCII text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def record_json(columns: Iterable[str]) -> Column:
    """The JSON object text of a row's ``columns``, in this order, nulls written as null."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), JSON_WRITE_OPTIONS)


def records_to_json(df: DataFrame, column: str = "json") -> DataFrame:
    """One JSON object text per row, keys in column order, nulls written as null."""
    return df.select(record_json(df.columns).alias(column))


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON Lines files under ``path``, nulls kept."""
    df.write.mode(mode).options(**JSON_WRITE_OPTIONS).json(path)


def write_json_text(
    df: DataFrame,
    column: str,
    path: str,
    mode: str = "errorifexists",
    partition_by: Iterable[str] = (),
    compression: str = "none",
) -> None:
    """Write a column that already holds JSON texts, one per line, under ``path``."""
    texts = df.select(F.col(column).alias("value"), *partition_by)
    texts.write.mode(mode).option("compression", compression).partitionBy(*partition_by).text(path)


def read_jsonl(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by this library back with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
