"""Bounded-memory frequency summaries (Misra-Gries), merged across tasks.

Each task keeps at most ``capacity`` counters while it streams its rows; summaries are
mergeable (Agarwal et al., "Mergeable Summaries", PODS 2012), so Spark sums the per-task
counters by value in one shuffle of at most capacity rows per task. Every estimate is
below the true count by at most N / (capacity + 1), where N is the number of rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import ship_package

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ]
)


def _reduce(counters: dict, capacity: int) -> dict:
    if len(counters) <= capacity:
        return counters
    # Subtract the (capacity + 1)-th largest count from every counter; keep positives.
    cut = sorted(counters.values(), reverse=True)[capacity]
    return {k: c - cut for k, c in counters.items() if c > cut}


def _summarize(column: str, capacity: int):
    def run(batches):
        counters: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            values = pdf[column].dropna()
            for value, count in values.value_counts().items():
                counters[value] = counters.get(value, 0) + int(count)
            counters = _reduce(counters, capacity)
        out = pd.DataFrame(
            {"value": list(counters.keys()), "count": list(counters.values()), "is_total": False}
        )
        total = pd.DataFrame({"value": [None], "count": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_values(df: DataFrame, column: str, min_count: float, capacity: int = 2000) -> DataFrame:
    """Values of ``column`` (nulls ignored) whose merged Misra-Gries estimate reaches
    ``min_count``, as (value, approx_rows), from one pass over the rows."""
    ship_package(df.sparkSession)
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarize(column, capacity), SUMMARY_SCHEMA
    )
    candidates = summaries.where(~F.col("is_total")).groupBy("value").agg(F.sum("count").alias("count"))
    return candidates.where(F.col("count") >= F.lit(min_count)).select(
        "value", F.col("count").cast("bigint").alias("approx_rows")
    )


def heavy_hitters(df: DataFrame, column: str, share: float, capacity: int = 2000) -> DataFrame:
    """Values holding at least ``share`` of all rows, with estimated counts.

    Estimates undercount by at most N / (capacity + 1); reporting estimates at or above
    (share - 1 / (capacity + 1)) * N therefore finds every true heavy hitter. N, the row
    count, comes from file metadata without reading any column.
    """
    n = df.count()
    return frequent_values(df, column, (share - 1.0 / (capacity + 1)) * n, capacity)
