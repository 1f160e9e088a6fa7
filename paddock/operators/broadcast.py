"""Broadcast joins behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sides up to this many rows are broadcast (small rows: a few hundred bytes each).
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``max_rows``; otherwise
    ``df`` unchanged, leaving the join strategy to Spark (a shuffle join, with adaptive
    skew handling)."""
    return F.broadcast(df) if df.count() <= max_rows else df
