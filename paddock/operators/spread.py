"""Row numbers and running sums inside groups of any size, and scratch tables.

A window over a whole group sorts that group in one task. Here each group is cut into
buckets by a hash of the row's key: buckets are summed first, their sums give each bucket
its start, and only then rows are ordered, inside their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import scratch_path

ROWS_PER_BUCKET = 50_000
MIN_BUCKETS = 256


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back: later steps neither
    recompute it nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_count(rows: int) -> int:
    """Buckets per group, so that a bucket stays small when one group holds all rows."""
    return max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def running_sums(
    df: DataFrame, group: str, order: list[str], sums: dict[str, Column], buckets: int
) -> DataFrame:
    """Add, per name in ``sums``, the sum of that column over the rows before this one in
    its ``group``. Use ``F.lit(1)`` for a gapless row number from 0.

    Rows are ordered by a hash of ``order``, then by ``order``; these columns should
    identify a row. ``df`` is read twice, so it should be cheap or a scratch table.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets)).alias("_bucket")
    own = {name: F.col(f"_own_{name}") for name in sums}
    rows = df.select("*", bucket, *[F.coalesce(c.cast("long"), F.lit(0)).alias(f"_own_{n}") for n, c in sums.items()])
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_bucket")
        .agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in own.items()])
        .select(
            F.col(group).alias("_group"),
            F.col("_bucket").alias("_start_bucket"),
            *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_start_{n}") for n in sums],
        )
    )
    inside = (
        Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = rows.join(starts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_start_bucket")))
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[
            (F.col(f"_start_{n}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(n)
            for n, c in own.items()
        ],
    )
