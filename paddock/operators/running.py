"""Running (prefix) sums and maxima per group, without gathering a group into one task.

Spark's window functions put every row of a window partition into one task, so one hot key
(a fan or race holding a large share of all rows) becomes one huge task. Here the rows are
range-partitioned on (group, order) and written once with the number of their range. Windows
then run inside (group, range), and each group adds what its earlier ranges hold. A range
continues at most one group of an earlier range, so there are fewer such carried rows than
ranges, whatever the data, and they are broadcast.

Input rows must be unique on (group columns, order column): pre-aggregate first, which also
shrinks the data before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.spread import scratch_table

RANGE = "_range"


def _ranged(df: DataFrame, group_cols: list[str], order_col: str, num_ranges: int | None) -> DataFrame:
    """``df`` with the number of each row's range. Range bounds come from a sample, so the
    table is written: every later read sees the same ranges."""
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in [*group_cols, order_col]]
    # The input is read twice, to sample the bounds and to fill the ranges.
    source = df.persist()
    try:
        return scratch_table(source.repartitionByRange(n, *keys).withColumn(RANGE, F.spark_partition_id()), "ranges")
    finally:
        source.unpersist()


def _running(
    ranged: DataFrame, group_cols: list[str], order_col: str, sums: list[str], maxes: list[str], exclusive: bool
) -> DataFrame:
    """``ranged`` with ``run_<c>`` per summed or maximised column."""
    inside = (
        Window.partitionBy(*group_cols, RANGE)
        .orderBy(F.col(order_col).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )
    earlier = Window.partitionBy(*group_cols).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    steps = [(c, F.sum) for c in sums] + [(c, F.max) for c in maxes]
    carried = (
        ranged.groupBy(*group_cols, RANGE)
        .agg(F.count(F.lit(1)).alias("_rows"), *[step(c).alias(f"_all_{c}") for c, step in steps])
        .select(
            *[F.col(c).alias(f"_of_{c}") for c in group_cols],
            F.col(RANGE).alias("_into"),
            F.sum("_rows").over(earlier).alias("_rows_before"),
            *[step(f"_all_{c}").over(earlier).alias(f"_before_{c}") for c, step in steps],
        )
        .where("_rows_before > 0")
    )
    own = ranged.select("*", *[step(c).over(inside).alias(f"_own_{c}") for c, step in steps])
    same = F.col(RANGE) == F.col("_into")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    zero = F.lit(0)
    return own.join(F.broadcast(carried), same, "left").select(
        *ranged.columns,
        *[(F.coalesce(f"_own_{c}", zero) + F.coalesce(f"_before_{c}", zero)).alias(f"run_{c}") for c in sums],
        *[F.greatest(f"_own_{c}", f"_before_{c}").alias(f"run_{c}") for c in maxes],
    )


def running_aggregates(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sums: list[str] | None = None,
    maxes: list[str] | None = None,
    exclusive: bool = False,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``run_<c>``: the running sum (for ``sums``) or maximum (for ``maxes``) of c over
    the rows of the same group ordered by ``order_col`` ascending, up to and including the
    current row (or strictly before it when ``exclusive``).

    Rows must be unique on (group_cols, order_col). Null group values form one group. Sums
    skip nulls and are 0 without a value; sums of integers are exact. Maxima are null
    without a value.
    """
    ranged = _ranged(df, group_cols, order_col, num_ranges)
    return _running(ranged, group_cols, order_col, list(sums or []), list(maxes or []), exclusive).drop(RANGE)


def session_starts(
    df: DataFrame, group_cols: list[str], time_col: str, gap: float, num_ranges: int | None = None
) -> DataFrame:
    """Add ``session_start``: for each row, the time of the first row of its session, a
    session being a maximal run of a group's rows (ordered by the numeric ``time_col``)
    in which each row comes at most ``gap`` after the previous one.

    Rows must be unique on (group_cols, time_col). Times ascend within a group, so the
    previous time and the latest start are both running maxima.
    """
    ranged = _ranged(df, group_cols, time_col, num_ranges)
    previous = F.col(f"run_{time_col}")
    opens = previous.isNull() | (F.col(time_col) - previous > gap)
    marked = _running(ranged, group_cols, time_col, [], [time_col], exclusive=True).select(
        *ranged.columns, F.when(opens, F.col(time_col)).alias("_start")
    )
    # The second pass reads these rows twice.
    marked = scratch_table(marked, "session-marks")
    started = _running(marked, group_cols, time_col, [], ["_start"], exclusive=False)
    return started.select(*df.columns, F.col("run__start").alias("session_start"))
