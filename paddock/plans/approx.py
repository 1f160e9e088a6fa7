"""Approximate and sampled views of the cleaned events, cheap at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.running import running_aggregates
from paddock.operators.sketches import heavy_hitters
from paddock.operators.spread import scratch_table
from paddock.plans.audience import SECONDS
from paddock.plans.inputs import cleaned_events
from paddock.schemas import FAN_EVENT_COLUMNS
from paddock.sources import tables

# Relative standard deviation of the HyperLogLog++ distinct counts (1%: the estimates stay
# well within 5% of the exact count).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_fans_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race: exact event count and a HyperLogLog++ estimate of distinct fans."""
    events = cleaned_events(spark, source_dir).where(F.col("FanID").isNotNull())
    return events.groupBy("RaceID").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("FanID", rsd=DISTINCT_RSD).cast("bigint").alias("approx_fans"),
    )


def approx_watch_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race: n and approximate quartiles and 99th percentile of seconds watched.

    Each reported value occurs in the group; its rank is within n / QUANTILE_ACCURACY of
    the target rank.
    """
    events = cleaned_events(spark, source_dir).where(F.col(SECONDS).isNotNull())
    q = F.percentile_approx(SECONDS, [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return events.groupBy("RaceID").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "RaceID",
        "n",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )


def frequent_countries_approx(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Raw viewer-country values holding at least ``share`` of all events (heavy hitters)."""
    events = tables.fan_events(spark, source_dir)
    return heavy_hitters(events, "ViewerLocationCountry", share).withColumnRenamed("value", "country_value")


def _hex_key(*cols) -> F.Column:
    """Fixed-width hex of a 64-bit hash: its text order is the unsigned numeric order."""
    return F.lpad(F.hex(F.xxhash64(*cols)), 16, "0")


def stratified_sample(df: DataFrame, stratum: str, fraction_percent: int, seed: int) -> DataFrame:
    """Exactly ceil(n * fraction_percent / 100) rows of each stratum, drawn uniformly
    without replacement; the same rows for the same seed, however the input is split.

    Repeated rows are counted, then numbered. Every row gets a 128-bit pseudo-random key
    from the seed, its content and its copy number, and the rows with the smallest keys in their stratum are kept.

    Only candidates go through the exact ranking: rows whose key, read as a fraction of
    the key space, lies below a threshold set a few standard deviations above the
    fraction wanted. A stratum with fewer candidates than it needs (rare) sends all of its
    rows instead, so the result is exact either way. Ranks come from range-partitioned
    running counts, so a large stratum is spread over many tasks.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy"))
    keyed = numbered.withColumn(
        "_key",
        F.concat(
            _hex_key(F.lit(seed), F.col("_copy"), *columns),
            _hex_key(F.lit(seed + 1), F.col("_copy"), *columns),
        ),
    )
    # The key's first 52 bits as a uniform fraction in [0, 1).
    keyed = keyed.withColumn("_u", F.conv(F.substring("_key", 1, 13), 16, 10).cast("double") / float(16**13))
    wanted = F.expr(f"(_n * {fraction_percent} + 99) div 100")
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed(stratum, "_stratum")
    sizes = sizes.withColumn("_k", wanted).withColumn(
        "_t", F.least(F.lit(1.0), (F.col("_k") + 4 * F.sqrt(F.col("_k")) + 16) / F.col("_n"))
    )
    # Written first, so that Spark knows the size and can broadcast it.
    sizes = scratch_table(sizes, "stratum-sizes")
    with_size = keyed.join(sizes, keyed[stratum].eqNullSafe(sizes["_stratum"])).drop("_stratum")
    candidates = with_size.where(F.col("_u") < F.col("_t")).persist()
    try:
        # Strata with fewer candidates than they need: normally none, at most one name per
        # stratum, so the list is bounded by the number of strata.
        short = [
            r[0]
            for r in candidates.groupBy(stratum)
            .agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"))
            .where(F.col("_c") < F.col("_k"))
            .select(stratum)
            .collect()
        ]
        pool = candidates
        if short:
            in_short = F.col(stratum).isin([v for v in short if v is not None])
            if None in short:
                in_short = in_short | F.col(stratum).isNull()
            pool = pool.unionByName(with_size.where((F.col("_u") >= F.col("_t")) & in_short))
        ranked = running_aggregates(pool.withColumn("_one", F.lit(1)), [stratum], "_key", sums=["_one"])
    finally:
        candidates.unpersist()
    return ranked.where(F.col("run__one") <= F.col("_k")).select(*columns)


def sample_events_by_race(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """One percent of each canonical race's cleaned events (rounded up), at random."""
    events = cleaned_events(spark, source_dir).select(*FAN_EVENT_COLUMNS)
    return stratified_sample(events, "RaceID", 1, seed)
