"""Approximate reports within their stated error, and exact stratified samples."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from paddock.plans import approx, audience, enrichment
from paddock.sources import tables


def test_distinct_fans_within_five_percent(spark, medium_dir):
    exact = {
        r.RaceID: r.fans
        for r in enrichment.clean_fan_events(spark, medium_dir)
        .where(F.col("FanID").isNotNull())
        .groupBy("RaceID")
        .agg(F.count_distinct("FanID").alias("fans"))
        .collect()
    }
    for r in approx.approx_distinct_fans_by_race(spark, medium_dir).collect():
        assert abs(r.approx_fans - exact[r.RaceID]) <= 0.05 * exact[r.RaceID]


def test_quantiles_within_rank_error(spark, medium_dir):
    values = {}
    for r in enrichment.clean_fan_events(spark, medium_dir).where(F.col(audience.SECONDS).isNotNull()).collect():
        values.setdefault(r.RaceID, []).append(r[audience.SECONDS])
    for r in approx.approx_watch_time_quantiles(spark, medium_dir).collect():
        vals = values[r.RaceID]
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            assert q in vals
            assert sum(v < q for v in vals) <= p * n + 0.01 * n
            assert sum(v <= q for v in vals) >= p * n - 0.01 * n


def test_heavy_hitters(spark, medium_dir):
    events = tables.fan_events(spark, medium_dir)
    n = events.count()
    exact = Counter(r.ViewerLocationCountry for r in events.collect() if r.ViewerLocationCountry is not None)
    got = {r.country_value: r.approx_rows for r in approx.frequent_countries_approx(spark, medium_dir).collect()}
    for value, count in exact.items():
        if count >= 0.01 * n:
            assert value in got
    for value, estimate in got.items():
        assert exact[value] >= 0.005 * n
        assert abs(estimate - exact[value]) <= 0.001 * n


def test_stratified_sample_is_exact_and_repeatable(spark, small_dir):
    cleaned = enrichment.clean_fan_events(spark, small_dir)
    population = Counter(tuple(r) for r in cleaned.collect())
    sizes = Counter(r.RaceID for r in cleaned.collect())
    first = [tuple(r) for r in approx.sample_events_by_race(spark, small_dir, seed=5).collect()]
    again = [tuple(r) for r in approx.sample_events_by_race(spark, small_dir, seed=5).collect()]
    assert Counter(first) == Counter(again)
    assert not Counter(first) - population
    per_race = Counter(r[1] for r in first)
    assert per_race == Counter({race: math.ceil(n / 100) for race, n in sizes.items()})


def test_sample_does_not_depend_on_file_splits(spark):
    # Made-up rows: a large stratum, a small one and a null one, with repeated rows.
    rows = [("a" if i % 7 else None if i % 2 else "b", i // 3) for i in range(6000)]
    table = spark.createDataFrame(rows, "race string, n long")
    samples = [
        Counter(map(tuple, approx.stratified_sample(table.repartition(parts), "race", 5, seed=3).collect()))
        for parts in (1, 7)
    ]
    assert samples[0] == samples[1]
    sizes = Counter(race for race, _ in rows)
    assert Counter(race for race, _ in samples[0].elements()) == {r: math.ceil(n / 20) for r, n in sizes.items()}
