"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

from collections import Counter

import pytest

from paddock.plans import approx, audience, enrichment, fans


@pytest.mark.parametrize(
    "query",
    [
        fans.fan_rank_in_race,
        fans.fan_cumulative_watch,
        fans.fan_sessions,
        audience.watch_time_percentiles_by_race,
        approx.sample_events_by_race,
        enrichment.enrich_fan_lines,
    ],
    ids=lambda q: q.__name__,
)
def test_same_rows_for_any_partition_count(spark, small_dir, query):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(Counter(tuple(r) for r in query(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
