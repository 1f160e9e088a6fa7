"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from paddock.plans import audience, enrichment, fans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_and_never_shuffles_events(small_dir, spark):
    plan = _plan(enrichment.enrich_fan_events(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # Every exchange in the plan feeds the country side, never the event scan.
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "country_key" in line


def test_line_jobs_stay_in_the_jvm(small_dir, spark):
    plan = _plan(enrichment.enrich_fan_lines(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    # One validity check and one typed read per line, however many filters follow. Lines too deep
    # for that read have their own.
    assert plan.count("from_json(ArrayType(StringType") == 1
    assert plan.count("from_json(StructField(FanID") == 2


def test_leaderboard_limits_rows_before_the_shuffle(small_dir, spark):
    plan = _plan(fans.top_fans_by_race(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_race_aggregate_is_partial_before_shuffle(small_dir, spark):
    plan = _plan(audience.engagement_by_race(spark, small_dir))
    assert "partial_count" in plan


def test_unused_race_is_not_read(small_dir, spark):
    for report in (audience.click_rates_by_device, audience.engagement_by_continent):
        assert "RaceID" not in _plan(report(spark, small_dir))
