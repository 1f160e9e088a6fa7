"""The enrichment join: broadcast and salted shuffle paths give the same rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from paddock.operators.lookup import enrich_with_location, lookup_unique_keys
from paddock.plans import inputs


def test_salted_join_equals_broadcast(spark, small_dir):
    events = inputs.cleaned_events(spark, small_dir)
    lookup = inputs.country_lookup(spark, small_dir)
    broadcast = Counter(map(tuple, enrich_with_location(events, lookup).collect()))
    # Spark would broadcast a lookup this small on its own; switch that off to run the
    # salted shuffle join that large lookups take.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = enrich_with_location(events, lookup, broadcast_max_keys=0, salt_buckets=7)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        rows = Counter(map(tuple, salted.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in plan and "_salt" in plan
    assert rows == broadcast


def test_later_row_wins_and_blank_country_matches(spark):
    # Country rows made up for the test: a restated key and a blank country.
    rows = spark.createDataFrame(
        [
            ("a.csv", 2, "Narnia", "Old", "Europe", "Lang", "Cur"),
            ("b.csv", 3, " NARNIA ", "New", "Europe", "Lang", "Cur"),
            ("a.csv", 5, "", "Unknown", "None", "None", "None"),
        ],
        "file_name string, line_no long, Country string, Capital string, Continent string, "
        "main_official_language string, Currency string",
    )
    lookup = lookup_unique_keys(rows)
    events = spark.createDataFrame(
        [("narnia",), ("  Narnia\t",), (None,), ("   ",), ("Narnía",), ("Atlantis",)], "ViewerLocationCountry string"
    )
    enriched = enrich_with_location(events, lookup).collect()
    capitals = [r.LocationData.Capital if r.LocationData else None for r in enriched]
    assert capitals == ["New", "New", "Unknown", "Unknown", None, None]
    assert enriched[0].LocationData.Country == " NARNIA "


def test_existing_location_is_replaced(spark, small_dir):
    events = inputs.cleaned_events(spark, small_dir).withColumn("LocationData", F.lit("stale"))
    enriched = enrich_with_location(events, inputs.country_lookup(spark, small_dir))
    assert enriched.columns.count("LocationData") == 1
    assert enriched.columns[-1] == "LocationData"
    assert enriched.count() == events.count()
