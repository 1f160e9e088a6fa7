"""Shared inputs of the reports: parsed lines, cleaned and enriched events, the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.clean import clean_events
from paddock.operators.ingest import classify_event_lines, country_rows, split_country_lines
from paddock.operators.lookup import enrich_with_location, lookup_unique_keys
from paddock.sources import tables


def classified_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fan line with its stripped text and parse outcome."""
    return classify_event_lines(tables.fan_lines(spark, source_dir))


def parsed_country_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid 11-field country rows with file position."""
    return country_rows(split_country_lines(tables.country_lines(spark, source_dir)))


def country_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One location per normalized country key, later row winning."""
    return lookup_unique_keys(parsed_country_rows(spark, source_dir))


def cleaned_events(spark: SparkSession, source_dir: str, race_filtered: bool = False) -> DataFrame:
    """The typed event table after RaceID canonicalization and the device exclusion.

    Set ``race_filtered`` when the report filters on RaceID."""
    return clean_events(tables.fan_events(spark, source_dir), race_filtered=race_filtered)


def enriched_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned typed events with LocationData attached."""
    return enrich_with_location(cleaned_events(spark, source_dir), country_lookup(spark, source_dir))
