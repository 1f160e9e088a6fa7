"""The cleaning and enrichment stages, over the typed event table and over raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import ingest
from paddock.operators.clean import clean_events
from paddock.operators.lookup import enrich_with_location
from paddock.plans import sql as _sql
from paddock.plans.inputs import classified_lines, cleaned_events, country_lookup, enriched_events


def clean_fan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed events with canonical RaceID, minus rows whose stripped device is 'Other'."""
    return cleaned_events(spark, source_dir)


def enrich_fan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned typed events plus LocationData from the country lookup (null on a miss)."""
    return enriched_events(spark, source_dir)


def clean_fan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned layer from raw JSON lines: parsed objects, canonical RaceID, device filter."""
    return clean_events(ingest.event_records(classified_lines(spark, source_dir)))


def enrich_fan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched layer from raw JSON lines: cleaning first, then the country lookup."""
    return enrich_with_location(clean_fan_lines(spark, source_dir), country_lookup(spark, source_dir))


def lookup_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country lookup table: one location per normalized country key."""
    return country_lookup(spark, source_dir)


# DuckDB statements of the cleaning and enrichment stages over the typed table.
CLEAN_FAN_EVENTS_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}
SELECT * FROM cleaned"""

LOOKUP_UNIQUE_KEYS_SQL = f"""WITH {_sql.LOOKUP_CTE}
SELECT * FROM lookup"""

_LOCATION = (
    'CASE WHEN matched THEN struct_pack(Country := loc_country, Capital := loc_capital, '
    'Continent := loc_continent, "Main Official Language" := loc_language, Currency := loc_currency) END'
)

ENRICH_FAN_EVENTS_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE}
SELECT {_sql.EVENT_COLUMNS}, {_LOCATION} AS LocationData FROM enriched"""
