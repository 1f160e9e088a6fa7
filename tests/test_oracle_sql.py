"""Each report equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from paddock.plans import audience, audits, dimension, enrichment, fans, jobs, landing, markets, offers
from tests.compare import assert_same, duckdb_rows, spark_rows

CASES = {
    "parse_country_lines": (landing.parse_country_lines, landing.PARSE_COUNTRY_LINES_SQL),
    "land_raw_countries": (landing.land_raw_countries, landing.LAND_RAW_COUNTRIES_SQL),
    "quarantine_bad_csv_rows": (landing.quarantine_bad_csv_rows, landing.QUARANTINE_BAD_CSV_ROWS_SQL),
    "clean_fan_events": (enrichment.clean_fan_events, enrichment.CLEAN_FAN_EVENTS_SQL),
    "enrich_fan_events": (enrichment.enrich_fan_events, enrichment.ENRICH_FAN_EVENTS_SQL),
    "lookup_unique_keys": (enrichment.lookup_unique_keys, enrichment.LOOKUP_UNIQUE_KEYS_SQL),
    "engagement_by_race": (audience.engagement_by_race, audience.ENGAGEMENT_BY_RACE_SQL),
    "engagement_by_continent": (audience.engagement_by_continent, audience.ENGAGEMENT_BY_CONTINENT_SQL),
    "engagement_by_country": (audience.engagement_by_country, audience.ENGAGEMENT_BY_COUNTRY_SQL),
    "device_mix_by_race": (audience.device_mix_by_race, audience.DEVICE_MIX_BY_RACE_SQL),
    "click_rates_by_device": (audience.click_rates_by_device, audience.CLICK_RATES_BY_DEVICE_SQL),
    "engagement_rollup": (audience.engagement_rollup, audience.ENGAGEMENT_ROLLUP_SQL),
    "top_countries_per_race": (audience.top_countries_per_race, audience.TOP_COUNTRIES_PER_RACE_SQL),
    "hourly_engagement_by_race": (audience.hourly_engagement_by_race, audience.HOURLY_ENGAGEMENT_BY_RACE_SQL),
    "daily_active_fans": (audience.daily_active_fans, audience.DAILY_ACTIVE_FANS_SQL),
    "match_rate_by_race": (audience.match_rate_by_race, audience.MATCH_RATE_BY_RACE_SQL),
    "merch_rate_by_watch_band": (audience.merch_rate_by_watch_band, audience.MERCH_RATE_BY_WATCH_BAND_SQL),
    "watch_time_percentiles_by_race": (
        audience.watch_time_percentiles_by_race,
        audience.WATCH_TIME_PERCENTILES_BY_RACE_SQL,
    ),
    "fan_race_summary": (fans.fan_race_summary, fans.FAN_RACE_SUMMARY_SQL),
    "top_fans_by_race": (fans.top_fans_by_race, fans.TOP_FANS_BY_RACE_SQL),
    "fan_rank_in_race": (fans.fan_rank_in_race, fans.FAN_RANK_IN_RACE_SQL),
    "fan_cumulative_watch": (fans.fan_cumulative_watch, fans.FAN_CUMULATIVE_WATCH_SQL),
    "fan_sessions": (fans.fan_sessions, fans.FAN_SESSIONS_SQL),
    "first_race_per_fan": (fans.first_race_per_fan, fans.FIRST_RACE_PER_FAN_SQL),
    "monthly_retention": (fans.monthly_retention, fans.MONTHLY_RETENTION_SQL),
    "repeat_fans": (fans.repeat_fans, fans.REPEAT_FANS_SQL),
    "race_audience_overlap": (fans.race_audience_overlap, fans.RACE_AUDIENCE_OVERLAP_SQL),
    "race_fan_components": (fans.race_fan_components, fans.RACE_FAN_COMPONENTS_SQL),
    "fans_in_multiple_countries": (fans.fans_in_multiple_countries, fans.FANS_IN_MULTIPLE_COUNTRIES_SQL),
    "race_id_mapping": (audits.race_id_mapping, audits.RACE_ID_MAPPING_SQL),
    "timestamp_validation": (audits.timestamp_validation, audits.TIMESTAMP_VALIDATION_SQL),
    "device_value_audit": (audits.device_value_audit, audits.DEVICE_VALUE_AUDIT_SQL),
    "excluded_by_race": (audits.excluded_by_race, audits.EXCLUDED_BY_RACE_SQL),
    "repeated_event_rows": (audits.repeated_event_rows, audits.REPEATED_EVENT_ROWS_SQL),
    "null_profile": (audits.null_profile, audits.NULL_PROFILE_SQL),
    "country_key_audit": (audits.country_key_audit, audits.COUNTRY_KEY_AUDIT_SQL),
    "countries_without_events": (audits.countries_without_events, audits.COUNTRIES_WITHOUT_EVENTS_SQL),
    "dimension_key_conflicts": (audits.dimension_key_conflicts, audits.DIMENSION_KEY_CONFLICTS_SQL),
    "country_profile_history": (audits.country_profile_history, audits.COUNTRY_PROFILE_HISTORY_SQL),
    "jsonl_roundtrip": (jobs.jsonl_roundtrip, jobs.JSONL_ROUNDTRIP_SQL),
    "land_partitioned_enriched": (jobs.land_partitioned_enriched, jobs.LAND_PARTITIONED_ENRICHED_SQL),
    "upsert_country_lookup": (dimension.upsert_country_lookup, dimension.UPSERT_COUNTRY_LOOKUP_SQL),
    "device_other_by_country": (audits.device_other_by_country, audits.DEVICE_OTHER_BY_COUNTRY_SQL),
    "peak_concurrent_viewers": (markets.peak_concurrent_viewers, markets.PEAK_CONCURRENT_VIEWERS_SQL),
    "country_alias_suggestions": (markets.country_alias_suggestions, markets.COUNTRY_ALIAS_SUGGESTIONS_SQL),
    "market_reach": (markets.market_reach, markets.MARKET_REACH_SQL),
    "recommend_races": (offers.recommend_races, offers.RECOMMEND_RACES_SQL),
    "merch_click_attribution": (offers.merch_click_attribution, offers.MERCH_CLICK_ATTRIBUTION_SQL),
    "sponsor_extract": (offers.sponsor_extract, offers.SPONSOR_EXTRACT_SQL),
    "fill_missing_locations": (offers.fill_missing_locations, offers.FILL_MISSING_LOCATIONS_SQL),
    "session_length_distribution": (fans.session_length_distribution, fans.SESSION_LENGTH_DISTRIBUTION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, small_dir, name):
    query, sql = CASES[name]
    columns, actual = spark_rows(query(spark, small_dir))
    assert_same(actual, duckdb_rows(sql, small_dir, columns))
