"""Schemas shared by the jobs: the typed fan event, the country row and LocationData."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight keys of a fan event object, in the order the feed writes them.
FAN_EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("FanID", T.StringType()),
    ("RaceID", T.StringType()),
    ("Timestamp", T.StringType()),
    ("ViewerLocationCountry", T.StringType()),
    ("DeviceType", T.StringType()),
    ("EngagementMetric_secondswatched", T.LongType()),
    ("PredictionClicked", T.BooleanType()),
    ("MerchandisingClicked", T.BooleanType()),
]
FAN_EVENT_COLUMNS: list[str] = [name for name, _ in FAN_EVENT_FIELDS]
FAN_EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FAN_EVENT_FIELDS])
# The same fields as first read: typed fields keep any JSON value, so that the last of
# repeated keys counts even when its value has another type.
FAN_EVENT_VALUES_SCHEMA = T.StructType(
    [T.StructField(n, t if t == T.StringType() else T.VariantType(), True) for n, t in FAN_EVENT_FIELDS]
)

# Positional names of the 11 fields of a country profile CSV row, as used in DataFrames.
COUNTRY_COLUMNS: list[str] = [
    "Country",
    "Capital",
    "gdp_nominal_2024_busd",
    "population_2024_millions",
    "pop_growth_rate_2024_pct",
    "life_expectancy_2024_years",
    "median_age_2024_years",
    "urban_population_2022_pct",
    "Continent",
    "main_official_language",
    "Currency",
]

# Names the raw countries layer carries in its JSON records, in the same positions.
COUNTRY_DISPLAY_NAMES: list[str] = [
    "Country",
    "Capital",
    "GDP (Nominal, 2024, in billions USD)",
    "Population (2024, in millions)",
    "Pop. Growth Rate (2024, %)",
    "Life Expectancy (2024, years)",
    "Median Age (2024, years)",
    "Urban Population (2022, %)",
    "Continent",
    "Main Official Language",
    "Currency",
]

# LocationData: the five profile fields attached to an enriched event, in this order,
# as (name in LocationData, column in the parsed country rows).
LOCATION_FIELDS: list[tuple[str, str]] = [
    ("Country", "Country"),
    ("Capital", "Capital"),
    ("Continent", "Continent"),
    ("Main Official Language", "main_official_language"),
    ("Currency", "Currency"),
]
LOCATION_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in LOCATION_FIELDS])

ENRICHED_EVENT_SCHEMA = T.StructType(
    list(FAN_EVENT_SCHEMA.fields) + [T.StructField("LocationData", LOCATION_SCHEMA, True)]
)
