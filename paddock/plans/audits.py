"""Data-quality audits of the typed event table and the country dimension.

Audits over raw values first aggregate by the raw value and only then normalize, so
regular expressions run once per distinct value instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.text import country_key, device_is_excluded, norm_race, race_name, strip_ws
from paddock.functions.timestamps import is_iso_time, is_standard_time
from paddock.operators.broadcast import bounded_broadcast
from paddock.plans import sql as _sql
from paddock.plans.inputs import cleaned_events, country_lookup, parsed_country_rows
from paddock.schemas import FAN_EVENT_FIELDS
from paddock.sources import tables


def race_id_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw RaceID with its canonical form and row count."""
    counts = tables.fan_events(spark, source_dir).groupBy(F.col("RaceID").alias("raw_race_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("raw_race_id", norm_race(F.col("raw_race_id")).alias("race_norm"), "rows")


def timestamp_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per canonical race: rows with standard, ISO-like and unreadable event time text."""
    events = tables.fan_events(spark, source_dir)
    standard = is_standard_time("Timestamp")
    iso = ~standard & is_iso_time("Timestamp")
    per_raw = events.groupBy("RaceID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(standard).alias("standard"),
        F.count_if(iso).alias("iso"),
    )
    return (
        per_raw.groupBy(norm_race(F.col("RaceID")).alias("race"))
        .agg(F.sum("rows").alias("rows"), F.sum("standard").alias("standard"), F.sum("iso").alias("iso"))
        .select(
            "race",
            F.col("rows").cast("bigint"),
            F.col("standard").cast("bigint"),
            F.col("iso").cast("bigint"),
            (F.col("rows") - F.col("standard") - F.col("iso")).cast("bigint").alias("unreadable"),
        )
    )


def race_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race names that look different yet share one canonical ID, with their spellings and rows."""
    spellings = (
        tables.fan_events(spark, source_dir)
        .where(F.col("RaceID").isNotNull())
        .groupBy("RaceID")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = spellings.groupBy(norm_race("RaceID").alias("race_norm"), race_name("RaceID").alias("race_name")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows")
    )
    merged = names.groupBy("race_norm").agg(F.count(F.lit(1)).alias("names")).where("names > 1").drop("names")
    return names.join(merged, "race_norm", "left_semi")


def device_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw DeviceType value with its row count and whether the filter drops it."""
    counts = tables.fan_events(spark, source_dir).groupBy(F.col("DeviceType").alias("device_type")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.withColumn("excluded", device_is_excluded(F.col("device_type")))


def excluded_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per canonical race: all rows, rows the device filter removes, and rows kept."""
    per_pair = tables.fan_events(spark, source_dir).groupBy("RaceID", "DeviceType").agg(
        F.count(F.lit(1)).alias("rows")
    )
    flagged = per_pair.withColumn("_excluded", device_is_excluded(F.col("DeviceType")))
    return (
        flagged.groupBy(norm_race(F.col("RaceID")).alias("race"))
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("_excluded"), F.col("rows")).otherwise(0)).cast("bigint").alias("excluded"),
        )
        .withColumn("kept", F.col("rows") - F.col("excluded"))
    )


def repeated_event_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct event rows delivered two or more times, with their number of copies."""
    events = tables.fan_events(spark, source_dir)
    return (
        events.groupBy(*events.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of the event table: rows, nulls, empty and blank strings, distinct values.

    Columns are unpivoted to (column, value-as-text) pairs and reduced to distinct pairs
    with counts; text forms of numbers and booleans are one-to-one, so distinctness holds.
    """
    events = tables.fan_events(spark, source_dir)
    is_string = {name: isinstance(dtype, T.StringType) for name, dtype in FAN_EVENT_FIELDS}
    pairs = events.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(name).cast("string").alias("value"),
                        F.lit(is_string[name]).alias("is_string"),
                    )
                    for name, _ in FAN_EVENT_FIELDS
                ]
            )
        ).alias("p")
    ).select("p.*")
    distinct_values = pairs.groupBy("column_name", "is_string", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    profile = distinct_values.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("is_string") & (value == ""), F.col("n"))), F.lit(0)).cast("bigint").alias("empty"),
        F.coalesce(
            F.sum(F.when(F.col("is_string") & (value != "") & (strip_ws(value) == ""), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("blank"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )
    # An empty table still has its columns.
    names = spark.createDataFrame([(name,) for name, _ in FAN_EVENT_FIELDS], "column_name string")
    return names.join(profile, "column_name", "left").na.fill(0)


def country_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw viewer country value: its key, whether the lookup has it, and row count."""
    counts = tables.fan_events(spark, source_dir).groupBy(F.col("ViewerLocationCountry").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keyed = counts.withColumn("country_key", country_key(F.col("raw_country")))
    lookup = country_lookup(spark, source_dir).select(
        F.col("country_key").alias("_key"), F.col("Country").alias("matched_country")
    )
    joined = keyed.join(bounded_broadcast(lookup), keyed["country_key"] == lookup["_key"], "left")
    return joined.select(
        "raw_country",
        "country_key",
        F.col("_key").isNotNull().alias("matched"),
        "matched_country",
        F.col("rows").cast("bigint"),
    )


def countries_without_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup countries that no cleaned event's country key matches."""
    event_keys = (
        cleaned_events(spark, source_dir)
        .groupBy(F.col("ViewerLocationCountry").alias("raw"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(country_key(F.col("raw")).alias("country_key"))
        .distinct()
    )
    lookup = country_lookup(spark, source_dir)
    return lookup.join(event_keys, "country_key", "left_anti").select("country_key", "Country", "Continent", "Currency")


def _keyed_country_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsed_country_rows(spark, source_dir).withColumn("country_key", country_key(F.col("Country")))


def dimension_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid CSV rows whose country key another valid row also claims, with the winner."""
    rows = _keyed_country_rows(spark, source_dir)
    # The dimension is a fixed, small file set: windows per key are tiny.
    per_key = Window.partitionBy("country_key")
    latest = F.max(F.struct("file_name", "line_no")).over(per_key)
    return (
        rows.withColumn("_claims", F.count(F.lit(1)).over(per_key))
        .withColumn("wins", F.struct("file_name", "line_no") == latest)
        .where(F.col("_claims") >= 2)
        .select("country_key", "file_name", "line_no", "Country", "Capital", "wins")
    )


LOCATION_COLUMNS = ["Country", "Capital", "Continent", "main_official_language", "Currency"]


def country_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (country key, file): that file's version of the profile, flagging the current one."""
    rows = _keyed_country_rows(spark, source_dir)
    versions = rows.groupBy("country_key", "file_name").agg(
        F.max_by(F.struct(*LOCATION_COLUMNS), F.col("line_no")).alias("v")
    )
    newest = Window.partitionBy("country_key")
    return versions.select(
        "country_key",
        "file_name",
        *[F.col("v").getField(c).alias(c) for c in LOCATION_COLUMNS],
        (F.col("file_name") == F.max("file_name").over(newest)).alias("current"),
    )


# DuckDB statements of the same audits, used to check the Spark plans.
_STANDARD_OK = f"({_sql.standard_time('Timestamp')} IS NOT NULL)"
_ISO_T = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?"
_FRACTION = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}"
_ISO_OK = (
    f"(NOT {_STANDARD_OK} AND coalesce(regexp_full_match(Timestamp, '{_ISO_T}') OR "
    f"(regexp_full_match(Timestamp, '{_FRACTION}') AND "
    f"try_strptime(substr(Timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL), false))"
)

RACE_ID_MAPPING_SQL = f"""SELECT RaceID AS raw_race_id, {_sql.norm_race('RaceID')} AS race_norm, count(*) AS rows
FROM fan_events GROUP BY RaceID"""

TIMESTAMP_VALIDATION_SQL = f"""SELECT {_sql.norm_race('RaceID')} AS race, count(*) AS rows,
       count(*) FILTER (WHERE coalesce({_STANDARD_OK}, false)) AS standard,
       count(*) FILTER (WHERE {_ISO_OK}) AS iso,
       count(*) - count(*) FILTER (WHERE coalesce({_STANDARD_OK}, false)) - count(*) FILTER (WHERE {_ISO_OK}) AS unreadable
FROM fan_events GROUP BY 1"""

DEVICE_VALUE_AUDIT_SQL = f"""SELECT DeviceType AS device_type, count(*) AS rows, {_sql.excluded('DeviceType')} AS excluded
FROM fan_events GROUP BY DeviceType"""

EXCLUDED_BY_RACE_SQL = f"""SELECT {_sql.norm_race('RaceID')} AS race, count(*) AS rows,
       count(*) FILTER (WHERE {_sql.excluded('DeviceType')}) AS excluded,
       count(*) - count(*) FILTER (WHERE {_sql.excluded('DeviceType')}) AS kept
FROM fan_events GROUP BY 1"""

REPEATED_EVENT_ROWS_SQL = f"""SELECT {_sql.EVENT_COLUMNS}, count(*) AS copies
FROM fan_events GROUP BY ALL HAVING count(*) >= 2"""

_BLANK = "(v <> '' AND " + _sql.strip("v") + " = '')"
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count(v) AS nulls,
       {"count(*) FILTER (WHERE v = '')" if is_text else "0"} AS empty,
       {f"count(*) FILTER (WHERE {_BLANK})" if is_text else "0"} AS blank,
       count(DISTINCT v) AS distinct_values
FROM (SELECT {name}{'' if is_text else '::VARCHAR'} AS v FROM fan_events)"""
    for name, is_text in [
        ("FanID", True), ("RaceID", True), ("Timestamp", True), ("ViewerLocationCountry", True),
        ("DeviceType", True), ("EngagementMetric_secondswatched", False), ("PredictionClicked", False),
        ("MerchandisingClicked", False),
    ]
)

COUNTRY_KEY_AUDIT_SQL = f"""WITH {_sql.LOOKUP_CTE},
raw AS (SELECT ViewerLocationCountry AS raw_country, count(*) AS rows FROM fan_events GROUP BY ViewerLocationCountry)
SELECT raw_country, {_sql.country_key('raw_country')} AS country_key, l.country_key IS NOT NULL AS matched,
       l.Country AS matched_country, rows
FROM raw LEFT JOIN lookup l ON l.country_key = {_sql.country_key('raw_country')}"""

COUNTRIES_WITHOUT_EVENTS_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}, {_sql.LOOKUP_CTE}
SELECT country_key, Country, Continent, Currency FROM lookup
WHERE country_key NOT IN (SELECT DISTINCT {_sql.country_key('ViewerLocationCountry')} FROM cleaned)"""

DIMENSION_KEY_CONFLICTS_SQL = f"""WITH {_sql.COUNTRY_ROWS_CTE},
keyed AS (SELECT *, {_sql.country_key('Country')} AS country_key FROM country_parsed),
claimed AS (SELECT *, count(*) OVER (PARTITION BY country_key) AS claims,
                   row_number() OVER (PARTITION BY country_key ORDER BY file_name DESC, line_no DESC) AS pos FROM keyed)
SELECT country_key, file_name, line_no, Country, Capital, pos = 1 AS wins FROM claimed WHERE claims >= 2"""

COUNTRY_PROFILE_HISTORY_SQL = f"""WITH {_sql.COUNTRY_ROWS_CTE},
keyed AS (SELECT *, {_sql.country_key('Country')} AS country_key FROM country_parsed),
versions AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY country_key, file_name ORDER BY line_no DESC) = 1)
SELECT country_key, file_name, Country, Capital, Continent, main_official_language, Currency,
       file_name = max(file_name) OVER (PARTITION BY country_key) AS current
FROM versions"""


def device_other_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events the device filter drops, per matched country profile (null when the
    viewer country has no profile), with the share of that country's events they were.

    Shows whether the 'Other' devices cluster in some markets before they are dropped.
    """
    events = tables.fan_events(spark, source_dir)
    per_value = events.groupBy("ViewerLocationCountry").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(device_is_excluded(F.col("DeviceType"))).alias("excluded"),
    )
    keyed = per_value.withColumn("_key", country_key(F.col("ViewerLocationCountry")))
    lookup = country_lookup(spark, source_dir).select(F.col("country_key").alias("_lookup_key"), "Country")
    joined = keyed.join(bounded_broadcast(lookup), keyed["_key"] == lookup["_lookup_key"], "left")
    return (
        joined.groupBy(F.col("Country").alias("country"))
        .agg(F.sum("events").cast("bigint").alias("events"), F.sum("excluded").cast("bigint").alias("excluded"))
        .withColumn("excluded_share", F.col("excluded") / F.col("events"))
    )


DEVICE_OTHER_BY_COUNTRY_SQL = f"""WITH {_sql.LOOKUP_CTE}
SELECT l.Country AS country, count(*) AS events,
       count(*) FILTER (WHERE {_sql.excluded('e.DeviceType')}) AS excluded,
       (count(*) FILTER (WHERE {_sql.excluded('e.DeviceType')}))::DOUBLE / count(*) AS excluded_share
FROM fan_events e LEFT JOIN lookup l ON l.country_key = {_sql.country_key('e.ViewerLocationCountry')}
GROUP BY l.Country"""
