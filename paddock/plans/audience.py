"""Audience reports over cleaned and enriched events.

Every report is a grouped aggregate with map-side partial aggregation, so a hot race or
country costs one partial row per task before the shuffle. Per-group orderings use the
range-partitioned running aggregates of ``paddock.operators.running`` or windows over
groups whose size is bounded by the country dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.timestamps import date_before_time, standard_time
from paddock.operators.running import running_aggregates
from paddock.operators.spread import scratch_table
from paddock.plans import sql as _sql
from paddock.plans.inputs import cleaned_events, enriched_events

SECONDS = "EngagementMetric_secondswatched"


def seconds_total(column: str = SECONDS) -> Column:
    """Sum of non-null seconds watched, 0 when there are none."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.when(denominator > 0, numerator.cast("double") / denominator)


def engagement_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per canonical race: events, distinct fans, seconds watched and click counts."""
    return cleaned_events(spark, source_dir).groupBy("RaceID").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("FanID").alias("fans"),
        seconds_total().alias("seconds_watched"),
        F.count_if(F.col("PredictionClicked")).alias("prediction_clicks"),
        F.count_if(F.col("MerchandisingClicked")).alias("merch_clicks"),
    )


def engagement_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per continent of the matched profile (null for unmatched): events, seconds, merch clicks."""
    return (
        enriched_events(spark, source_dir)
        .groupBy(F.col("LocationData.Continent").alias("continent"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            seconds_total().alias("seconds_watched"),
            F.count_if(F.col("MerchandisingClicked")).alias("merch_clicks"),
        )
    )


def engagement_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per matched country profile (null for unmatched): events, distinct fans, seconds."""
    return (
        enriched_events(spark, source_dir)
        .groupBy(
            F.col("LocationData.Country").alias("country"),
            F.col("LocationData.Continent").alias("continent"),
        )
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("FanID").alias("fans"),
            seconds_total().alias("seconds_watched"),
        )
    )


def device_mix_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per (race, device value) and the device's share of the race's events."""
    pairs = cleaned_events(spark, source_dir).groupBy("RaceID", "DeviceType").agg(
        F.count(F.lit(1)).alias("events")
    )
    # The window runs over aggregated (race, device) pairs: devices per race are few.
    per_race = Window.partitionBy("RaceID")
    return pairs.withColumn("share", F.col("events") / F.sum("events").over(per_race))


def click_rates_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per device value: events and the prediction and merchandise click-through rates."""
    return cleaned_events(spark, source_dir).groupBy("DeviceType").agg(
        F.count(F.lit(1)).alias("events"),
        rate(F.count_if(F.col("PredictionClicked")), F.count("PredictionClicked")).alias("prediction_rate"),
        rate(F.count_if(F.col("MerchandisingClicked")), F.count("MerchandisingClicked")).alias("merch_rate"),
    )


def engagement_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds watched rolled up country -> continent -> total, with a level column."""
    rolled = (
        enriched_events(spark, source_dir)
        .select(
            F.col("LocationData.Continent").alias("continent"),
            F.col("LocationData.Country").alias("country"),
            SECONDS,
        )
        .rollup("continent", "country")
        .agg(
            F.count(F.lit(1)).alias("events"),
            seconds_total().alias("seconds_watched"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("country"))
        .when(F.col("_gid") == 1, F.lit("continent"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "continent", "country", "events", "seconds_watched")


def top_countries_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three matched countries with the most seconds watched in each race."""
    pairs = (
        enriched_events(spark, source_dir)
        .where(F.col("LocationData").isNotNull())
        .groupBy("RaceID", F.col("LocationData.Country").alias("country"))
        .agg(seconds_total().alias("seconds_watched"))
    )
    # At most one row per dimension country in each race: a bounded window.
    order = Window.partitionBy("RaceID").orderBy(F.col("seconds_watched").desc(), F.col("country").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= 3)
        .select("RaceID", F.col("rank").cast("int"), "country", "seconds_watched")
    )


def hourly_engagement_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and seconds watched per race and clock hour of standard event times."""
    events = cleaned_events(spark, source_dir).withColumn("_time", standard_time("Timestamp"))
    # Cut from the text: date_trunc would read the wall-clock time in the session's zone.
    hour = F.concat(F.substring("Timestamp", 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    return (
        events.where(F.col("_time").isNotNull())
        .groupBy("RaceID", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), seconds_total().alias("seconds_watched"))
    )


def daily_active_fans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct fans and events per calendar day of event time."""
    events = cleaned_events(spark, source_dir).withColumn("day", date_before_time("Timestamp"))
    return (
        events.where(F.col("day").isNotNull() & F.col("FanID").isNotNull())
        .groupBy("day")
        .agg(F.count_distinct("FanID").alias("fans"), F.count(F.lit(1)).alias("events"))
    )


def match_rate_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race: events, events with a country profile, and the match rate."""
    return (
        enriched_events(spark, source_dir)
        .groupBy("RaceID")
        .agg(F.count(F.lit(1)).alias("events"), F.count("LocationData").alias("matched"))
        .select(
            "RaceID",
            "events",
            "matched",
            (F.col("events") - F.col("matched")).alias("unmatched"),
            (F.col("matched") / F.col("events")).alias("match_rate"),
        )
    )


# Bands of seconds watched: (label, lower bound inclusive), ascending.
WATCH_BANDS = [("<300", None), ("300-899", 300), ("900-1799", 900), ("1800-3599", 1800), ("3600+", 3600)]


def watch_band(column: Column) -> Column:
    """Label of the seconds-watched band; negative values fall in the lowest band."""
    expr = F.lit(WATCH_BANDS[0][0])
    for label, lower in WATCH_BANDS[1:]:
        expr = F.when(column >= lower, F.lit(label)).otherwise(expr)
    return expr


def merch_rate_by_watch_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchandise click rate per band of seconds watched."""
    events = cleaned_events(spark, source_dir).where(F.col(SECONDS).isNotNull())
    return events.groupBy(watch_band(F.col(SECONDS)).alias("band")).agg(
        F.count(F.lit(1)).alias("events"),
        rate(F.count_if(F.col("MerchandisingClicked")), F.count("MerchandisingClicked")).alias("merch_rate"),
    )


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, percents: dict[str, int]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at 1-based position
    ceil(p * n), with p given in whole percent so the position is exact integer math.

    The values are first reduced to a (group, value, count) histogram; running counts
    over it come from range-partitioned windows, so a hot group is split across tasks.
    """
    histogram = scratch_table(values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_count")), "histogram")
    running = running_aggregates(histogram, [group], value, sums=["_count"])
    totals = histogram.groupBy(group).agg(F.sum("_count").alias("n")).withColumnRenamed(group, "_group")
    with_n = running.join(totals, running[group].eqNullSafe(totals["_group"])).drop("_group")
    picks = [
        F.min(F.when(F.col("run__count") >= F.expr(f"(n * {pct} + 99) div 100"), F.col(value))).alias(name)
        for name, pct in percents.items()
    ]
    return with_n.groupBy(group).agg(F.first("n").alias("n"), *picks)


def watch_time_percentiles_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of seconds watched per event, per race."""
    values = cleaned_events(spark, source_dir).where(F.col(SECONDS).isNotNull()).select("RaceID", SECONDS)
    result = nearest_rank_percentiles(values, "RaceID", SECONDS, {"p50": 50, "p90": 90, "p99": 99})
    return result.select(
        "RaceID",
        F.col("n").cast("bigint"),
        *[F.col(c).cast("bigint") for c in ["p50", "p90", "p99"]],
    )


# DuckDB statements of the same reports, used to check the Spark plans.

_SECS = "EngagementMetric_secondswatched"
_SUM_SECS = f"coalesce(sum({_SECS}), 0)::BIGINT"

ENGAGEMENT_BY_RACE_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}
SELECT RaceID, count(*) AS events, count(DISTINCT FanID) AS fans, {_SUM_SECS} AS seconds_watched,
       count(*) FILTER (WHERE PredictionClicked) AS prediction_clicks,
       count(*) FILTER (WHERE MerchandisingClicked) AS merch_clicks
FROM cleaned GROUP BY RaceID"""

ENGAGEMENT_BY_CONTINENT_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE}
SELECT loc_continent AS continent, count(*) AS events, {_SUM_SECS} AS seconds_watched,
       count(*) FILTER (WHERE MerchandisingClicked) AS merch_clicks
FROM enriched GROUP BY loc_continent"""

ENGAGEMENT_BY_COUNTRY_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE}
SELECT loc_country AS country, loc_continent AS continent, count(*) AS events,
       count(DISTINCT FanID) AS fans, {_SUM_SECS} AS seconds_watched
FROM enriched GROUP BY loc_country, loc_continent"""

DEVICE_MIX_BY_RACE_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}
SELECT RaceID, DeviceType, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY RaceID) AS share
FROM cleaned GROUP BY RaceID, DeviceType"""

CLICK_RATES_BY_DEVICE_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}
SELECT DeviceType, count(*) AS events,
       CASE WHEN count(PredictionClicked) > 0
            THEN (count(*) FILTER (WHERE PredictionClicked))::DOUBLE / count(PredictionClicked) END AS prediction_rate,
       CASE WHEN count(MerchandisingClicked) > 0
            THEN (count(*) FILTER (WHERE MerchandisingClicked))::DOUBLE / count(MerchandisingClicked) END AS merch_rate
FROM cleaned GROUP BY DeviceType"""

ENGAGEMENT_ROLLUP_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE}
SELECT CASE grouping(loc_continent, loc_country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'total' END AS level,
       loc_continent AS continent, loc_country AS country, count(*) AS events, {_SUM_SECS} AS seconds_watched
FROM enriched GROUP BY ROLLUP (loc_continent, loc_country)"""

TOP_COUNTRIES_PER_RACE_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE},
pairs AS (SELECT RaceID, loc_country AS country, {_SUM_SECS} AS seconds_watched
          FROM enriched WHERE matched GROUP BY RaceID, loc_country),
ranked AS (SELECT *, row_number() OVER (PARTITION BY RaceID ORDER BY seconds_watched DESC, country) AS rank FROM pairs)
SELECT RaceID, rank::INTEGER AS rank, country, seconds_watched FROM ranked WHERE rank <= 3"""

HOURLY_ENGAGEMENT_BY_RACE_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE},
timed AS (SELECT *, {_sql.standard_time('Timestamp')} AS t FROM cleaned)
SELECT RaceID, date_trunc('hour', t) AS hour, count(*) AS events, {_SUM_SECS} AS seconds_watched
FROM timed WHERE t IS NOT NULL GROUP BY RaceID, date_trunc('hour', t)"""

DAILY_ACTIVE_FANS_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE},
dated AS (SELECT *, CASE WHEN regexp_matches(Timestamp, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]')
                          THEN try_cast(substr(Timestamp, 1, 10) AS DATE) END AS day FROM cleaned)
SELECT day, count(DISTINCT FanID) AS fans, count(*) AS events
FROM dated WHERE day IS NOT NULL AND FanID IS NOT NULL GROUP BY day"""

MATCH_RATE_BY_RACE_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE}
SELECT RaceID, count(*) AS events, count(*) FILTER (WHERE matched) AS matched,
       count(*) - count(*) FILTER (WHERE matched) AS unmatched,
       (count(*) FILTER (WHERE matched))::DOUBLE / count(*) AS match_rate
FROM enriched GROUP BY RaceID"""

MERCH_RATE_BY_WATCH_BAND_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE},
banded AS (SELECT *, CASE WHEN {_SECS} >= 3600 THEN '3600+' WHEN {_SECS} >= 1800 THEN '1800-3599'
                          WHEN {_SECS} >= 900 THEN '900-1799' WHEN {_SECS} >= 300 THEN '300-899' ELSE '<300' END AS band
           FROM cleaned WHERE {_SECS} IS NOT NULL)
SELECT band, count(*) AS events,
       CASE WHEN count(MerchandisingClicked) > 0
            THEN (count(*) FILTER (WHERE MerchandisingClicked))::DOUBLE / count(MerchandisingClicked) END AS merch_rate
FROM banded GROUP BY band"""

WATCH_TIME_PERCENTILES_BY_RACE_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE},
v AS (SELECT RaceID, {_SECS} AS s,
             row_number() OVER (PARTITION BY RaceID ORDER BY {_SECS}) AS pos,
             count(*) OVER (PARTITION BY RaceID) AS n
      FROM cleaned WHERE {_SECS} IS NOT NULL)
SELECT RaceID, any_value(n) AS n,
       max(s) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50,
       max(s) FILTER (WHERE pos = (n * 90 + 99) // 100) AS p90,
       max(s) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99
FROM v GROUP BY RaceID"""
