"""Reports on markets and capacity: peak audiences, reach by population, and profile suggestions
for countries that match none."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.text import country_key, strip_ws
from paddock.functions.timestamps import standard_time
from paddock.operators.broadcast import bounded_broadcast
from paddock.operators.running import running_aggregates
from paddock.operators.spread import scratch_table
from paddock.plans import sql as _sql
from paddock.plans.inputs import cleaned_events, country_lookup, parsed_country_rows

EPOCH = "1970-01-01 00:00:00"
# Longer than all times that can be written with four-digit years lie apart.
LONGEST_SECONDS = 400_000_000_000


def seconds_of(time: Column) -> Column:
    """Seconds of a wall-clock time since the start of 1970."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), time)


def peak_viewers(views: DataFrame) -> DataFrame:
    """(RaceID, peak_viewers, second) from ``views`` (RaceID, FanID, start, end in seconds).

    A view covers its start but not its end. First each fan's overlapping views of a race are cut so
    that none covers a second twice. Their starts and ends then add up, over time, to the number of
    fans watching; the peak is the earliest highest sum. Running maxima and sums work on ranges of
    rows, so that neither a race nor a fan has to fit one task.
    """
    longest = views.groupBy("RaceID", "FanID", "start").agg(F.max("end").alias("end"))
    covered = running_aggregates(longest, ["RaceID", "FanID"], "start", maxes=["end"], exclusive=True)
    cut = covered.select("RaceID", F.greatest("start", "run_end").alias("start"), "end").where("start < end")
    steps = (
        cut.select("RaceID", F.explode(F.array(F.struct(F.col("start").alias("second"), F.lit(1).alias("step")),
                                               F.struct(F.col("end").alias("second"), F.lit(-1).alias("step")))).alias("s"))
        .groupBy("RaceID", F.col("s.second").alias("second"))
        .agg(F.sum("s.step").alias("step"))
    )
    watching = running_aggregates(steps, ["RaceID"], "second", sums=["step"])
    highest = F.max(F.struct(F.col("run_step").alias("viewers"), (-F.col("second")).alias("before")))
    return watching.groupBy("RaceID").agg(highest.alias("peak")).select(
        "RaceID", F.col("peak.viewers").alias("peak_viewers"), (-F.col("peak.before")).alias("second")
    )


def peak_concurrent_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race the most fans watching at one moment, and the first such moment."""
    seconds = F.col("EngagementMetric_secondswatched")
    start = seconds_of(standard_time("Timestamp"))
    views = (
        cleaned_events(spark, source_dir)
        .where(F.col("FanID").isNotNull() & (seconds > 0))
        .select("RaceID", "FanID", start.alias("start"), (start + F.least(seconds, F.lit(LONGEST_SECONDS))).alias("end"))
        .where("start IS NOT NULL")
    )
    time = F.timestamp_add("SECOND", F.col("second"), F.lit(EPOCH).cast("timestamp_ntz"))
    return peak_viewers(views).select("RaceID", F.col("peak_viewers").cast("bigint"), time.alias("peak_time"))


def _without_accents(names: pd.Series) -> pd.Series:
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"))


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``name`` the ``known_name`` at the smallest edit distance between their
    ``plain`` forms; ties go to the smallest known name. All names get an answer if any is known.

    Two names differ by at least the difference of their lengths. So names first meet those of
    nearly equal length, and only names whose best distance does not rule out larger differences go on
    to the next, twice as wide band. Each band is a join on the length.
    """
    known = scratch_table(known.withColumn("size", F.length("plain")), "known-names")
    longest = known.agg(F.max("size")).first()[0]
    open_names = names.withColumn("best", F.lit(None).cast("struct<distance:int,known_name:string>"))
    if longest is None:
        return open_names.select("name", "best.known_name", "best.distance")
    found, nearer, width = [], 0, 2
    while True:
        size = F.length("plain")
        # Differences from ``nearer`` up to and without ``nearer + width``, to both sides.
        sizes = F.filter(
            F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(nearer), F.lit(nearer + width - 1)), lambda d: F.array(size - d, size + d)))),
            lambda s: (s >= 0) & (s <= longest),
        )
        near = (
            open_names.select("name", F.col("plain").alias("_plain"), F.explode(sizes).alias("size"))
            .join(bounded_broadcast(known), "size")
            .groupBy("name")
            .agg(F.min(F.struct(F.levenshtein("_plain", "plain").alias("distance"), "known_name")).alias("_near"))
        )
        tried = scratch_table(
            open_names.join(near, "name", "left").select("name", "plain", F.least("best", "_near").alias("best")), "nearest-names"
        )
        nearer, width = nearer + width, width * 2
        settled = F.coalesce(F.col("best.distance") < nearer, F.lit(False)) | (size + nearer > longest) & (size < nearer)
        found.append(tried.where(settled))
        open_names = tried.where(~settled)
        if open_names.isEmpty():
            break
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every.select("name", "best.known_name", "best.distance")


def country_alias_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each viewer country without a profile, the profile with the closest name."""
    plain = F.pandas_udf(_without_accents, "string")
    counts = scratch_table(
        cleaned_events(spark, source_dir)
        .groupBy("ViewerLocationCountry")
        .agg(F.count(F.lit(1)).alias("events"))
        .groupBy(country_key("ViewerLocationCountry").alias("country_key"))
        .agg(F.sum("events").alias("events"))
        .where("country_key <> ''"),
        "country-counts",
    )
    keys = country_lookup(spark, source_dir).select(F.col("country_key").alias("known_name"))
    unmatched = counts.join(bounded_broadcast(keys), F.col("country_key") == F.col("known_name"), "left_anti")
    names = unmatched.select(F.col("country_key").alias("name"), plain("country_key").alias("plain"))
    known = keys.where("known_name <> ''").select("known_name", plain("known_name").alias("plain"))
    nearest = nearest_names(scratch_table(names, "unmatched-names"), known)
    return unmatched.join(nearest, F.col("country_key") == F.col("name")).select(
        "country_key", "events", F.col("known_name").alias("suggested_key"), "distance"
    )


def market_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country profile its fans and their number per million inhabitants."""
    population = strip_ws("population_2024_millions")
    profiles = (
        parsed_country_rows(spark, source_dir)
        .groupBy(country_key("Country").alias("country_key"))
        .agg(
            F.max_by(
                F.struct("Country", F.when(population.rlike(r"^[0-9]+(\.[0-9]+)?\z"), population.cast("double")).alias("population_millions")),
                F.struct("file_name", "line_no"),
            ).alias("profile")
        )
    )
    fans = (
        cleaned_events(spark, source_dir)
        .select(country_key("ViewerLocationCountry").alias("_key"), "FanID")
        .groupBy("_key")
        .agg(F.count_distinct("FanID").alias("fans"))
    )
    fans_found = F.coalesce("fans", F.lit(0).cast("bigint"))
    millions = F.col("profile.population_millions")
    return profiles.join(fans, F.col("country_key") == F.col("_key"), "left").select(
        "country_key",
        F.col("profile.Country").alias("Country"),
        millions.alias("population_millions"),
        fans_found.alias("fans"),
        F.when(millions > 0, fans_found / millions).alias("fans_per_million"),
    )


# DuckDB statements of the same results. The peak lies at the start of some view.
PEAK_CONCURRENT_VIEWERS_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE},
views AS (
  SELECT DISTINCT coalesce(RaceID, chr(1)) AS race, FanID, epoch({_sql.standard_time('Timestamp')})::HUGEINT AS s,
         epoch({_sql.standard_time('Timestamp')})::HUGEINT + EngagementMetric_secondswatched AS e
  FROM cleaned
  WHERE FanID IS NOT NULL AND EngagementMetric_secondswatched > 0 AND {_sql.standard_time('Timestamp')} IS NOT NULL
),
moments AS (
  SELECT m.race, m.s, count(DISTINCT v.FanID) AS viewers
  FROM (SELECT DISTINCT race, s FROM views) m JOIN views v ON v.race = m.race AND v.s <= m.s AND m.s < v.e
  GROUP BY m.race, m.s
)
SELECT nullif(race, chr(1)) AS RaceID, viewers AS peak_viewers, make_timestamp((s * 1000000)::BIGINT) AS peak_time
FROM moments QUALIFY row_number() OVER (PARTITION BY race ORDER BY viewers DESC, s) = 1"""

COUNTRY_ALIAS_SUGGESTIONS_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE},
unmatched AS (
  SELECT {_sql.country_key('ViewerLocationCountry')} AS country_key, count(*) AS events FROM enriched WHERE NOT matched GROUP BY 1
)
SELECT u.country_key, u.events, l.country_key AS suggested_key,
       levenshtein(strip_accents(u.country_key), strip_accents(l.country_key))::INTEGER AS distance
FROM unmatched u LEFT JOIN lookup l ON l.country_key <> ''
WHERE u.country_key <> ''
QUALIFY row_number() OVER (PARTITION BY u.country_key ORDER BY distance, l.country_key) = 1"""

MARKET_REACH_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE},
profiles AS (
  SELECT {_sql.country_key('Country')} AS country_key, Country, {_sql.strip('population_2024_millions')} AS population
  FROM country_parsed
  QUALIFY row_number() OVER (PARTITION BY {_sql.country_key('Country')} ORDER BY file_name DESC, line_no DESC) = 1
),
fans AS (
  SELECT {_sql.country_key('ViewerLocationCountry')} AS k, count(DISTINCT FanID) AS fans FROM enriched WHERE matched GROUP BY 1
),
sized AS (
  SELECT country_key, Country, coalesce(fans, 0) AS fans,
         CASE WHEN regexp_full_match(population, '[0-9]+(\\.[0-9]+)?') THEN population::DOUBLE END AS population_millions
  FROM profiles LEFT JOIN fans ON k = country_key
)
SELECT *, CASE WHEN population_millions > 0 THEN fans / population_millions END AS fans_per_million FROM sized"""
