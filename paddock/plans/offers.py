"""What fans and sponsors are offered: race suggestions, credit for merchandise clicks, an extract
without fan identifiers, and locations for events that came without one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.text import country_key, strip_ws
from paddock.functions.timestamps import standard_time
from paddock.operators.broadcast import bounded_broadcast
from paddock.operators.running import running_aggregates
from paddock.operators.spread import scratch_table
from paddock.plans import sql as _sql
from paddock.plans.fans import qualified_fan_races, race_pair_overlap
from paddock.plans.inputs import cleaned_events, enriched_events
from paddock.plans.markets import EPOCH, seconds_of
from paddock.schemas import FAN_EVENT_COLUMNS
from paddock.session import scratch_path

SUGGESTIONS = 3
# Distinct sets of watched races whose scores one task adds up.
TASTES_PER_TASK = 4_000
LIKENESS_SCALE = 1_000_000
CREDIT_SECONDS = 86_400
SMALLEST_GROUP = 10


def race_likeness(fan_races: DataFrame) -> DataFrame:
    """(race, other, likeness) in both directions for races that share fans: shared fans by the fans of
    either race, in millionths. ``fan_races`` has distinct (FanID, RaceID)."""
    fans = scratch_table(fan_races.groupBy("RaceID").agg(F.count(F.lit(1)).alias("fans")), "race-fans")
    sizes = [bounded_broadcast(fans.toDF(f"race_{side}", f"fans_{side}")) for side in "ab"]
    pairs = race_pair_overlap(fan_races).join(sizes[0], "race_a").join(sizes[1], "race_b")
    likeness = F.expr(f"{LIKENESS_SCALE} * shared_fans DIV (fans_a + fans_b - shared_fans)").alias("likeness")
    ways = F.array(
        F.struct(F.col("race_a").alias("race"), F.col("race_b").alias("other")),
        F.struct(F.col("race_b").alias("race"), F.col("race_a").alias("other")),
    )
    return pairs.select(likeness, F.explode(ways).alias("way")).where("likeness > 0").select("way.*", "likeness")


def suggest_races(fan_races: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """(FanID, place, RaceID, score): for each fan the ``k`` unwatched races most like the watched ones.

    Fans who watched the same races get the same suggestions, so scores are added up once for each
    distinct set of races, not for each fan.
    """
    fan_races = scratch_table(fan_races, "fan-races")
    likeness = scratch_table(race_likeness(fan_races), "race-likeness")
    watched = F.sort_array(F.collect_set("RaceID"))
    sets = scratch_table(
        fan_races.groupBy("FanID").agg(watched.alias("races")).withColumn("taste", F.sha2(F.to_json("races"), 256)), "tastes"
    )
    # A small row per set of races grows into a score for almost every race, so the sets are dealt to
    # tasks by their number, not by their size. All scores of a set stay in its task.
    tastes = scratch_table(sets.groupBy("taste").agg(F.first("races").alias("races")), "distinct-tastes")
    scores = (
        tastes.repartition(max(1, math.ceil(tastes.count() / TASTES_PER_TASK)), "taste")
        .select("taste", "races", F.explode("races").alias("race"))
        .join(bounded_broadcast(likeness), "race")
        .where(~F.array_contains("races", F.col("other")))
        .groupBy("taste", "other")
        .agg(F.sum("likeness").alias("score"))
    )
    best_first = Window.partitionBy("taste").orderBy(F.col("score").desc(), "other")
    suggested = (
        scores.withColumn("place", F.row_number().over(best_first))
        .where(F.col("place") <= k)
        .groupBy("taste")
        .agg(F.collect_list(F.struct("place", F.col("other").alias("RaceID"), "score")).alias("suggested"))
    )
    return sets.select("FanID", "taste").join(suggested, "taste").select("FanID", F.inline("suggested"))


def recommend_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to three races for each fan to catch up on."""
    return suggest_races(qualified_fan_races(spark, source_dir).select("FanID", "RaceID").distinct())


def credit_clicks(clicks: DataFrame, within: int = CREDIT_SECONDS) -> DataFrame:
    """(FanID, RaceID, second, prediction_race, prediction_second) for each merchandise click in
    ``clicks`` (FanID, RaceID, second, prediction, merchandise): the fan's last prediction click at an
    earlier second, if it is at most ``within`` seconds older.

    A fan's seconds are summed up first; the last prediction before each is a running maximum over
    ranges of rows, so that a very active fan is spread over tasks.
    """
    predicted = F.col("prediction")
    seconds = clicks.groupBy("FanID", "second").agg(
        F.when(F.max(predicted), F.struct("second", F.min(F.when(predicted, F.col("RaceID"))).alias("race"))).alias("last"),
        F.max("merchandise").alias("bought"),
    )
    before = running_aggregates(seconds, ["FanID"], "second", maxes=["last"], exclusive=True)
    credited = before.where(F.col("bought") & (F.col("second") - F.col("run_last.second") <= within)).select(
        "FanID", "second", F.col("run_last.race").alias("prediction_race"), F.col("run_last.second").alias("prediction_second")
    )
    bought = clicks.where("merchandise").select("FanID", "RaceID", "second")
    return bought.join(credited, ["FanID", "second"], "left").select(*bought.columns, "prediction_race", "prediction_second")


def merch_click_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each merchandise click with the prediction click of the day before that it is credited to."""
    clicked = {
        "prediction": F.coalesce("PredictionClicked", F.lit(False)),
        "merchandise": F.coalesce("MerchandisingClicked", F.lit(False)),
    }
    clicks = (
        cleaned_events(spark, source_dir)
        .where(F.col("FanID").isNotNull() & (clicked["prediction"] | clicked["merchandise"]))
        .select("FanID", "RaceID", seconds_of(standard_time("Timestamp")).alias("second"), *[c.alias(n) for n, c in clicked.items()])
        .where("second IS NOT NULL")
    )

    def time(second: str) -> Column:
        return F.timestamp_add("SECOND", F.col(second), F.lit(EPOCH).cast("timestamp_ntz"))

    return credit_clicks(clicks).select(
        "FanID",
        "RaceID",
        time("second").alias("click_time"),
        "prediction_race",
        time("prediction_second").alias("prediction_time"),
    )


def without_small_groups(events: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """``events`` (RaceID, Country, Continent, DeviceType, FanID and others) without FanID and without
    rows whose race, place and device fewer than ``smallest`` fans share.

    Rows of such small groups first lose their country; they stay if those of a race, continent and
    device then have enough fans together. Only distinct fans are counted, each once per group.
    """
    group, wider = ["RaceID", "Country", "Continent", "DeviceType"], ["RaceID", "Continent", "DeviceType"]
    fan = F.lower(strip_ws(F.col("FanID")))
    fans = scratch_table(events.select(*group, F.when(fan != "", fan).alias("fan")).distinct(), "group-fans")
    groups = scratch_table(fans.groupBy(*group).agg((F.count("fan") >= smallest).alias("whole")), "groups")

    def same(columns: list[str], left: DataFrame, right: DataFrame) -> Column:
        matches = F.lit(True)
        for c in columns:
            matches = matches & left[c].eqNullSafe(right[f"_{c}"])
        return matches

    small = groups.where("NOT whole").select(*[F.col(c).alias(f"_{c}") for c in group])
    rest = fans.join(bounded_broadcast(small), same(group, fans, small), "left_semi")
    enough = (
        rest.groupBy(*wider)
        .agg(F.count_distinct("fan").alias("n"))
        .where(F.col("n") >= smallest)
        .select(*[F.col(c).alias(f"_{c}") for c in wider])
    )
    published = scratch_table(
        groups.where("whole").unionByName(groups.where("NOT whole").join(enough, same(wider, groups, enough), "left_semi")),
        "published-groups",
    ).select(*[F.col(c).alias(f"_{c}") for c in group], "whole")
    kept = events.join(bounded_broadcast(published), same(group, events, published))
    shown = [F.when(F.col("whole"), F.col(c)).alias(c) if c == "Country" else F.col(c) for c in events.columns if c != "FanID"]
    return kept.select(*shown)


def sponsor_extract(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the events that sponsors may have as a table of their own, and return it."""
    path = path or scratch_path(spark, "sponsor-extract")
    events = enriched_events(spark, source_dir).select(
        "RaceID",
        F.col("LocationData.Country").alias("Country"),
        F.col("LocationData.Continent").alias("Continent"),
        "DeviceType",
        "EngagementMetric_secondswatched",
        "PredictionClicked",
        "MerchandisingClicked",
        "FanID",
    )
    extract = without_small_groups(events)
    extract.write.mode("errorifexists").parquet(path)
    return spark.read.schema(extract.schema).parquet(path)


def fill_locations(events: DataFrame) -> DataFrame:
    """Enriched ``events`` with ``location_source``; those without a usable country get the location that
    most of their fan's located events have, ties going to the smallest country key.

    Located events and those without a fan pass straight through; only the others meet the fans.
    """
    located = F.col("LocationData").isNotNull() & (country_key(F.col("ViewerLocationCountry")) != "")
    has_fan = F.col("FanID").isNotNull()
    most = F.struct((-F.col("n")).alias("n"), country_key(F.col("LocationData.Country")).alias("key"))
    usual = (
        events.where(located & has_fan)
        .groupBy(F.col("FanID").alias("_fan"), "LocationData")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_fan")
        .agg(F.min_by("LocationData", most).alias("_usual"))
    )
    through = events.where(located | ~has_fan).withColumn("location_source", F.when(located, "event").otherwise("none"))
    filled = events.where(~located & has_fan).join(usual, F.col("FanID") == F.col("_fan"), "left")
    known = F.col("_usual").isNotNull()
    return through.unionByName(
        filled.select(
            *[c for c in events.columns if c != "LocationData"],
            F.coalesce("_usual", "LocationData").alias("LocationData"),
            F.when(known, "fan").otherwise("none").alias("location_source"),
        )
    )


def fill_missing_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched events, located by their fan's usual country where their own is missing or unknown."""
    return fill_locations(enriched_events(spark, source_dir)).select(*FAN_EVENT_COLUMNS, "LocationData", "location_source")


# DuckDB statements of the same results.
RECOMMEND_RACES_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE},
watched AS (SELECT DISTINCT FanID, RaceID FROM cleaned WHERE FanID IS NOT NULL AND RaceID <> ''),
fans AS (SELECT RaceID, count(*) AS fans FROM watched GROUP BY 1),
likeness AS (
  SELECT a.RaceID AS race, b.RaceID AS other,
         1000000 * count(*) // (any_value(x.fans) + any_value(y.fans) - count(*)) AS likeness
  FROM watched a JOIN watched b ON a.FanID = b.FanID AND a.RaceID <> b.RaceID
  JOIN fans x ON x.RaceID = a.RaceID JOIN fans y ON y.RaceID = b.RaceID
  GROUP BY 1, 2
),
scores AS (
  SELECT FanID, other AS RaceID, sum(likeness)::BIGINT AS score
  FROM watched JOIN likeness ON race = RaceID GROUP BY 1, 2
)
SELECT FanID, (row_number() OVER (PARTITION BY FanID ORDER BY score DESC, RaceID))::INTEGER AS place, RaceID, score
FROM scores ANTI JOIN watched USING (FanID, RaceID)
WHERE score > 0 QUALIFY place <= 3"""

MERCH_CLICK_ATTRIBUTION_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE},
clicks AS (
  SELECT *, {_sql.standard_time('Timestamp')} AS t FROM cleaned WHERE FanID IS NOT NULL AND {_sql.standard_time('Timestamp')} IS NOT NULL
),
predictions AS (SELECT FanID, t, min(RaceID) AS race FROM clicks WHERE PredictionClicked GROUP BY 1, 2)
SELECT m.FanID, m.RaceID, m.t AS click_time,
       CASE WHEN m.t - p.t <= INTERVAL 86400 SECOND THEN p.race END AS prediction_race,
       CASE WHEN m.t - p.t <= INTERVAL 86400 SECOND THEN p.t END AS prediction_time
FROM (SELECT * FROM clicks WHERE MerchandisingClicked) m ASOF LEFT JOIN predictions p ON m.FanID = p.FanID AND m.t > p.t"""

SPONSOR_EXTRACT_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE},
rows AS (
  SELECT RaceID, loc_country AS Country, loc_continent AS Continent, DeviceType, EngagementMetric_secondswatched,
         PredictionClicked, MerchandisingClicked, nullif(lower({_sql.strip('FanID')}), '') AS fan
  FROM enriched
),
counted AS (SELECT *, count(DISTINCT fan) OVER (PARTITION BY RaceID, Country, Continent, DeviceType) AS fans FROM rows),
wider AS (
  SELECT * REPLACE (NULL AS Country), count(DISTINCT fan) OVER (PARTITION BY RaceID, Continent, DeviceType) AS more
  FROM counted WHERE fans < 10
)
SELECT * EXCLUDE (fan, fans) FROM counted WHERE fans >= 10
UNION ALL SELECT * EXCLUDE (fan, fans, more) FROM wider WHERE more >= 10"""

FILL_MISSING_LOCATIONS_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE},
rows AS (
  SELECT *, CASE WHEN matched THEN struct_pack(Country := loc_country, Capital := loc_capital, Continent := loc_continent,
              "Main Official Language" := loc_language, Currency := loc_currency) END AS own,
         matched AND {_sql.country_key('ViewerLocationCountry')} <> '' AS located
  FROM enriched
),
usual AS (
  SELECT FanID AS fan, own AS profile FROM rows WHERE located AND FanID IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY fan ORDER BY count(*) DESC, {_sql.country_key('own.Country')}) = 1
)
SELECT {_sql.EVENT_COLUMNS}, CASE WHEN located THEN own ELSE coalesce(profile, own) END AS LocationData,
       CASE WHEN located THEN 'event' WHEN profile IS NOT NULL THEN 'fan' ELSE 'none' END AS location_source
FROM rows LEFT JOIN usual ON fan = FanID"""
