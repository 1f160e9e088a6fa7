"""Fan analytics: per-fan summaries, leaderboards, ranks, running totals, sessions,
acquisition, retention, race overlap and race communities.

A few very active fans and one large race may hold a big share of all rows, so nothing
here orders a whole fan or race inside one task: leaderboards use Spark's partial
top-k window limit, and ranks, running totals and sessions use range-partitioned
running aggregates over pre-aggregated rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.timestamps import is_standard_time, standard_time
from paddock.operators.running import running_aggregates, session_starts
from paddock.operators.spread import scratch_table
from paddock.plans import sql as _sql
from paddock.plans.audience import SECONDS, seconds_total
from paddock.plans.inputs import cleaned_events, enriched_events
from paddock.session import ensure_checkpoint_dir, ship_package

SESSION_GAP_SECONDS = 1800
EPOCH = "1970-01-01 00:00:00"


def _fan_events(spark: SparkSession, source_dir: str, race_filtered: bool = False) -> DataFrame:
    return cleaned_events(spark, source_dir, race_filtered).where(F.col("FanID").isNotNull())


def _race_fan_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fan_events(spark, source_dir).groupBy("RaceID", "FanID").agg(seconds_total().alias("seconds_watched"))


def fan_race_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (fan, race): events, seconds watched, merch clicks, first and last standard time."""
    ts = F.when(is_standard_time("Timestamp"), F.col("Timestamp"))
    return _fan_events(spark, source_dir).groupBy("FanID", "RaceID").agg(
        F.count(F.lit(1)).alias("events"),
        seconds_total().alias("seconds_watched"),
        F.count_if(F.col("MerchandisingClicked")).alias("merch_clicks"),
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
    )


def top_fans_by_race(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k fans with the most seconds watched in each race (ties by FanID)."""
    order = Window.partitionBy("RaceID").orderBy(F.col("seconds_watched").desc(), F.col("FanID").asc())
    # row_number <= k lets Spark keep only k rows per race in each task before the
    # shuffle (a partial window group limit), so a large race is never sorted whole.
    return (
        _race_fan_totals(spark, source_dir)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("RaceID", F.col("rank").cast("int"), "FanID", "seconds_watched")
    )


def descending_ranks(values: DataFrame, group: str, value: str) -> DataFrame:
    """Competition rank and dense rank of each distinct value within its group, largest
    first, from running counts over a (group, value) histogram."""
    histogram = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_count"))
    keyed = histogram.withColumn("_neg", -F.col(value)).withColumn("_one", F.lit(1))
    running = running_aggregates(keyed, [group], "_neg", sums=["_count", "_one"], exclusive=True)
    return running.select(
        group,
        value,
        (F.col("run__count") + 1).cast("bigint").alias("rank"),
        (F.col("run__one") + 1).cast("int").alias("dense_rank"),
    )


def fan_rank_in_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fan's dense rank, race size and percent rank within each race they watched."""
    totals = scratch_table(_race_fan_totals(spark, source_dir), "race-fan-totals")
    ranks = descending_ranks(totals, "RaceID", "seconds_watched").withColumnRenamed("RaceID", "_race")
    # Written first, so that Spark knows the size and can broadcast it.
    sizes = scratch_table(
        totals.groupBy(F.col("RaceID").alias("_race2")).agg(F.count(F.lit(1)).alias("fans_in_race")), "race-sizes"
    )
    joined = totals.join(
        ranks,
        totals["RaceID"].eqNullSafe(ranks["_race"]) & (totals["seconds_watched"] == ranks["seconds_watched"]),
    ).drop(ranks["seconds_watched"])
    joined = joined.join(sizes, joined["RaceID"].eqNullSafe(sizes["_race2"]))
    percent = F.when(F.col("fans_in_race") > 1, (F.col("rank") - 1) / (F.col("fans_in_race") - 1)).otherwise(
        F.lit(0.0)
    )
    return joined.select(
        "RaceID",
        "FanID",
        totals["seconds_watched"],
        "dense_rank",
        F.col("fans_in_race").cast("bigint"),
        percent.alias("percent_rank"),
    )


def fan_cumulative_watch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each standard-time event of a fan with the fan's running seconds total up to and
    including its time (equal times and repeats included)."""
    rows = _fan_events(spark, source_dir).where(is_standard_time("Timestamp"))
    per_time = rows.groupBy("FanID", "Timestamp").agg(F.coalesce(F.sum(SECONDS), F.lit(0)).alias("_secs"))
    running = running_aggregates(per_time, ["FanID"], "Timestamp", sums=["_secs"]).select(
        F.col("FanID").alias("_fan"), F.col("Timestamp").alias("_ts"), F.col("run__secs").cast("bigint").alias("cum_seconds")
    )
    joined = rows.join(running, (rows["FanID"] == running["_fan"]) & (rows["Timestamp"] == running["_ts"]))
    return joined.select("FanID", "RaceID", "Timestamp", F.col(SECONDS).alias("seconds"), "cum_seconds")


def fan_sessions(spark: SparkSession, source_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Viewing sessions per fan: maximal runs of events at most ``gap_seconds`` apart."""
    rows = _fan_events(spark, source_dir).withColumn("_time", standard_time("Timestamp")).where(
        F.col("_time").isNotNull()
    )
    # One point per (fan, time), with its races.
    points = rows.groupBy("FanID", "_time").agg(
        F.count(F.lit(1)).alias("_events"),
        F.sum(SECONDS).alias("_secs"),
        F.collect_set("RaceID").alias("_races"),
    )
    points = points.withColumn("_t", F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("_time")))
    sessioned = session_starts(points, ["FanID"], "_t", gap_seconds).withColumn(
        "_session", F.col("session_start").cast("bigint")
    ).drop("session_start")
    # One aggregation over the points: each point is repeated once per race it
    # holds, and its events and seconds count only on the first repetition.
    exploded = sessioned.select(
        "FanID", "_session", "_time", "_events", "_secs", F.posexplode_outer("_races").alias("_pos", "_race")
    )
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return exploded.groupBy("FanID", "_session").agg(
        F.min("_time").alias("session_start"),
        F.max("_time").alias("session_end"),
        F.sum(F.when(first, F.col("_events"))).cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(first, F.col("_secs"))), F.lit(0)).cast("bigint").alias("seconds_watched"),
        F.count_distinct("_race").alias("races"),
    ).drop("_session")


def qualified_fan_races(spark: SparkSession, source_dir: str) -> DataFrame:
    events = _fan_events(spark, source_dir, race_filtered=True)
    return events.where(F.col("RaceID").isNotNull() & (F.col("RaceID") != ""))


def first_race_per_fan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fan: earliest standard event time, the race seen then, and races watched."""
    rows = qualified_fan_races(spark, source_dir).where(is_standard_time("Timestamp"))
    first = F.min(F.struct(F.col("Timestamp").alias("ts"), F.col("RaceID").alias("race")))
    return rows.groupBy("FanID").agg(
        first.getField("ts").alias("first_seen"),
        first.getField("race").alias("first_race"),
        F.count_distinct("RaceID").alias("races_watched"),
    )


def _month_number(month: str) -> Column:
    """Months since year 0 of a 'YYYY-MM' text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def monthly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the fans first seen in each month, how many have an event in each later month."""
    active = (
        _fan_events(spark, source_dir)
        .where(is_standard_time("Timestamp"))
        .select("FanID", F.substring("Timestamp", 1, 7).alias("month"))
        .distinct()
    )
    # One row per fan and month, so a window holds no more rows than there are months.
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("FanID")))
    counts = cohorts.groupBy(
        "cohort_month", (_month_number("month") - _month_number("cohort_month")).alias("months_later")
    ).agg(F.count(F.lit(1)).alias("active_fans"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_fans"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_fans", size).select(
        "cohort_month", "months_later", "cohort_fans", "active_fans", (F.col("active_fans") / F.col("cohort_fans")).alias("retention")
    )


def repeat_fans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fans who watched at least two distinct races, with the race and event counts."""
    return (
        qualified_fan_races(spark, source_dir)
        .groupBy("FanID")
        .agg(F.count_distinct("RaceID").alias("races"), F.count(F.lit(1)).alias("events"))
        .where(F.col("races") >= 2)
    )


PAIR_SCHEMA = T.StructType(
    [
        T.StructField("race_a", T.StringType()),
        T.StructField("race_b", T.StringType()),
        T.StructField("shared_fans", T.LongType()),
    ]
)


def _pair_counts(batches):
    """Co-watch counts of race pairs within one task, from each fan's set of races.

    Races of the batch are indexed locally; the fan x race indicator matrix gives all
    pair counts as one matrix product, so output is bounded by races squared per task.
    """
    totals: dict[tuple[str, str], int] = {}
    for pdf in batches:
        race_sets = [sorted(set(r)) for r in pdf["races"] if r is not None and len(r) > 1]
        if not race_sets:
            continue
        names = sorted({r for rs in race_sets for r in rs})
        index = {name: i for i, name in enumerate(names)}
        indicator = np.zeros((len(race_sets), len(names)), dtype=np.float64)
        for row, rs in enumerate(race_sets):
            indicator[row, [index[r] for r in rs]] = 1.0
        gram = indicator.T @ indicator
        a_idx, b_idx = np.triu_indices(len(names), k=1)
        counts = gram[a_idx, b_idx]
        for a, b, c in zip(a_idx, b_idx, counts):
            if c > 0:
                key = (names[a], names[b])
                totals[key] = totals.get(key, 0) + int(c)
    if totals:
        yield pd.DataFrame(
            {
                "race_a": [k[0] for k in totals],
                "race_b": [k[1] for k in totals],
                "shared_fans": list(totals.values()),
            }
        )


def race_pair_overlap(fan_races: DataFrame) -> DataFrame:
    """(race_a, race_b, shared_fans) for race pairs with a shared fan, race_a < race_b.

    ``fan_races`` holds distinct (FanID, RaceID) rows. Each fan's race set is bounded by
    the number of races; pair counts are summed per task before the shuffle.
    """
    ship_package(fan_races.sparkSession)
    per_fan = fan_races.groupBy("FanID").agg(F.collect_set("RaceID").alias("races"))
    partial = per_fan.select("races").mapInPandas(_pair_counts, PAIR_SCHEMA)
    return partial.groupBy("race_a", "race_b").agg(F.sum("shared_fans").cast("bigint").alias("shared_fans"))


def race_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared fans and Jaccard similarity for every pair of races with a shared fan."""
    fan_races = qualified_fan_races(spark, source_dir).select("FanID", "RaceID").distinct()
    pairs = race_pair_overlap(fan_races)
    sizes = fan_races.groupBy("RaceID").agg(F.count(F.lit(1)).alias("fans"))
    size_a = sizes.select(F.col("RaceID").alias("race_a"), F.col("fans").alias("fans_a"))
    size_b = sizes.select(F.col("RaceID").alias("race_b"), F.col("fans").alias("fans_b"))
    joined = pairs.join(size_a, "race_a").join(size_b, "race_b")
    union = F.col("fans_a") + F.col("fans_b") - F.col("shared_fans")
    return joined.select("race_a", "race_b", "shared_fans", (F.col("shared_fans") / union).alias("jaccard"))


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Smallest node id of each node's connected component, by min-label propagation.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``. Each round joins
    labels across edges (both directions) and keeps the minimum; rounds stop when no
    label changes. Lineage is cut with reliable checkpoints every few rounds.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    # Every round reads the edges and nodes: materialize them once, reliably.
    both = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .checkpoint()
    )
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    rounds = 0
    previous = None
    while True:
        rounds += 1
        incoming = (
            both.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("incoming"))
        )
        updated = labels.join(incoming, "node", "left").select(
            "node",
            F.least("label", F.coalesce("incoming", "label")).alias("label"),
            F.coalesce(F.col("incoming") < F.col("label"), F.lit(False)).alias("_changed"),
        )
        updated = updated.checkpoint() if rounds % checkpoint_every == 0 else updated.cache()
        changed = updated.where(F.col("_changed")).limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = updated
        labels = updated.select("node", "label")
        if changed == 0:
            return labels


def race_fan_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race: the smallest race id of its community (races linked through shared
    fans) and the race's distinct fan count.

    Two races share a component exactly when a path of shared fans links them. Linking
    each fan's races to the smallest of them keeps every such path.
    """
    fan_races = qualified_fan_races(spark, source_dir).select("FanID", "RaceID").distinct()
    sizes = fan_races.groupBy("RaceID").agg(F.count(F.lit(1)).alias("fans"))
    first_race = F.min("RaceID").over(Window.partitionBy("FanID"))
    edges = fan_races.select(first_race.alias("src"), F.col("RaceID").alias("dst")).where("src != dst").distinct()
    labels = connected_components(sizes.select(F.col("RaceID").alias("node")), edges)
    return sizes.join(labels.withColumnRenamed("node", "RaceID"), "RaceID").select(
        "RaceID", F.col("label").alias("component"), F.col("fans").cast("bigint")
    )


def fans_in_multiple_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fans whose matched events name two or more countries, with their top country."""
    rows = enriched_events(spark, source_dir).where(F.col("FanID").isNotNull() & F.col("LocationData").isNotNull())
    per_country = rows.groupBy("FanID", F.col("LocationData.Country").alias("country")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    # Most rows first, then the smallest country name.
    top = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("country").alias("country")))
    return (
        per_country.groupBy("FanID")
        .agg(
            F.count(F.lit(1)).alias("countries"),
            F.sum("_n").cast("bigint").alias("events"),
            top.getField("country").alias("top_country"),
        )
        .where(F.col("countries") >= 2)
    )


# DuckDB statements of the same reports, used to check the Spark plans.
_SECS = "EngagementMetric_secondswatched"
_SUM_SECS = f"coalesce(sum({_SECS}), 0)::BIGINT"
_STANDARD = _sql.standard_time("Timestamp")
_FAN_ROWS = "SELECT * FROM cleaned WHERE FanID IS NOT NULL"
_QUALIFIED = "SELECT * FROM cleaned WHERE FanID IS NOT NULL AND RaceID IS NOT NULL AND RaceID <> ''"

FAN_RACE_SUMMARY_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}
SELECT FanID, RaceID, count(*) AS events, {_SUM_SECS} AS seconds_watched,
       count(*) FILTER (WHERE MerchandisingClicked) AS merch_clicks,
       min(CASE WHEN {_STANDARD} IS NOT NULL THEN Timestamp END) AS first_seen,
       max(CASE WHEN {_STANDARD} IS NOT NULL THEN Timestamp END) AS last_seen
FROM ({_FAN_ROWS}) GROUP BY FanID, RaceID"""

_TOTALS_CTE = f"""totals AS (SELECT RaceID, FanID, {_SUM_SECS} AS seconds_watched FROM ({_FAN_ROWS}) GROUP BY RaceID, FanID)"""

TOP_FANS_BY_RACE_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}, {_TOTALS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY RaceID ORDER BY seconds_watched DESC, FanID) AS rank FROM totals)
SELECT RaceID, rank::INTEGER AS rank, FanID, seconds_watched FROM ranked WHERE rank <= 10"""

FAN_RANK_IN_RACE_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}, {_TOTALS_CTE}
SELECT RaceID, FanID, seconds_watched,
       dense_rank() OVER (PARTITION BY RaceID ORDER BY seconds_watched DESC)::INTEGER AS dense_rank,
       count(*) OVER (PARTITION BY RaceID) AS fans_in_race,
       CASE WHEN count(*) OVER (PARTITION BY RaceID) > 1
            THEN (rank() OVER (PARTITION BY RaceID ORDER BY seconds_watched DESC) - 1)::DOUBLE
                 / (count(*) OVER (PARTITION BY RaceID) - 1)
            ELSE 0.0 END AS percent_rank
FROM totals"""

FAN_CUMULATIVE_WATCH_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}
SELECT FanID, RaceID, Timestamp, {_SECS} AS seconds,
       coalesce(sum({_SECS}) OVER (PARTITION BY FanID ORDER BY Timestamp
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS cum_seconds
FROM ({_FAN_ROWS}) WHERE {_STANDARD} IS NOT NULL"""

FAN_SESSIONS_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE},
t AS (SELECT FanID, RaceID, {_SECS} AS s, {_STANDARD} AS ts FROM ({_FAN_ROWS}) WHERE {_STANDARD} IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY FanID ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY FanID ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT FanID, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       coalesce(sum(s), 0)::BIGINT AS seconds_watched, count(DISTINCT RaceID) AS races
FROM s GROUP BY FanID, sid"""

FIRST_RACE_PER_FAN_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}
SELECT FanID, min(Timestamp) AS first_seen, substr(min(Timestamp || RaceID), 20) AS first_race,
       count(DISTINCT RaceID) AS races_watched
FROM ({_QUALIFIED}) WHERE {_STANDARD} IS NOT NULL GROUP BY FanID"""

MONTHLY_RETENTION_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE},
active AS (SELECT DISTINCT FanID, substr(Timestamp, 1, 7) AS month FROM ({_FAN_ROWS}) WHERE {_STANDARD} IS NOT NULL),
firsts AS (SELECT FanID, min(month) AS cohort_month FROM active GROUP BY FanID),
sizes AS (SELECT cohort_month, count(*) AS cohort_fans FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', (cohort_month || '-01')::DATE, (month || '-01')::DATE)::INTEGER AS months_later,
       cohort_fans, count(*) AS active_fans, count(*) / cohort_fans AS retention
FROM active JOIN firsts USING (FanID) JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_later, cohort_fans"""

REPEAT_FANS_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}
SELECT FanID, count(DISTINCT RaceID) AS races, count(*) AS events
FROM ({_QUALIFIED}) GROUP BY FanID HAVING count(DISTINCT RaceID) >= 2"""

_FAN_RACES_CTE = f"""fr AS (SELECT DISTINCT FanID, RaceID FROM ({_QUALIFIED})),
sizes AS (SELECT RaceID, count(*) AS n FROM fr GROUP BY RaceID),
pairs AS (SELECT a.RaceID AS race_a, b.RaceID AS race_b, count(*) AS shared_fans
          FROM fr a JOIN fr b ON a.FanID = b.FanID AND a.RaceID < b.RaceID GROUP BY a.RaceID, b.RaceID)"""

RACE_AUDIENCE_OVERLAP_SQL = f"""WITH {_sql.CLEANED_EVENTS_CTE}, {_FAN_RACES_CTE}
SELECT p.race_a, p.race_b, p.shared_fans, p.shared_fans / (sa.n + sb.n - p.shared_fans) AS jaccard
FROM pairs p JOIN sizes sa ON sa.RaceID = p.race_a JOIN sizes sb ON sb.RaceID = p.race_b"""

RACE_FAN_COMPONENTS_SQL = f"""WITH RECURSIVE {_sql.CLEANED_EVENTS_CTE}, {_FAN_RACES_CTE},
edges AS (SELECT race_a AS a, race_b AS b FROM pairs UNION SELECT race_b, race_a FROM pairs),
reach(race, other) AS (SELECT RaceID, RaceID FROM sizes
                       UNION SELECT r.race, e.b FROM reach r JOIN edges e ON e.a = r.other)
SELECT s.RaceID, min(r.other) AS component, any_value(s.n) AS fans
FROM sizes s JOIN reach r ON r.race = s.RaceID GROUP BY s.RaceID"""

FANS_IN_MULTIPLE_COUNTRIES_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE},
pc AS (SELECT FanID, loc_country AS country, count(*) AS n FROM enriched
       WHERE FanID IS NOT NULL AND matched GROUP BY FanID, loc_country)
SELECT FanID, count(*) AS countries, sum(n)::BIGINT AS events, first(country ORDER BY n DESC, country) AS top_country
FROM pc GROUP BY FanID HAVING count(*) >= 2"""


# Bands of session duration in seconds: (label, lower bound inclusive), ascending.
SESSION_BANDS = [("0s", 0), ("1s-4m", 1), ("5-14m", 300), ("15-29m", 900), ("30-59m", 1800), ("1-2h", 3600), ("2h+", 7200)]


def session_length_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per band of session duration, with their events and seconds watched, to
    see how long fans stay in one sitting."""
    sessions = fan_sessions(spark, source_dir)
    duration = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    band = F.lit(SESSION_BANDS[0][0])
    for label, lower in SESSION_BANDS[1:]:
        band = F.when(duration >= lower, F.lit(label)).otherwise(band)
    return sessions.groupBy(band.alias("duration_band")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("seconds_watched").cast("bigint").alias("seconds_watched"),
        F.avg("events").alias("avg_events_per_session"),
    )


SESSION_LENGTH_DISTRIBUTION_SQL = f"""WITH sessions AS ({FAN_SESSIONS_SQL}),
banded AS (SELECT *, CASE
      WHEN epoch(session_end) - epoch(session_start) >= 7200 THEN '2h+'
      WHEN epoch(session_end) - epoch(session_start) >= 3600 THEN '1-2h'
      WHEN epoch(session_end) - epoch(session_start) >= 1800 THEN '30-59m'
      WHEN epoch(session_end) - epoch(session_start) >= 900 THEN '15-29m'
      WHEN epoch(session_end) - epoch(session_start) >= 300 THEN '5-14m'
      WHEN epoch(session_end) - epoch(session_start) >= 1 THEN '1s-4m'
      ELSE '0s' END AS duration_band FROM sessions)
SELECT duration_band, count(*) AS sessions, sum(events)::BIGINT AS events,
       sum(seconds_watched)::BIGINT AS seconds_watched, avg(events) AS avg_events_per_session
FROM banded GROUP BY duration_band"""
