"""Landing of raw inputs: strict JSON Lines and positional CSV ingestion, quarantine sets,
data-quality counters and the per-file landing report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.text import device_is_excluded, norm_race
from paddock.functions.timestamps import is_standard_time, standard_time
from paddock.operators import ingest
from paddock.operators.broadcast import bounded_broadcast
from paddock.operators.clean import clean_events
from paddock.operators.lookup import enrich_with_location
from paddock.operators.running import running_aggregates
from paddock.operators.spread import scratch_table
from paddock.plans import sql as _sql
from paddock.plans.inputs import classified_lines, country_lookup, parsed_country_rows
from paddock.schemas import COUNTRY_COLUMNS, FAN_EVENT_COLUMNS
from paddock.session import scratch_path
from paddock.sources import tables
from paddock.sources.layers import Layers

KNOWN_EVENT_KEYS = FAN_EVENT_COLUMNS


def parse_fan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed event records of the JSON-object lines, keyed by (file_name, line_no)."""
    return ingest.event_records(classified_lines(spark, source_dir), keep_position=True)


def land_raw_events(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write every line that holds exactly one JSON value to the raw events layer, and the invalid
    ones to the quarantine, both as JSON Lines; return the kept lines with their positions."""
    layers = Layers(spark, out_root or scratch_path(spark, "raw-events"))
    lines = classified_lines(spark, source_dir).where(F.col("outcome") != ingest.OUTCOME_BLANK)
    kept = scratch_table(lines.select("file_name", "line_no", "line", "text", "outcome"), "classified-lines")
    parsed = layers.spark.read.schema(kept.schema).parquet(*kept.inputFiles())
    layers.publish(
        {
            "raw/raw_events": layers.write(ingest.valid_event_lines(parsed).select("line"), "raw/raw_events").files,
            "quarantine/bad_json_lines": layers.write(ingest.invalid_event_lines(parsed), "quarantine/bad_json_lines").files,
        }
    )
    return ingest.valid_event_lines(kept)


def quarantine_bad_json_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-blank lines that are not exactly one JSON value, as they arrived."""
    return ingest.invalid_event_lines(classified_lines(spark, source_dir))


def quarantine_non_object_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid JSON lines whose value is a number, string, boolean, null or array."""
    return ingest.non_object_lines(classified_lines(spark, source_dir))


def parse_country_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """11-field country rows, named by position, with file position; line 1 skipped."""
    return parsed_country_rows(spark, source_dir)


def land_raw_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw countries layer: the 11 fields of each valid row, no position."""
    return parsed_country_rows(spark, source_dir).select(*COUNTRY_COLUMNS)


def quarantine_bad_csv_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country lines (other than each file's first) without exactly 11 fields."""
    return ingest.bad_country_lines(ingest.split_country_lines(tables.country_lines(spark, source_dir)))


def line_counters(classified: DataFrame) -> list:
    """Aggregate expressions of the event-line counters over classified lines."""
    outcome = F.col("outcome")
    dropped = (outcome == ingest.OUTCOME_OBJECT) & device_is_excluded(F.col("record.DeviceType"))
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outcome == ingest.OUTCOME_BLANK).alias("blank_lines"),
        F.count_if(outcome == ingest.OUTCOME_INVALID).alias("invalid_json"),
        F.count_if(outcome == ingest.OUTCOME_NON_OBJECT).alias("non_object"),
        F.count_if(dropped).alias("device_other"),
    ]


COUNTER_COLUMNS = ["lines", "blank_lines", "invalid_json", "non_object", "device_other", "bad_row_len"]


def quality_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of run counters: lines, blank, invalid, non-object, device_other, bad CSV rows.

    Each input is scanned once: the line counters are one aggregate over the classified
    lines and the CSV counter one aggregate over the split country lines.
    """
    classified = ingest.with_records(classified_lines(spark, source_dir))
    line_stats = classified.agg(*line_counters(classified))
    csv_stats = ingest.split_country_lines(tables.country_lines(spark, source_dir)).agg(
        F.count_if(F.col("n_fields") != ingest.CSV_FIELD_COUNT).alias("bad_row_len")
    )
    # Two one-row aggregates, combined by a union and a sum rather than a join.
    zero = F.lit(0).cast("bigint")
    line_row = line_stats.select(*[F.col(c).cast("bigint") for c in COUNTER_COLUMNS[:-1]], zero.alias("bad_row_len"))
    csv_row = csv_stats.select(*[zero.alias(c) for c in COUNTER_COLUMNS[:-1]], F.col("bad_row_len").cast("bigint"))
    both = line_row.unionByName(csv_row)
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTER_COLUMNS])


def file_landing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event file: line counts by outcome and the range of standard event times."""
    classified = ingest.with_records(classified_lines(spark, source_dir))
    outcome = F.col("outcome")
    ts = F.col("record.Timestamp")
    usable_ts = F.when((outcome == ingest.OUTCOME_OBJECT) & is_standard_time(ts), ts)
    return classified.groupBy("file_name").agg(
        F.min("file_time").cast("timestamp_ntz").alias("file_time"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outcome == ingest.OUTCOME_BLANK).alias("blank"),
        F.count_if(outcome == ingest.OUTCOME_INVALID).alias("invalid"),
        F.count_if(outcome == ingest.OUTCOME_NON_OBJECT).alias("non_object"),
        F.count_if(outcome == ingest.OUTCOME_OBJECT).alias("objects"),
        F.min(usable_ts).alias("min_event_time"),
        F.max(usable_ts).alias("max_event_time"),
    )


def schema_drift_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level keys of the event objects with the number of lines holding each."""
    classified = classified_lines(spark, source_dir).where(F.col("outcome") == ingest.OUTCOME_OBJECT)
    # Keys are read as a map of raw texts; repeated keys keep one entry per line.
    keys = F.map_keys(F.from_json(F.col("text"), T.MapType(T.StringType(), T.StringType()), {"mode": "PERMISSIVE"}))
    per_line = classified.select("file_name", "line_no", F.explode(F.array_distinct(keys)).alias("key_name"))
    return per_line.groupBy("key_name").agg(F.count(F.lit(1)).alias("lines")).withColumn(
        "known", F.col("key_name").isin(*KNOWN_EVENT_KEYS)
    )


def late_lines_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per canonical race: usable records, largest landing lag and records over an hour late."""
    classified = ingest.with_records(
        classified_lines(spark, source_dir).where(F.col("outcome") == ingest.OUTCOME_OBJECT)
    )
    event_time = standard_time(F.col("record.Timestamp"))
    lag = F.timestamp_diff("SECOND", event_time, F.col("file_time").cast("timestamp_ntz"))
    with_lag = classified.select(
        norm_race(F.col("record.RaceID")).alias("race"),
        F.when(event_time.isNotNull(), lag).alias("lag_seconds"),
    ).where(F.col("lag_seconds").isNotNull())
    return with_lag.groupBy("race").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.count_if(F.col("lag_seconds") > 3600).alias("late_records"),
    )


# DuckDB statements of the CSV landing queries, used to check the Spark plans. (JSON line
# validity has no faithful DuckDB statement; it is checked against Python's json.)
PARSE_COUNTRY_LINES_SQL = f"""WITH {_sql.COUNTRY_ROWS_CTE}
SELECT * FROM country_parsed"""

LAND_RAW_COUNTRIES_SQL = f"""WITH {_sql.COUNTRY_ROWS_CTE}
SELECT * EXCLUDE (file_name, line_no) FROM country_parsed"""

QUARANTINE_BAD_CSV_ROWS_SQL = f"""WITH {_sql.COUNTRY_ROWS_CTE}
SELECT file_name, line_no, line, len(toks)::INTEGER AS n_fields FROM country_split WHERE len(toks) <> 11"""


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The counting laws of one run, each with both sides and whether it holds:
    lines = blank + invalid + valid, valid = non-object + records,
    records = device_other + cleaned, and cleaned = enriched.

    All counts come from one pass over the classified lines; the enriched count is the
    row count of the enrichment itself, so a join that lost or duplicated events shows.
    """
    classified = ingest.with_records(classified_lines(spark, source_dir))
    outcome = F.col("outcome")
    is_object = outcome == ingest.OUTCOME_OBJECT
    dropped = is_object & device_is_excluded(F.col("record.DeviceType"))
    counts = classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outcome == ingest.OUTCOME_BLANK).alias("blank"),
        F.count_if(outcome == ingest.OUTCOME_INVALID).alias("invalid"),
        F.count_if(outcome.isin(ingest.OUTCOME_OBJECT, ingest.OUTCOME_NON_OBJECT)).alias("valid"),
        F.count_if(outcome == ingest.OUTCOME_NON_OBJECT).alias("non_object"),
        F.count_if(is_object).alias("records"),
        F.count_if(dropped).alias("device_other"),
        F.count_if(is_object & ~dropped).alias("cleaned"),
    )
    enriched = enrich_with_location(clean_events(ingest.event_records(classified)), country_lookup(spark, source_dir))
    enriched_count = enriched.agg(F.count(F.lit(1)).alias("enriched"))
    zero = F.lit(0).cast("bigint")
    names = ["lines", "blank", "invalid", "valid", "non_object", "records", "device_other", "cleaned"]
    both = counts.select(*[F.col(c).cast("bigint") for c in names], zero.alias("enriched")).unionByName(
        enriched_count.select(*[zero.alias(c) for c in names], F.col("enriched").cast("bigint"))
    )
    totals = both.agg(*[F.sum(c).alias(c) for c in names + ["enriched"]])
    laws = F.array(
        F.struct(F.lit("lines = blank + invalid + valid").alias("law"), F.col("lines").alias("left"),
                 (F.col("blank") + F.col("invalid") + F.col("valid")).alias("right")),
        F.struct(F.lit("valid = non_object + records").alias("law"), F.col("valid").alias("left"),
                 (F.col("non_object") + F.col("records")).alias("right")),
        F.struct(F.lit("records = device_other + cleaned").alias("law"), F.col("records").alias("left"),
                 (F.col("device_other") + F.col("cleaned")).alias("right")),
        F.struct(F.lit("cleaned = enriched").alias("law"), F.col("cleaned").alias("left"),
                 F.col("enriched").alias("right")),
    )
    return totals.select(F.inline(laws)).select(
        "law", F.col("left").cast("bigint"), F.col("right").cast("bigint"), (F.col("left") == F.col("right")).alias("holds")
    )


def watermark_drops_by_race(spark: SparkSession, source_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per canonical race: records with a standard event time, and how many a watermark
    with ``lateness_seconds`` of allowed lateness would drop, to size that allowance.

    Files arrive in file_time order. When a file lands, the watermark is the largest event
    time among files that landed strictly earlier, less the allowance; a record older than
    the watermark of its file is dropped. The running maximum over arrival times comes
    from range-partitioned windows, so the number of files does not meet in one task.
    """
    objects = ingest.with_records(
        classified_lines(spark, source_dir).where(F.col("outcome") == ingest.OUTCOME_OBJECT)
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = objects.select(
        norm_race(F.col("record.RaceID")).alias("race"),
        F.timestamp_diff("SECOND", epoch, standard_time(F.col("record.Timestamp"))).alias("_t"),
        F.timestamp_diff("SECOND", epoch, F.col("file_time").cast("timestamp_ntz")).alias("_arrival"),
    ).where(F.col("_t").isNotNull())
    # Both steps below read these few columns, so the lines are parsed once.
    timed = scratch_table(timed, "timed-records")
    per_arrival = timed.groupBy("_arrival").agg(F.max("_t").alias("_latest")).withColumn("_all", F.lit(""))
    marks = running_aggregates(per_arrival, ["_all"], "_arrival", maxes=["_latest"], exclusive=True).select(
        "_arrival", (F.col("run__latest") - lateness_seconds).alias("_watermark")
    )
    # Written first, so that the few marks are broadcast and never the records.
    judged = timed.join(bounded_broadcast(scratch_table(marks, "watermarks")), "_arrival")
    dropped = F.coalesce(F.col("_t") < F.col("_watermark"), F.lit(False))
    return (
        judged.groupBy("race")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(dropped).alias("dropped"))
        .withColumn("dropped_share", F.col("dropped") / F.col("records"))
    )
