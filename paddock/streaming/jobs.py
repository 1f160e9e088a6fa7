"""Streaming landing, cleaning, enrichment, windows and counters.

Sinks are either Spark's file sink (exactly-once through its metadata log) or
``foreachBatch`` writers that write each micro-batch to a folder named by its batch id
with overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paddock.functions.text import device_is_excluded
from paddock.functions.timestamps import standard_time
from paddock.operators import ingest
from paddock.operators.clean import clean_events
from paddock.operators.ingest import country_rows, split_country_lines
from paddock.operators.lookup import enrich_with_location, lookup_unique_keys
from paddock.plans.audience import seconds_total

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("file_time", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)
COUNTRY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
WINDOW_SECONDS = 600
EPOCH = "1970-01-01 00:00:00"


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw event lines from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id:012d}")


def _write_counts(spark: SparkSession, counted: Observation, schema: str, out_dir: str, batch_id: int) -> None:
    """Write what was counted while a micro-batch was written, as one row under ``out_dir/_counters``."""
    row = spark.createDataFrame([counted.get], schema).coalesce(1)
    row.write.mode("overwrite").parquet(_batch_path(os.path.join(out_dir, "_counters"), batch_id))


def land_raw_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append every valid JSON line to the raw events folder, exactly once.

    Each micro-batch writes its valid lines under ``out_dir/lines`` and its count of
    invalid lines under ``out_dir/_counters``, in folders named by batch id.
    """
    classified = ingest.classify_event_lines(lines)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Counted while the lines are written, so no task holds its lines in memory for a second pass.
        counted = Observation()
        invalid = F.count_if(F.col("outcome") == ingest.OUTCOME_INVALID).alias("invalid_json")
        ingest.valid_event_lines(batch.observe(counted, invalid)).write.mode("overwrite").parquet(
            _batch_path(os.path.join(out_dir, "lines"), batch_id)
        )
        _write_counts(batch.sparkSession, counted, "invalid_json bigint", out_dir, batch_id)

    writer = classified.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_raw_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw events written by ``land_raw_stream``."""
    return spark.read.parquet(os.path.join(out_dir, "lines")).select("file_name", "line_no", "line")


def static_lookup(spark: SparkSession, country_dir: str) -> DataFrame:
    """The country lookup from the country line files currently in ``country_dir``."""
    lines = spark.read.schema(COUNTRY_LINE_SCHEMA).parquet(country_dir)
    return lookup_unique_keys(country_rows(split_country_lines(lines)))


def enrich_stream(
    lines: DataFrame,
    country_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    refresh_lookup: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean and enrich arriving lines; append the cleaned and enriched layers.

    Each micro-batch writes ``cleaned``, ``enriched`` and ``_counters`` folders named by
    its batch id. With ``refresh_lookup`` the country files are read again for every
    micro-batch, so profile files that land mid-stream apply to the events after them;
    otherwise the lookup is built once when the stream starts.
    """
    spark = lines.sparkSession
    fixed_lookup = None if refresh_lookup else static_lookup(spark, country_dir).persist()
    classified = ingest.with_records(ingest.classify_event_lines(lines))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lookup = fixed_lookup if fixed_lookup is not None else static_lookup(spark, country_dir)
        # One parse writes the cleaned events and counts the lines; the cleaned events are then read back.
        counted = Observation()
        cleaned = clean_events(ingest.event_records(batch.observe(counted, *line_counters())))
        cleaned_path = _batch_path(os.path.join(out_dir, "cleaned"), batch_id)
        cleaned.write.mode("overwrite").parquet(cleaned_path)
        written = spark.read.schema(cleaned.schema).parquet(cleaned_path)
        enriched = enrich_with_location(written, lookup)
        enriched.write.mode("overwrite").parquet(_batch_path(os.path.join(out_dir, "enriched"), batch_id))
        _write_counts(batch.sparkSession, counted, ", ".join(f"{name} bigint" for name in LINE_COUNTERS), out_dir, batch_id)

    writer = classified.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_layer(spark: SparkSession, out_dir: str, layer: str) -> DataFrame:
    """All micro-batches of one layer written by ``enrich_stream``."""
    return spark.read.parquet(os.path.join(out_dir, layer)).drop("batch_id")


LINE_COUNTERS = ["lines", "blank_lines", "invalid_json", "non_object", "device_other"]


def line_counters() -> list[Column]:
    """The aggregates named in ``LINE_COUNTERS``, over classified lines with records."""
    outcome = F.col("outcome")
    counts = [
        F.count(F.lit(1)),
        F.count_if(outcome == ingest.OUTCOME_BLANK),
        F.count_if(outcome == ingest.OUTCOME_INVALID),
        F.count_if(outcome == ingest.OUTCOME_NON_OBJECT),
        F.count_if((outcome == ingest.OUTCOME_OBJECT) & device_is_excluded(F.col("record.DeviceType"))),
    ]
    return [count.alias(name) for name, count in zip(LINE_COUNTERS, counts)]


def counters(classified: DataFrame) -> DataFrame:
    """One row of line counters over classified lines."""
    return classified.agg(*line_counters())


def quality_counter_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running totals of the line counters, kept in the checkpointed state store.

    Each micro-batch overwrites ``out_dir/totals`` with the current totals, so a replayed
    micro-batch rewrites the same totals and nothing is counted twice.
    """
    totals = counters(ingest.with_records(ingest.classify_event_lines(lines)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, "totals"))

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def _timed_records(lines: DataFrame) -> DataFrame:
    records = clean_events(ingest.event_records(ingest.classify_event_lines(lines)))
    event_time = standard_time("Timestamp")
    seconds = F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), event_time)
    return records.withColumn("_t", seconds).where(F.col("_t").isNotNull())


def _window_start(seconds_col) -> F.Column:
    floored = F.floor(seconds_col / WINDOW_SECONDS) * WINDOW_SECONDS
    return F.timestamp_add("SECOND", floored, F.lit(EPOCH).cast("timestamp_ntz"))


def engagement_window_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Events and seconds watched per race and 10-minute event-time window, updated by
    every arriving line, late ones included (state is never dropped).

    Each micro-batch writes the windows it changed to a folder named by its batch id;
    the latest batch holding a window has its current totals.
    """
    windows = (
        _timed_records(lines)
        .groupBy("RaceID", _window_start(F.col("_t")).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("events"), seconds_total().alias("seconds_watched"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    writer = (
        windows.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def read_window_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per (RaceID, window_start) from ``engagement_window_stream`` output."""
    updates = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct("events", "seconds_watched"), "batch")
    return updates.groupBy("RaceID", "window_start").agg(latest.alias("t")).select(
        "RaceID", "window_start", F.col("t.events").alias("events"), F.col("t.seconds_watched").alias("seconds_watched")
    )


def watermarked_window_stream(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """10-minute race windows emitted once the watermark passes them.

    Lines later than ``lateness`` behind the largest event time seen are dropped, which
    bounds the state kept. Windows are appended through the exactly-once file sink.
    """
    records = _timed_records(lines).withColumn("event_time", F.timestamp_seconds(F.col("_t")))
    windows = (
        records.withWatermark("event_time", lateness)
        .groupBy("RaceID", F.window("event_time", "10 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), seconds_total().alias("seconds_watched"))
        .select(
            "RaceID",
            _window_start(F.unix_seconds(F.col("w.start"))).alias("window_start"),
            "events",
            "seconds_watched",
        )
    )
    writer = (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)
