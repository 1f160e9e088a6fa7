"""Jobs that write layers: the staged landing/cleaning/enrichment run, JSON Lines round
trips, the partitioned enriched table, the open-schema run and incremental landing.

Every job takes its output folder as an argument. The query forms taking only
(spark, source_dir) write under a new folder inside the session's checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.json_lines import is_deep, read_deep_object
from paddock.functions.text import country_key, device_is_excluded, norm_race
from paddock.functions.timestamps import leading_date
from paddock.operators import ingest
from paddock.operators.clean import clean_events
from paddock.operators.broadcast import bounded_broadcast
from paddock.operators.lookup import enrich_with_location, location_entries, lookup_unique_keys
from paddock.operators.once import with_columns_once
from paddock.plans import sql as _sql
from paddock.plans.inputs import country_lookup, enriched_events
from paddock.schemas import COUNTRY_COLUMNS, COUNTRY_DISPLAY_NAMES, ENRICHED_EVENT_SCHEMA, FAN_EVENT_SCHEMA
from paddock.session import scratch_path
from paddock.sources import sinks, tables
from paddock.sources.layers import Layers, Written
from paddock.sources.text_files import read_text_lines

STAGES = ("raw", "clean", "enrich")
DATASET_LAYERS = {
    "raw_events": "raw",
    "raw_countries": "raw",
    "cleaned_events": "clean",
    "enriched_events": "enrich",
}
# Lines that cannot be landed or cleaned are set aside by the raw stage.
QUARANTINE = "quarantine"


def dataset_path(dataset: str) -> str:
    """Where a dataset lies under the root of its layers, which is also its name for readers."""
    return f"{DATASET_LAYERS[dataset]}/{dataset}" if dataset in DATASET_LAYERS else dataset


@dataclass
class RunReport:
    """What one staged run wrote: rows per dataset, folders and data-quality counters."""

    rows: dict[str, int] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)


def run_selected_stages(
    spark: SparkSession,
    fan_lines: DataFrame,
    country_lines: DataFrame,
    out_root: str,
    stages: Iterable[str] = (),
    layers: Layers | None = None,
) -> RunReport:
    """Run the selected stages (raw, clean, enrich; none means all) in one pass.

    Each input is parsed once into a working table that every selected layer reads. Readers of
    ``out_root`` (see ``Layers``) see the run's datasets all at once when it has finished; a run that
    stops before shows none of them. Unselected stages write nothing. Enrichment always cleans first,
    whether or not the cleaned layer is selected. Rows are counted as they are written.
    """
    selected = set(stages) or set(STAGES)
    unknown = selected - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    layers = layers or Layers(spark, out_root)
    try:
        written, counters = _write_stages(layers, fan_lines, country_lines, selected)
        report = RunReport(
            rows={name: found.rows for name, found in written.items() if name in DATASET_LAYERS}, counters=counters
        )
        # The run's report lies next to its layers: rows per dataset and the counters.
        for name, table in (
            ("rows", layers.spark.createDataFrame(list(report.rows.items()), "dataset string, rows bigint")),
            ("counters", layers.spark.createDataFrame([counters])),
        ):
            written[f"_report/{name}"] = layers.write(table.coalesce(1), f"_report/{name}")
        layers.publish({dataset_path(dataset): found.files for dataset, found in written.items()})
        report.paths = {dataset: found.folder for dataset, found in written.items()}
        return report
    finally:
        layers.remove_unused()


def _write_stages(
    layers: Layers, fan_lines: DataFrame, country_lines: DataFrame, selected: set[str]
) -> tuple[dict[str, Written], dict[str, int]]:
    """The new files of each selected dataset, and the run's data-quality counters."""
    # Only what the layers read is kept: the stripped text, the outcome, the JSON kind and the
    # record, plus the original text of invalid lines for the quarantine.
    events = layers.keep(
        ingest.with_records(ingest.classify_event_lines(fan_lines)).select(
            "file_name",
            "line_no",
            F.when(F.col("outcome") == ingest.OUTCOME_INVALID, F.col("line")).alias("line"),
            "text",
            "outcome",
            "kind",
            "record",
        ),
        "event-lines",
    )
    countries = layers.keep(ingest.split_country_lines(country_lines), "country-lines")
    outcome = F.col("outcome")
    dropped = (outcome == ingest.OUTCOME_OBJECT) & device_is_excluded(F.col("record.DeviceType"))
    counts = events.agg(
        F.count_if(outcome == ingest.OUTCOME_INVALID).alias("invalid_json"),
        F.count_if(outcome == ingest.OUTCOME_NON_OBJECT).alias("non_object"),
        F.count_if(dropped).alias("device_other"),
    ).first()
    bad_rows = countries.where(F.col("n_fields") != ingest.CSV_FIELD_COUNT).count()
    counters = {**counts.asDict(), "bad_row_len": bad_rows}
    written: dict[str, Written] = {}
    if "raw" in selected:
        for name, lines in (
            ("bad_json_lines", ingest.invalid_event_lines(events)),
            ("non_object_lines", ingest.non_object_lines(events)),
            ("bad_csv_rows", ingest.bad_country_lines(countries)),
        ):
            written[f"{QUARANTINE}/{name}"] = layers.write(lines, f"{QUARANTINE}/{name}")
        written["raw_events"] = layers.write(ingest.valid_event_lines(events).select("line"), dataset_path("raw_events"))
        raw_countries = ingest.country_rows(countries).select(
            *[F.col(c).alias(name) for c, name in zip(COUNTRY_COLUMNS, COUNTRY_DISPLAY_NAMES)]
        )
        written["raw_countries"] = layers.write(raw_countries, dataset_path("raw_countries"))
    if "clean" in selected or "enrich" in selected:
        cleaned = clean_events(ingest.event_records(events))
        if "clean" in selected:
            written["cleaned_events"] = layers.write(cleaned, dataset_path("cleaned_events"))
        if "enrich" in selected:
            lookup = lookup_unique_keys(ingest.country_rows(countries))
            written["enriched_events"] = layers.write(enrich_with_location(cleaned, lookup), dataset_path("enriched_events"))
    return written, counters


def country_lookup_from_lines(country_lines: DataFrame) -> DataFrame:
    """The country lookup built from raw country lines."""
    return lookup_unique_keys(ingest.country_rows(ingest.split_country_lines(country_lines)))


def run_stages(spark: SparkSession, source_dir: str, out_root: str | None = None, stages: Iterable[str] = ()) -> DataFrame:
    """Run the selected stages over the landed tables; one row per written dataset."""
    out_root = out_root or scratch_path(spark, "run-stages")
    report = run_selected_stages(
        spark, tables.fan_lines(spark, source_dir), tables.country_lines(spark, source_dir), out_root, stages
    )
    rows = [(name, report.rows[name]) for name in DATASET_LAYERS if name in report.rows]
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def fan_events_to_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON object text per typed event: column order, explicit nulls, literal text."""
    return sinks.records_to_json(tables.fan_events(spark, source_dir), "json")


def jsonl_roundtrip(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write the typed events as JSON Lines to a new folder and read them back typed."""
    folder = folder or scratch_path(spark, "fan-events-jsonl")
    sinks.write_jsonl(tables.fan_events(spark, source_dir), folder, mode="errorifexists")
    return sinks.read_jsonl(spark, folder, FAN_EVENT_SCHEMA)


NO_RACE = "__none__"


def race_folder(race: Column) -> Column:
    """Folder value of a canonical race: its SHA-256, as a race's own name may be longer than a
    path component or hold characters that are escaped in one."""
    return F.sha2(race, 256)


def write_partitioned_enriched(enriched: DataFrame, path: str) -> None:
    """Write enriched events partitioned by race folder and event date.

    Adds ``race`` (canonical RaceID, '__none__' for null or '') and ``event_date`` (the
    leading 'YYYY-MM-DD' date of Timestamp, or null). Rewriting replaces only the
    partitions present in the input (dynamic partition overwrite).
    """
    race = F.when(F.col("RaceID").isNull() | (F.col("RaceID") == ""), F.lit(NO_RACE)).otherwise(F.col("RaceID"))
    out = enriched.withColumn("race", race).withColumn("event_date", leading_date("Timestamp")).withColumn(
        "race_folder", race_folder(F.col("race"))
    )
    # A rebalance lets adaptive execution split a hot (race, date) across writer tasks
    # and merge small ones, instead of one task per partition value.
    (
        out.hint("rebalance", "race_folder", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("race_folder", "event_date")
        .parquet(path)
    )


PARTITIONED_SCHEMA = T.StructType(
    list(ENRICHED_EVENT_SCHEMA.fields)
    + [
        T.StructField("race", T.StringType()),
        T.StructField("race_folder", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def read_partitioned_enriched(
    spark: SparkSession, path: str, race: str | None = None, event_date: str | None = None
) -> DataFrame:
    """Read the partitioned table back, pruning to one race and/or date when given."""
    df = spark.read.schema(PARTITIONED_SCHEMA).parquet(path)
    if race is not None:
        df = df.where(F.col("race_folder") == race_folder(F.lit(race))).where(F.col("race") == race)
    if event_date is not None:
        df = df.where(F.col("event_date") == F.lit(event_date).cast("date"))
    return df.drop("race_folder")


def land_partitioned_enriched(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the enriched typed events partitioned by race and date; read them back."""
    path = path or scratch_path(spark, "enriched-partitioned")
    write_partitioned_enriched(enriched_events(spark, source_dir), path)
    return read_partitioned_enriched(spark, path)


def _last_value(entries: Column, key: str | Column) -> Column:
    """Value of the last entry named ``key`` (JSON objects may repeat a key)."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == key), F.lit(-1))["value"]


def _variant_text(v: Column) -> Column:
    """A JSON value as text: strings as their content, other values as JSON text."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def _json_string(text: Column) -> Column:
    """``text`` as a JSON string literal."""
    as_array = F.to_json(F.array(text))
    return F.substring(as_array, F.lit(2), F.length(as_array) - 2)


def _variant_json(v: Column) -> Column:
    """JSON text of a variant value; NaN and infinite numbers are written unquoted, as
    they arrived, and a missing value as null."""
    number = F.try_variant_get(v, "$", "double")
    special = (
        F.when(F.isnan(number), F.lit("NaN"))
        .when(number == float("inf"), F.lit("Infinity"))
        .when(number == float("-inf"), F.lit("-Infinity"))
    )
    return F.coalesce(F.when(F.schema_of_variant(v).isin("DOUBLE", "FLOAT"), special), F.to_json(v), F.lit("null"))


def open_records(classified: DataFrame) -> DataFrame:
    """The cleaned objects with every key they came with, as JSON texts.

    Objects are read as ordered ``map<string, variant>``; a repeated key keeps its first position and
    its last value, RaceID keeps its position when it is replaced, and a missing one goes last. Returns
    ``record``, ``country_text`` and, for objects that already have LocationData, ``pairs``, the texts
    of their keys and values, and ``location_at``, its position among them.
    """
    objects = classified.where(F.col("outcome") == ingest.OUTCOME_OBJECT)
    parsed = with_columns_once(
        objects,
        m=F.from_json("text", "map<string,variant>"),
        deep=F.when(is_deep(F.col("text")), read_deep_object(F.col("text"), FAN_EVENT_SCHEMA)),
    ).select("m", "deep", "text")
    keys, entries = F.array_distinct(F.map_keys("m")), F.map_entries("m")
    last = F.transform(keys, lambda k: F.struct(k.alias("key"), _last_value(entries, k).alias("value")))
    unique = with_columns_once(parsed, entries=F.when(F.size(keys) == F.size("m"), entries).otherwise(last))
    fields = {"race_text": "RaceID", "device_text": "DeviceType", "country_text": "ViewerLocationCountry"}
    valued = with_columns_once(unique, **{f"_{name}": _last_value(F.col("entries"), key) for name, key in fields.items()})
    named = with_columns_once(
        valued, **{name: F.coalesce(_variant_text(F.col(f"_{name}")), F.col("deep")[key]) for name, key in fields.items()}
    )
    kept = with_columns_once(
        named.where(~device_is_excluded(F.col("device_text"))),
        race=F.coalesce(_json_string(norm_race(F.col("race_text"))), F.lit("null")),
    )
    race_pair = F.concat(F.lit('"RaceID":'), F.col("race"))
    pairs = F.transform(
        "entries",
        lambda e: F.when(e["key"] == "RaceID", race_pair).otherwise(F.concat(_json_string(e["key"]), F.lit(":"), _variant_json(e["value"]))),
    )
    new_pair = F.when(F.exists("entries", lambda e: e["key"] == "RaceID"), F.array().cast("array<string>")).otherwise(F.array(race_pair))
    written = with_columns_once(kept, pairs=F.when(F.col("deep").isNull(), F.concat(pairs, new_pair)))
    # Objects too deep for variants keep their text. A key repeated at its end sets the value.
    body = F.translate(F.substring("text", F.lit(1), F.length("text") - 1), "\r\n", "  ")
    record = F.when(F.col("deep").isNotNull(), F.concat(body, F.lit(","), race_pair, F.lit("}"))).otherwise(_object_text(F.col("pairs")))
    location_at = F.array_position(F.transform("entries", lambda e: e["key"]), "LocationData")
    return written.select(
        record.alias("record"),
        "country_text",
        F.when(location_at > 0, F.col("pairs")).alias("pairs"),
        location_at.cast("int").alias("location_at"),
    )


def _object_text(pairs: Column) -> Column:
    """The JSON object of ``pairs``, texts of a key and its value each."""
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def with_open_location(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """``record`` of the ``open_records`` with LocationData set: in its place if the object has it, else last."""
    places = location_entries(lookup).select(
        F.col("country_key").alias("_lookup_key"), _variant_json(F.to_variant_object(F.col("LocationData"))).alias("_location")
    )
    joined = records.join(bounded_broadcast(places), country_key(F.col("country_text")) == F.col("_lookup_key"), "left")
    location = F.concat(F.lit('"LocationData":'), F.coalesce("_location", F.lit("null")))
    replaced = _object_text(F.transform("pairs", lambda pair, i: F.when(i + 1 == F.col("location_at"), location).otherwise(pair)))
    appended = F.concat(F.substring("record", F.lit(1), F.length("record") - 1), F.lit(","), location, F.lit("}"))
    return joined.select(F.when(F.col("pairs").isNotNull(), replaced).otherwise(appended).alias("record"))


def open_schema_layers(
    classified: DataFrame, lookup: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda records: records
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw, cleaned and enriched layers that keep every key of each event object. The raw layer also
    has the valid lines that hold other values.

    Reading objects with all their keys is costly: ``keep`` may store the records that the cleaned and
    the enriched layer share. Returns three DataFrames with one column ``record`` (JSON text).
    """
    raw = ingest.valid_event_lines(classified).select(F.col("line").alias("record"))
    records = keep(open_records(classified))
    return raw, records.select("record"), with_open_location(records, lookup)


OPEN_LAYERS = {"raw": "raw/open_events", "cleaned": "clean/open_events", "enriched": "enrich/open_events"}


def write_open_schema_layers(layers: Layers, fan_lines: DataFrame, lookup: DataFrame) -> None:
    """Publish the raw, cleaned and enriched open-schema layers from one parse of ``fan_lines``."""
    try:
        classified = layers.keep(ingest.classify_event_lines(fan_lines).select("file_name", "line_no", "text", "outcome"), "lines")
        known = layers.keep(lookup, "lookup")
        records = zip(OPEN_LAYERS.values(), open_schema_layers(classified, known, lambda records: layers.keep(records, "open-records")))
        layers.publish({path: layers.write(df.select(F.col("record").alias("line")), path).files for path, df in records})
    finally:
        layers.remove_unused()


def stored_open_schema_layers(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the event layers with every key that the records came with, and read them back."""
    layers = Layers(spark, out_root or scratch_path(spark, "open-schema"))
    write_open_schema_layers(layers, tables.fan_lines(spark, source_dir), country_lookup(spark, source_dir))
    parts = [layers.lines(path, spark).select(F.lit(name).alias("layer"), F.col("line").alias("record")) for name, path in OPEN_LAYERS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def enrich_open_schema(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the open-schema layers; return the enriched records as JSON texts."""
    return stored_open_schema_layers(spark, source_dir, out_root).where("layer = 'enriched'").select("record")


def _stage_output(
    spark: SparkSession, source_dir: str, stage: str, dataset: str, schema: T.StructType | str, out_root: str | None
) -> DataFrame:
    """Run one stage over the landed tables and read one of its datasets back."""
    layers = Layers(spark, out_root or scratch_path(spark, stage))
    run_selected_stages(
        spark, tables.fan_lines(spark, source_dir), tables.country_lines(spark, source_dir), layers.root, [stage], layers
    )
    return layers.read(dataset_path(dataset), schema, session=spark)


def land_cleaned_lines(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the cleaned layer from the raw event lines; return its records."""
    return _stage_output(spark, source_dir, "clean", "cleaned_events", FAN_EVENT_SCHEMA, out_root)


def land_enriched_lines(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the enriched layer from the raw event lines; return its records."""
    return _stage_output(spark, source_dir, "enrich", "enriched_events", ENRICHED_EVENT_SCHEMA, out_root)


def land_bad_lines(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the raw stage; return the event lines it set aside as invalid JSON."""
    schema = "file_name string, line_no bigint, line string"
    return _stage_output(spark, source_dir, "raw", f"{QUARANTINE}/bad_json_lines", schema, out_root)


def land_raw_countries(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the raw stage; return the country rows it wrote, under their short column names."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in COUNTRY_DISPLAY_NAMES])
    return _stage_output(spark, source_dir, "raw", "raw_countries", schema, out_root).toDF(*COUNTRY_COLUMNS)


LANDED_LOG = "_landed_files"


def land_new_files(spark: SparkSession, offered_lines: DataFrame, layer_dir: str) -> str | None:
    """Land the valid lines of offered files not landed before; return the batch id.

    Data goes to ``layer_dir/batch=<id>`` first; the run commits by appending its file
    names to the ``_landed_files`` log. Readers only see batches named in the log, so a
    run that fails before its commit lands nothing and its files are offered again.
    """
    log_path = os.path.join(layer_dir, LANDED_LOG)
    offered = offered_lines
    if _exists(spark, log_path):
        landed = spark.read.parquet(log_path).select("file_name").distinct()
        offered = offered.join(landed, "file_name", "left_anti")
    new_files = offered.select("file_name").distinct()
    if new_files.limit(1).count() == 0:
        return None
    batch = uuid.uuid4().hex
    valid = ingest.valid_event_lines(ingest.classify_event_lines(offered))
    valid.write.mode("errorifexists").parquet(os.path.join(layer_dir, f"batch={batch}"))
    # One file, so that readers see either all of the batch's names or none.
    new_files.withColumn("batch", F.lit(batch)).repartition(1).write.mode("append").parquet(log_path)
    return batch


def read_landed(spark: SparkSession, layer_dir: str) -> DataFrame:
    """The committed raw layer: lines of batches named in the landing log."""
    log = spark.read.parquet(os.path.join(layer_dir, LANDED_LOG)).select("batch").distinct()
    data = spark.read.option("basePath", layer_dir).parquet(os.path.join(layer_dir, "batch=*"))
    return data.join(bounded_broadcast(log), "batch", "left_semi").select("file_name", "line_no", "line")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def incremental_raw_landing(spark: SparkSession, source_dir: str, runs: int = 3, layer_dir: str | None = None) -> DataFrame:
    """Replay the event files as ``runs`` landing runs in file arrival order, offering
    each run every file that has arrived so far, and return the committed raw layer."""
    layer_dir = layer_dir or scratch_path(spark, "raw-incremental")
    lines = tables.fan_lines(spark, source_dir)
    arrival = F.col("file_time").cast("timestamp_ntz")
    quantiles = [i / runs for i in range(1, runs)]
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), arrival)
    cutoffs = lines.select(seconds.alias("s")).approxQuantile("s", quantiles, 0.001) + [None]
    for cutoff in cutoffs:
        offered = lines if cutoff is None else lines.where(seconds <= F.lit(cutoff))
        land_new_files(spark, offered, layer_dir)
    return read_landed(spark, layer_dir)


# DuckDB statements of the table-shaped job outputs, used to check the Spark plans.
JSONL_ROUNDTRIP_SQL = "SELECT * FROM fan_events"

LAND_PARTITIONED_ENRICHED_SQL = f"""WITH {_sql.ENRICHED_EVENTS_CTE}
SELECT {_sql.EVENT_COLUMNS},
       CASE WHEN matched THEN struct_pack(Country := loc_country, Capital := loc_capital, Continent := loc_continent,
            "Main Official Language" := loc_language, Currency := loc_currency) END AS LocationData,
       CASE WHEN RaceID IS NULL OR RaceID = '' THEN '__none__' ELSE RaceID END AS race,
       {_sql.leading_date('Timestamp')} AS event_date
FROM enriched"""


def run_files(
    spark: SparkSession, events_glob: str, countries_glob: str, out_root: str, stages: Iterable[str] = ()
) -> RunReport:
    """Run the selected stages over raw files: JSON Lines event files and CSV country
    files, read line by line with their file names and line numbers."""
    return run_selected_stages(
        spark,
        read_text_lines(spark, events_glob),
        read_text_lines(spark, countries_glob).drop("file_time"),
        out_root,
        stages,
    )


def write_typed_layers(spark: SparkSession, events: DataFrame, country_lines: DataFrame, out_root: str) -> dict:
    """Clean and enrich the typed event table and write both as Parquet tables.

    Returns the rows written per table and ``device_other``, the rows the device filter
    dropped: the input count (from file metadata) less the cleaned rows written.
    """
    cleaned = write_cleaned_table(events, os.path.join(out_root, "clean", "cleaned_events"))
    enriched_path = os.path.join(out_root, "enrich", "enriched_events")
    enrich_with_location(cleaned, country_lookup_from_lines(country_lines)).write.mode("errorifexists").parquet(enriched_path)
    cleaned_rows = cleaned.count()
    return {
        "cleaned_events": cleaned_rows,
        "enriched_events": spark.read.parquet(enriched_path).count(),
        "device_other": events.count() - cleaned_rows,
    }


def write_cleaned_table(events: DataFrame, path: str) -> DataFrame:
    """The typed events after cleaning, written to ``path`` and read back."""
    clean_events(events).write.mode("errorifexists").parquet(path)
    return events.sparkSession.read.schema(FAN_EVENT_SCHEMA).parquet(path)


def land_cleaned_events(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the cleaned typed events as a table and return it."""
    return write_cleaned_table(tables.fan_events(spark, source_dir), out_root or scratch_path(spark, "cleaned-events"))


def land_enriched_events(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the enriched typed events as a table and return it."""
    path = out_root or scratch_path(spark, "enriched-events")
    enriched_events(spark, source_dir).write.mode("errorifexists").parquet(path)
    return spark.read.schema(ENRICHED_EVENT_SCHEMA).parquet(path)
