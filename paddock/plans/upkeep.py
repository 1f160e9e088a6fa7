"""Changes to written layers: erasing fans, and new country profiles.

Both find the files that hold affected records, rewrite only those and publish the datasets
together (see ``paddock.sources.layers``), so readers never see a half-done change.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.json_lines import SKIPPING_OPTIONS, is_deep
from paddock.functions.text import country_key, strip_ws
from paddock.operators import ingest
from paddock.operators.broadcast import bounded_broadcast
from paddock.operators.clean import clean_events
from paddock.operators.lookup import enrich_with_location, location_entries, lookup_unique_keys
from paddock.operators.once import with_columns_once
from paddock.plans.inputs import cleaned_events, parsed_country_rows
from paddock.plans.jobs import dataset_path, run_selected_stages
from paddock.schemas import ENRICHED_EVENT_SCHEMA, FAN_EVENT_COLUMNS, LOCATION_SCHEMA
from paddock.session import scratch_path
from paddock.sources import tables
from paddock.sources.layers import Layers
from paddock.sources.sinks import JSON_WRITE_OPTIONS

EVENT_DATASETS = ["raw_events", "cleaned_events", "enriched_events"]
FAN_KEY = "FanID"
LOCATION_KEY = ',"LocationData":'
# The lookup that the enriched events were last joined with is kept beside them.
LOOKUP = "enrich/country_lookup"
LOOKUP_SCHEMA = T.StructType([T.StructField("country_key", T.StringType()), T.StructField("LocationData", LOCATION_SCHEMA)])


def _fan_texts(text: Column) -> Column:
    """The text values of an object's top-level keys that are FanID in any letter case. Of a
    repeated key the last value counts."""
    named = F.filter(F.map_entries(F.from_json(text, "map<string,variant>")), lambda e: F.lower(e["key"]) == FAN_KEY.lower())
    last = F.transform(
        F.array_distinct(F.transform(named, lambda e: e["key"])),
        lambda key: F.element_at(F.filter(named, lambda e: e["key"] == key), -1)["value"],
    )
    values = F.transform(last, lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")))
    # Objects too deep for variants are read for each spelling of the key.
    spellings = ["".join(letters) for letters in product(*[(c.lower(), c.upper()) for c in FAN_KEY])]
    deep = F.array(*[F.from_json(text, f"{s} string", SKIPPING_OPTIONS)[s] for s in spellings])
    return F.when(is_deep(text), deep).otherwise(values)


def lines_of_fans(lines: DataFrame, fan_ids: Iterable[str]) -> DataFrame:
    """The JSON lines of ``lines`` whose object names one of ``fan_ids``, compared without regard
    to letter case and surrounding whitespace."""
    wanted = sorted({fan.strip().lower() for fan in fan_ids})
    text = F.col("line")
    # Only lines that hold such an id, or an escaped character, are parsed.
    written = F.lower(text)
    may_hold = written.contains("\\u")
    for fan in wanted:
        may_hold = may_hold | written.contains(fan)
    named = with_columns_once(lines.where(text.startswith("{") & may_hold), _fans=_fan_texts(text))
    return named.where(F.exists("_fans", lambda f: F.lower(strip_ws(f)).isin(wanted))).drop("_fans")


def _event_text(line: Column) -> Column:
    """The text of a record without its location: enriched records end with LocationData."""
    return F.when(line.contains(LOCATION_KEY), F.concat(F.substring_index(line, LOCATION_KEY, 1), F.lit("}"))).otherwise(line)


def _without(layers: Layers, dataset: str, erased: DataFrame) -> tuple[list[str], dict[str, int]]:
    """The files of ``dataset`` after taking out ``erased``, (text, copies) of records, and the
    numbers of its records. Equal records are interchangeable, so copies are counted."""
    files = layers.files().get(dataset, [])
    rows = layers.lines(dataset).withColumn("_text", _event_text(F.col("line")) if dataset != dataset_path("raw_events") else F.col("line"))
    known = bounded_broadcast(erased.withColumnRenamed("text", "_erased"))
    hits = rows.join(known, F.col("_text") == F.col("_erased"), "left")
    per_file = hits.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.count("_erased").alias("hits")).collect()
    before = sum(r["rows"] for r in per_file)
    touched = {r.file for r in per_file if r.hits}
    if not touched:
        return files, {"rows_before": before, "rows_erased": 0, "rows_after": before}
    inside = hits.where(F.col("file").isin(sorted(touched)))
    # Copies beyond the erased ones stay; they are summed before they meet.
    left = (
        inside.where(F.col("_erased").isNotNull())
        .groupBy("line")
        .agg((F.count(F.lit(1)) - F.first("copies")).alias("_left"))
        .where("_left > 0")
        .select(F.explode(F.expr("array_repeat(line, cast(_left as int))")).alias("line"))
    )
    written = layers.write(inside.where(F.col("_erased").isNull()).select("line").unionByName(left), dataset)
    kept = [file for file in files if file.rsplit("/", 1)[-1] not in touched]
    after = before - sum(r["rows"] for r in per_file if r.hits) + written.rows
    return kept + written.files, {"rows_before": before, "rows_erased": before - after, "rows_after": after}


def erase_from_layers(layers: Layers, fan_ids: Iterable[str]) -> dict[str, dict[str, int]]:
    """Take all records of the given fans out of the raw, cleaned and enriched events.

    The raw lines name the fans. The records that cleaning made of these lines are derived once
    more and taken out of the other layers as often as they were written, so records whose
    FanID got lost on the way are found too. Returns the numbers of records per dataset.
    """
    try:
        raw = dataset_path("raw_events")
        gone = layers.keep(
            lines_of_fans(layers.lines(raw), fan_ids).groupBy("line").agg(F.count(F.lit(1)).alias("copies")), "erased-lines"
        )
        classified = ingest.classify_event_lines(gone.withColumn("file_name", F.lit("")).withColumn("line_no", F.lit(0)))
        records = clean_events(
            ingest.with_records(classified).select("copies", *[F.col("record")[c].alias(c) for c in FAN_EVENT_COLUMNS])
        )
        texts = records.select(F.to_json(F.struct(*FAN_EVENT_COLUMNS), JSON_WRITE_OPTIONS).alias("text"), "copies")
        cleaned = layers.keep(texts.groupBy("text").agg(F.sum("copies").alias("copies")), "erased-records")
        erased = {"raw_events": gone.select(F.col("line").alias("text"), "copies")}
        found = {name: _without(layers, dataset_path(name), erased.get(name, cleaned)) for name in EVENT_DATASETS}
        if any(numbers["rows_erased"] for _, numbers in found.values()):
            layers.publish({dataset_path(name): files for name, (files, _) in found.items()})
        return {name: numbers for name, (_, numbers) in found.items()}
    finally:
        layers.remove_unused()


ERASED_FANS = ("F00000003", "F00000007")


def erase_fans(spark: SparkSession, source_dir: str, fan_ids: Iterable[str] = ERASED_FANS, out_root: str | None = None) -> DataFrame:
    """Write all layers, erase ``fan_ids`` from them and report the records per dataset."""
    layers = Layers(spark, out_root or scratch_path(spark, "erasure"))
    run_selected_stages(
        spark, tables.fan_lines(spark, source_dir), tables.country_lines(spark, source_dir), layers.root, layers=layers
    )
    numbers = erase_from_layers(layers, fan_ids)
    return spark.createDataFrame(
        [(name, n["rows_before"], n["rows_erased"], n["rows_after"]) for name, n in numbers.items()],
        "dataset string, rows_before bigint, rows_erased bigint, rows_after bigint",
    )


def write_enriched_layer(layers: Layers, events: DataFrame, lookup: DataFrame) -> None:
    """Publish cleaned ``events`` with their locations, and the lookup that these come from."""
    try:
        entries = layers.keep(location_entries(lookup), "lookup")
        enriched = layers.keep(enrich_with_location(events, lookup), "enriched")
        written = {dataset_path("enriched_events"): layers.write(enriched, dataset_path("enriched_events")).files}
        layers.publish({**written, LOOKUP: layers.write(entries, LOOKUP).files})
    finally:
        layers.remove_unused()


def refresh_locations(layers: Layers, lookup: DataFrame) -> DataFrame:
    """Bring the enriched events up to date with ``lookup``; return the changed ones.

    The lookup is compared with the stored one by key. Only files with events of changed keys
    are rewritten. Returns the event columns, old_location and new_location; with an
    unchanged lookup there are none.
    """
    dataset = dataset_path("enriched_events")
    try:
        old = layers.read(LOOKUP, LOOKUP_SCHEMA)
        new = layers.keep(location_entries(lookup), "lookup")
        changed = layers.keep(
            old.withColumnRenamed("LocationData", "_old")
            .join(new.withColumnRenamed("LocationData", "new_location"), "country_key", "full")
            .where(~F.col("_old").eqNullSafe(F.col("new_location")))
            .select(F.col("country_key").alias("_changed"), "new_location"),
            "changed-keys",
        )
        keyed = layers.read(dataset, ENRICHED_EVENT_SCHEMA).select("*", F.col("_metadata.file_name").alias("_file"))
        same_key = country_key(F.col("ViewerLocationCountry")) == F.col("_changed")
        hits = keyed.join(bounded_broadcast(changed), same_key).select(
            *FAN_EVENT_COLUMNS, F.col("LocationData").alias("old_location"), "new_location", "_file"
        )
        # The list outlives the replaced files.
        path = scratch_path(layers.caller, "changed-locations")
        hits.write.parquet(path)
        listed = layers.caller.read.schema(hits.schema).parquet(path)
        touched = sorted(r[0] for r in listed.select("_file").distinct().collect())
        if not changed.isEmpty():
            files = layers.files()[dataset]
            stale = [file for file in files if file.rsplit("/", 1)[-1] in set(touched)]
            published = {LOOKUP: layers.write(new, LOOKUP).files}
            if stale:
                events = layers.read(dataset, ENRICHED_EVENT_SCHEMA, stale)
                current = events.drop("LocationData").join(
                    bounded_broadcast(new), country_key(F.col("ViewerLocationCountry")) == F.col("country_key"), "left"
                )
                written = layers.write(current.select(*FAN_EVENT_COLUMNS, "LocationData"), dataset)
                published[dataset] = [file for file in files if file not in stale] + written.files
            layers.publish(published)
        return listed.drop("_file")
    finally:
        layers.remove_unused()


def refresh_enriched_layer(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Enrich the typed events with all country files but the last, then let that one land;
    return the events whose location it changed."""
    layers = Layers(spark, out_root or scratch_path(spark, "refresh"))
    rows = parsed_country_rows(spark, source_dir)
    last = tables.country_lines(spark, source_dir).agg(F.max("file_name")).first()[0]
    write_enriched_layer(layers, cleaned_events(spark, source_dir), lookup_unique_keys(rows.where(F.col("file_name") != last)))
    return refresh_locations(layers, lookup_unique_keys(rows))
