"""Layers that follow the delivery of event files: files that arrive again replace their records, and
the small files that arrivals leave are merged.

Here each event file has stored files of its own in every layer, so its records are replaced by
publishing other files, without reading or comparing records.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import ingest
from paddock.operators.clean import clean_events
from paddock.operators.lookup import enrich_with_location
from paddock.plans.inputs import country_lookup
from paddock.plans.jobs import dataset_path
from paddock.plans.upkeep import EVENT_DATASETS
from paddock.session import scratch_path
from paddock.sources import tables
from paddock.sources.layers import SOURCE, Layers, source_key

# The size up to which small files are merged.
FILE_BYTES = 128 << 20
# The keys of all event files delivered so far.
DELIVERED = "_delivered"


def source_of(path: str) -> str | None:
    """The key of the event file that a stored file belongs to; None if it holds records of several."""
    folder = os.path.basename(os.path.dirname(path))
    return folder.removeprefix(f"{SOURCE}=") if folder.startswith(f"{SOURCE}=") else None


def deliver_files(layers: Layers, fan_lines: DataFrame, lookup: DataFrame) -> None:
    """Land, clean and enrich whole event files; their records replace those of earlier deliveries.

    ``fan_lines`` holds all lines of each file that it names. All layers change at once; the records of
    other files stay as they are. Delivering files once more changes nothing. Once stored files have been
    merged or rewritten across event files, new files can still arrive, but earlier ones are refused.
    """
    try:
        events = layers.keep(ingest.with_records(ingest.classify_event_lines(fan_lines)), "event-lines")
        cleaned = clean_events(ingest.event_records(events, keep_position=True)).drop("line_no")
        records = {
            "raw_events": ingest.valid_event_lines(events).select("file_name", "line"),
            "cleaned_events": cleaned,
            "enriched_events": enrich_with_location(cleaned, layers.keep(lookup, "lookup")),
        }
        sources = layers.keep(events.select(source_key(F.col("file_name")).alias(SOURCE)).distinct(), "sources")
        arrived = {r[0] for r in sources.collect()}
        old = layers.files()
        known = layers.read(DELIVERED, f"{SOURCE} string")
        mixed = any(source_of(file) is None for name in EVENT_DATASETS for file in old.get(dataset_path(name), []))
        if mixed and not sources.join(known, SOURCE, "left_semi").isEmpty():
            raise ValueError("the records of files that arrive again are stored together with those of other files")
        new = sources.join(known, SOURCE, "left_anti")
        published = {DELIVERED: old.get(DELIVERED, []) + layers.write(new.coalesce(1), DELIVERED).files}
        for name in EVENT_DATASETS:
            dataset = dataset_path(name)
            kept = [file for file in old.get(dataset, []) if source_of(file) not in arrived]
            published[dataset] = kept + layers.write(records[name], dataset, by_source=True).files
        layers.publish(published)
    finally:
        layers.remove_unused()


def records_per_source(layers: Layers, name: str) -> DataFrame:
    """(source, rows) for the event files with records in a dataset, in the caller's session."""
    source = F.regexp_extract("path", f"/{SOURCE}=([^/]*)/", 1).alias(SOURCE)
    return layers.lines(dataset_path(name), layers.caller).groupBy(source).agg(F.count(F.lit(1)).alias("rows"))


def compact(layers: Layers, file_bytes: int = FILE_BYTES) -> dict[str, dict[str, int]]:
    """Merge the stored files of each event dataset into as few as its size needs at ``file_bytes`` each.

    Readers see the old files or the new ones of all datasets. A dataset that has no more files than
    that is left alone. Returns rows, files_before and files_after per dataset; files without records
    don't count. Event files whose records are merged can no longer be replaced by ``deliver_files``.
    """
    try:
        found, published = {}, {}
        for name in EVENT_DATASETS:
            dataset = dataset_path(name)
            stored = layers.lines(dataset).groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"))
            sizes = stored.agg(F.count("path").alias("files"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")).first()
            files = after = sizes["files"]
            target = math.ceil((sizes["bytes"] or 0) / file_bytes)
            if files > target:
                written = layers.write(layers.lines(dataset).select("line").coalesce(target), dataset)
                published[dataset] = written.files
                after = len(written.files)
            found[name] = {"rows": sizes["rows"] or 0, "files_before": files, "files_after": after}
        if published:
            layers.publish(published)
        return found
    finally:
        layers.remove_unused()


def compact_layers(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write all event layers file by file, merge their small files and report both numbers of files."""
    layers = Layers(spark, out_root or scratch_path(spark, "compaction"))
    deliver_files(layers, tables.fan_lines(spark, source_dir), country_lookup(spark, source_dir))
    numbers = compact(layers)
    return spark.createDataFrame(
        [(name, n["rows"], n["files_before"], n["files_after"]) for name, n in numbers.items()],
        "dataset string, rows bigint, files_before bigint, files_after bigint",
    )
