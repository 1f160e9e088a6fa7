"""Delivered files replace their own records only, and merging files changes no record."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.operators import ingest
from paddock.operators.clean import clean_events
from paddock.plans import deliveries, jobs
from paddock.plans.inputs import country_lookup
from paddock.plans.upkeep import EVENT_DATASETS
from paddock.sources import tables
from paddock.sources.layers import Layers


def _contents(layers):
    return {name: Counter(r.line for r in layers.lines(jobs.dataset_path(name)).collect()) for name in EVENT_DATASETS}


def test_files_replace_themselves_until_merged(spark, small_dir):
    lines, lookup = tables.fan_lines(spark, small_dir), country_lookup(spark, small_dir)
    layers, expected = (Layers(spark, tempfile.mkdtemp(prefix="paddock-test-")) for _ in range(2))
    jobs.run_selected_stages(spark, lines, tables.country_lines(spark, small_dir), expected.root, layers=expected)
    whole = _contents(expected)
    deliveries.deliver_files(layers, lines, lookup)
    assert _contents(layers) == whole
    one = lines.where(F.col("file_name") == lines.agg(F.min("file_name")).first()[0])
    # Made up for the test: the file comes again without any valid line, then as it was.
    deliveries.deliver_files(layers, one.withColumn("line", F.lit("{")), lookup)
    lost = whole["raw_events"] - _contents(layers)["raw_events"]
    assert 0 < sum(lost.values()) <= one.count()
    deliveries.deliver_files(layers, one, lookup)
    assert _contents(layers) == whole

    events = ingest.classify_event_lines(lines)
    cleaned = clean_events(ingest.event_records(events, keep_position=True))
    adding = {name: cleaned for name in EVENT_DATASETS} | {"raw_events": ingest.valid_event_lines(events)}
    numbers = deliveries.compact(layers)
    assert _contents(layers) == whole
    for name, n in numbers.items():
        assert n["rows"] == sum(whole[name].values())
        assert n["files_before"] >= adding[name].select("file_name").distinct().count() > n["files_after"] == 1
    files = layers.files()
    assert all(n["files_before"] == n["files_after"] == 1 for n in deliveries.compact(layers).values()) and layers.files() == files
    # Records of merged files can't be replaced any more; those of new files still arrive.
    with pytest.raises(ValueError):
        deliveries.deliver_files(layers, one, lookup)
    deliveries.deliver_files(layers, one.withColumn("file_name", F.lit("made up.json")), lookup)
    assert sum(_contents(layers)["raw_events"].values()) == sum(whole["raw_events"].values()) + sum(lost.values())
