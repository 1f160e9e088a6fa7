"""Changes to written layers equal runs without the change, and repeating them changes nothing."""

from __future__ import annotations

import json
import gzip
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from paddock.plans import enrichment, jobs, upkeep
from paddock.schemas import ENRICHED_EVENT_SCHEMA
from paddock.sources import tables
from paddock.sources.layers import Layers
from tests import bruteforce as bf


def _new_layers(spark) -> Layers:
    return Layers(spark, tempfile.mkdtemp(prefix="paddock-test-"))


def _contents(layers):
    return {name: Counter(r.line for r in layers.lines(jobs.dataset_path(name)).collect()) for name in upkeep.EVENT_DATASETS}


def _stored_text(root):
    """Everything under the layers that could hold a record."""
    for folder, _, files in os.walk(root):
        for name in files:
            with (gzip.open if name.endswith(".gz") else open)(os.path.join(folder, name), "rb") as file:
                yield file.read()


def test_erased_fans_leave_no_trace(spark, small_dir):
    # Lines made up for the test: other spellings of the key, repeated keys, copies of a record
    # that another fan's line makes too, and a value too deep for the reader.
    own = [
        '{"FanID": " f00000003 ", "RaceID": "Cup 1"}', '{"fanid": "F00000003", "RaceID": "Cup 1"}',
        '{"FANID":"F\\u00300000003"}', '{"FanID":"x","FanID":"F00000007"}', '{"FanID":"x","fanId":"F00000007","DeviceType":"Other"}',
        '{"p":' + "[" * 1500 + "]" * 1500 + ',"FanID":"F00000007"}',
    ]
    others = [
        '{"RaceID": "Cup 1"}', '{"FanID":"F00000007","FanID":"x"}', '{"FanID":["F00000003"]}', '["F00000003"]', '"F00000003"',
        '{"p":{"FanID":"F00000003"}}', '{"FanID":"F000000031"}', '{"FanID":null,"Timestamp":"F00000003"}',
    ]
    lines = tables.fan_lines(spark, small_dir).select("file_name", "line_no", "line")
    added = lambda texts: spark.createDataFrame([("made-up", i, t) for i, t in enumerate(texts)], lines.schema)

    def erased(line):
        outcome, _, value = bf.classify(line)
        ids = [v for k, v in value.items() if k.lower() == "fanid"] if outcome == "object" else []
        return any(isinstance(v, str) and v.strip().upper() in upkeep.ERASED_FANS for v in ids)

    kept = [(r.file_name, r.line_no, r.line) for r in lines.collect() if not erased(r.line)]
    countries = tables.country_lines(spark, small_dir)
    layers, expected = _new_layers(spark), _new_layers(spark)
    report = jobs.run_selected_stages(spark, lines.union(added(own + others + others[:1])), countries, layers.root, layers=layers)
    jobs.run_selected_stages(
        spark, spark.createDataFrame(kept, lines.schema).union(added(others + others[:1])), countries, expected.root, layers=expected
    )
    numbers = upkeep.erase_from_layers(layers, upkeep.ERASED_FANS)
    assert _contents(layers) == _contents(expected)
    for name, n in numbers.items():
        assert n["rows_before"] == report.rows[name] == n["rows_erased"] + n["rows_after"]
        assert n["rows_after"] == sum(_contents(layers)[name].values())
    assert numbers["cleaned_events"] == numbers["enriched_events"]
    assert numbers["raw_events"]["rows_erased"] >= len(own)
    assert not any(b'"f00000003 "' in text or b" f00000003 " in text for text in _stored_text(layers.root))
    before = layers.files()
    again = upkeep.erase_from_layers(layers, upkeep.ERASED_FANS)
    assert all(n["rows_erased"] == 0 for n in again.values()) and layers.files() == before


def test_refreshed_layer_equals_a_full_run(spark, small_dir):
    root = tempfile.mkdtemp(prefix="paddock-test-")
    changed = upkeep.refresh_enriched_layer(spark, small_dir, root)
    layers = Layers(spark, root)
    row = lambda r: json.dumps(r.asDict(recursive=True), sort_keys=True)
    full = Counter(map(row, enrichment.enrich_fan_events(spark, small_dir).collect()))
    stored = layers.read(jobs.dataset_path("enriched_events"), ENRICHED_EVENT_SCHEMA)
    assert Counter(map(row, stored.collect())) == full
    rows = tables.country_lines(spark, small_dir)
    last = rows.agg(F.max("file_name")).first()[0]
    before = jobs.country_lookup_from_lines(rows.where(F.col("file_name") != last))
    old = upkeep.enrich_with_location(enrichment.clean_fan_events(spark, small_dir), before).withColumnRenamed("LocationData", "old_location")
    both = jobs.enrich_with_location(old, jobs.country_lookup_from_lines(rows)).withColumnRenamed("LocationData", "new_location")
    expected = Counter(map(row, both.where(~F.col("old_location").eqNullSafe(F.col("new_location"))).collect()))
    assert Counter(map(row, changed.collect())) == expected and expected
    files = layers.files()
    assert upkeep.refresh_locations(layers, jobs.country_lookup_from_lines(rows)).count() == 0
    assert layers.files() == files


def test_a_stopped_run_shows_nothing(spark, small_dir):
    class Stopping(Layers):
        def write(self, records, dataset):
            if dataset.endswith("enriched_events"):
                raise RuntimeError("stopped")
            return super().write(records, dataset)

    lines, countries = tables.fan_lines(spark, small_dir), tables.country_lines(spark, small_dir)
    root = tempfile.mkdtemp(prefix="paddock-test-")
    for published in (False, True):
        before = Layers(spark, root).files()
        assert bool(before) == published
        try:
            jobs.run_selected_stages(spark, lines, countries, root, layers=Stopping(spark, root))
            raise AssertionError("not stopped")
        except RuntimeError:
            pass
        assert Layers(spark, root).files() == before
        stored = {os.path.join(folder, n) for folder, _, names in os.walk(root) for n in names if n.startswith("part-")}
        named = {f.removeprefix("file://") for files in before.values() for f in files}
        assert {f for f in stored if "/_versions/" not in f} == named
        jobs.run_selected_stages(spark, lines.limit(100), countries, root)
