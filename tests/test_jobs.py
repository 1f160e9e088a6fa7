"""Jobs that write layers: stage selection, round trips, partitions, merges, landing."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.operators import ingest
from paddock.plans import dimension, enrichment, jobs, landing
from paddock.sources import tables
from paddock.sources.layers import Layers
from tests import bruteforce as bf


def _new_dir() -> str:
    return tempfile.mkdtemp(prefix="paddock-test-")


@pytest.mark.parametrize("stages", [(), ("raw",), ("clean",), ("enrich",), ("raw", "enrich")])
def test_stage_selection(spark, small_dir, stages):
    out = _new_dir()
    report = jobs.run_selected_stages(
        spark, tables.fan_lines(spark, small_dir), tables.country_lines(spark, small_dir), out, stages
    )
    selected = set(stages) or {"raw", "clean", "enrich"}
    expected = {name for name, layer in jobs.DATASET_LAYERS.items() if layer in selected}
    assert set(report.rows) == expected
    for layer in ("raw", "clean", "enrich"):
        assert os.path.exists(os.path.join(out, layer)) == (layer in selected)
    counters = landing.quality_counters(spark, small_dir).first()
    assert report.counters["invalid_json"] == counters.invalid_json
    assert report.counters["bad_row_len"] == counters.bad_row_len
    if "enrich" in selected:
        assert report.rows["enriched_events"] == enrichment.clean_fan_lines(spark, small_dir).count()
    assert not [name for name in os.listdir(out) if name.startswith("_working")]
    for dataset, rows in report.rows.items():
        assert spark.read.text(report.paths[dataset]).count() == rows
    if "raw" in selected:
        written = spark.read.text(report.paths["raw_events"]).count()
        assert written == report.rows["raw_events"] == landing.land_raw_events(spark, small_dir).count()


def test_jsonl_roundtrip_is_exact(spark, small_dir):
    original = Counter(tuple(r) for r in tables.fan_events(spark, small_dir).collect())
    back = Counter(tuple(r) for r in jobs.jsonl_roundtrip(spark, small_dir, os.path.join(_new_dir(), "j")).collect())
    assert back == original


def test_events_to_json_parse_back(spark, small_dir):
    events = tables.fan_events(spark, small_dir)
    texts = [r.json for r in jobs.fan_events_to_json(spark, small_dir).collect()]
    parsed = Counter(tuple(json.loads(t).values()) for t in texts)
    assert parsed == Counter(tuple(r) for r in events.collect())
    assert all(list(json.loads(t).keys()) == events.columns for t in texts[:50])


def test_partitioned_rewrite_replaces_only_present_partitions(spark, small_dir):
    path = os.path.join(_new_dir(), "table")
    enriched = enrichment.enrich_fan_events(spark, small_dir)
    jobs.write_partitioned_enriched(enriched, path)
    total = enriched.count()
    back = jobs.read_partitioned_enriched(spark, path)
    assert back.count() == total
    one_race = back.where(F.col("race") != jobs.NO_RACE).select("race").first().race
    subset = enriched.where(F.col("RaceID") == one_race)
    jobs.write_partitioned_enriched(subset, path)
    assert jobs.read_partitioned_enriched(spark, path).count() == total
    assert jobs.read_partitioned_enriched(spark, path, race=one_race).count() == subset.count()


def test_open_schema_keeps_every_key(spark, small_dir):
    records = [json.loads(r.record, parse_constant=float) for r in jobs.enrich_open_schema(spark, small_dir).collect()]
    assert len(records) == enrichment.clean_fan_lines(spark, small_dir).count()
    expected_keys = Counter()
    for r in spark.read.parquet(f"{small_dir}/fan_lines.parquet").collect():
        outcome, text, value = bf.classify(r.line)
        if outcome == "object" and not bf.excluded(
            value.get("DeviceType") if isinstance(value.get("DeviceType"), str) else None
        ):
            keys = list(value.keys())
            for k in ("RaceID", "LocationData"):
                if k not in keys:
                    keys.append(k)
            expected_keys[tuple(keys)] += 1
    assert Counter(tuple(r.keys()) for r in records) == expected_keys


def test_lookup_merge_is_idempotent(spark, small_dir):
    table = os.path.join(_new_dir(), "lookup")
    result = dimension.upsert_country_lookup(spark, small_dir, table)
    expected = Counter(tuple(r) for r in enrichment.lookup_unique_keys(spark, small_dir).collect())
    assert Counter(tuple(r) for r in result.collect()) == expected
    versions = dimension.committed_versions(spark, table)
    last, before = versions[-1], versions[-2]
    same = lambda v: Counter(tuple(r) for r in spark.read.parquet(os.path.join(table, f"version={v}")).collect())
    assert same(last) == same(before)


def test_incremental_landing_survives_a_failed_run(spark, small_dir):
    layer = os.path.join(_new_dir(), "raw")
    lines = tables.fan_lines(spark, small_dir)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    jobs.land_new_files(spark, first, layer)
    # A run that wrote its data but failed before committing its log entry.
    orphan = ingest.valid_event_lines(ingest.classify_event_lines(lines))
    orphan.write.parquet(os.path.join(layer, "batch=uncommitted"))
    jobs.land_new_files(spark, lines, layer)
    jobs.land_new_files(spark, lines, layer)
    landed = Counter((r.file_name, r.line_no, r.line) for r in jobs.read_landed(spark, layer).collect())
    expected = Counter((r.file_name, r.line_no, r.line) for r in landing.land_raw_events(spark, small_dir).collect())
    assert landed == expected


def test_incremental_query_equals_full_landing(spark, small_dir):
    got = Counter(tuple(r) for r in jobs.incremental_raw_landing(spark, small_dir, runs=3, layer_dir=os.path.join(_new_dir(), "r")).collect())
    expected = Counter(tuple(r) for r in landing.land_raw_events(spark, small_dir).collect())
    assert got == expected


def test_raw_stage_quarantines_and_reports(spark, small_dir):
    out = _new_dir()
    report = jobs.run_selected_stages(
        spark, tables.fan_lines(spark, small_dir), tables.country_lines(spark, small_dir), out, ("raw",)
    )
    bad = spark.read.json(os.path.join(out, "quarantine", "bad_json_lines"))
    assert bad.count() == report.counters["invalid_json"]
    expected = {(r.file_name, r.line_no, r.line) for r in landing.quarantine_bad_json_lines(spark, small_dir).collect()}
    assert {(r.file_name, r.line_no, r.line) for r in bad.collect()} == expected
    assert spark.read.json(os.path.join(out, "quarantine", "bad_csv_rows")).count() == report.counters["bad_row_len"]
    counters = spark.read.json(report.paths["_report/counters"]).first().asDict()
    assert counters == report.counters


def test_typed_layers(spark, small_dir):
    counts = jobs.write_typed_layers(
        spark, tables.fan_events(spark, small_dir), tables.country_lines(spark, small_dir), _new_dir()
    )
    cleaned = enrichment.clean_fan_events(spark, small_dir).count()
    assert counts["cleaned_events"] == counts["enriched_events"] == cleaned
    assert counts["device_other"] == tables.fan_events(spark, small_dir).count() - cleaned


def test_uncommitted_lookup_version_is_ignored(spark, small_dir):
    table = os.path.join(_new_dir(), "lookup")
    rows = enrichment.lookup_unique_keys(spark, small_dir)
    dimension.upsert_country_lookup(spark, small_dir, table)
    committed = dimension.committed_versions(spark, table)
    # A merge that died before its commit marker: data files but no _SUCCESS.
    broken = os.path.join(table, f"version={committed[-1] + 1}")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    assert dimension.committed_versions(spark, table) == committed
    current = Counter(tuple(r) for r in dimension.read_lookup_table(spark, table).collect())
    assert current == Counter(tuple(r) for r in rows.collect())


def test_enriched_layer_writes_explicit_nulls(spark, small_dir):
    out = _new_dir()
    report = jobs.run_selected_stages(
        spark, tables.fan_lines(spark, small_dir), tables.country_lines(spark, small_dir), out, ("enrich",)
    )
    texts = [r.value for r in spark.read.text(report.paths["enriched_events"]).collect()]
    assert len(texts) == report.rows["enriched_events"]
    parsed = [json.loads(t) for t in texts]
    assert all(list(p)[-1] == "LocationData" and len(p) == 9 for p in parsed)
    misses = sum(1 for t in texts if '"LocationData":null' in t)
    assert misses == sum(1 for p in parsed if p["LocationData"] is None) > 0


def test_landing_jobs_return_what_they_write(spark, small_dir):
    rows = lambda df: Counter(json.dumps(r.asDict(recursive=True), sort_keys=True) for r in df.collect())
    for job, expected in (
        (jobs.land_cleaned_lines, enrichment.clean_fan_lines),
        (jobs.land_enriched_lines, enrichment.enrich_fan_lines),
        (jobs.land_bad_lines, landing.quarantine_bad_json_lines),
        (jobs.land_raw_countries, landing.land_raw_countries),
        (jobs.land_cleaned_events, enrichment.clean_fan_events),
        (jobs.land_enriched_events, enrichment.enrich_fan_events),
    ):
        out = os.path.join(_new_dir(), "layers")
        assert rows(job(spark, small_dir, out)) == rows(expected(spark, small_dir))
        assert any(name.startswith("part-") for _, _, names in os.walk(out) for name in names)


def test_open_schema_layers_are_independent(spark, small_dir):
    layers = {}
    for r in jobs.stored_open_schema_layers(spark, small_dir).collect():
        layers.setdefault(r.layer, Counter())[json.dumps(json.loads(r.record, parse_constant=str))] += 1
    expected = {"raw": Counter(), "cleaned": Counter()}
    for r in tables.fan_lines(spark, small_dir).collect():
        outcome, text, value = bf.classify(r.line)
        if outcome in ("object", "non_object"):
            value = json.loads(text, parse_constant=str)
            expected["raw"][json.dumps(value)] += 1
        if outcome == "object" and not bf.excluded(value.get("DeviceType") if isinstance(value.get("DeviceType"), str) else None):
            race = value.get("RaceID")
            value["RaceID"] = bf.norm_race(race if race is None or isinstance(race, str) else json.dumps(race))
            expected["cleaned"][json.dumps(value)] += 1
    assert layers["raw"] == expected["raw"]
    # Nested keys are sorted when records are rewritten, so records are compared by sorted text.
    ordered = lambda found: Counter({k: n for k, n in Counter(json.dumps(json.loads(t), sort_keys=True) for t in found.elements()).items()})
    assert ordered(layers["cleaned"]) == ordered(expected["cleaned"])
    assert sum(layers["enriched"].values()) == sum(layers["cleaned"].values())


def test_deep_objects_keep_their_keys(spark):
    deep = "[" * 1500 + "]" * 1500
    # Lines made up for the test.
    lines = ['{"p":' + deep + ',"RaceID":"Cup 07"}', '{"DeviceType":" Other ","p":' + deep + "}"]
    table = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    lookup = spark.createDataFrame([("", "Nowhere", "", "", "", "")], "country_key string, Country string, Capital string, Continent string, main_official_language string, Currency string")
    raw, cleaned, enriched = jobs.open_schema_layers(ingest.classify_event_lines(table), lookup)
    assert [r.record for r in raw.collect()] == lines
    assert [r.record for r in cleaned.collect()] == ['{"p":' + deep + ',"RaceID":"Cup 07","RaceID":"cup07"}']
    (record,) = [r.record for r in enriched.collect()]
    assert record.startswith('{"p":' + deep) and '"LocationData":{' in record and record.endswith('"}}')


def test_open_layers_share_one_reading_of_the_objects(spark):
    # Lines made up for the test.
    lines = ['{"a":1,"LocationData":7,"RaceID":"Cup 7","a":2}', '{"a":NaN,"ViewerLocationCountry":" nowhere"}']
    table = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    lookup = spark.createDataFrame([("nowhere", "Nowhere", "", "", "", "")], "country_key string, Country string, Capital string, Continent string, main_official_language string, Currency string")
    kept = []
    _, cleaned, enriched = jobs.open_schema_layers(ingest.classify_event_lines(table), lookup, lambda records: kept.append(records) or records)
    assert len(kept) == 1
    assert [r.record for r in cleaned.collect()] == [
        '{"a":2,"LocationData":7,"RaceID":"cup7"}',
        '{"a":NaN,"ViewerLocationCountry":" nowhere","RaceID":null}',
    ]
    first, second = [r.record for r in enriched.collect()]
    assert first == '{"a":2,"LocationData":null,"RaceID":"cup7"}'
    assert second.startswith('{"a":NaN,"ViewerLocationCountry":" nowhere","RaceID":null,"LocationData":{') and '"Country":"Nowhere"' in second


def test_layers_store_records_compressed(spark, small_dir):
    layers = Layers(spark, _new_dir())
    lines, countries = tables.fan_lines(spark, small_dir), tables.country_lines(spark, small_dir)
    jobs.run_selected_stages(spark, lines, countries, layers.root, layers=layers)
    for name in ("raw_events", "cleaned_events", "enriched_events"):
        stored = layers.lines(jobs.dataset_path(name))
        size = stored.select("path", "bytes").distinct().agg(F.sum("bytes")).first()[0]
        assert 0 < size * 4 < stored.agg(F.sum(F.octet_length("line"))).first()[0]
