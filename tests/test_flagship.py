"""The flagship enrichment and the open-schema run, row for row against Python rules."""

from __future__ import annotations

import json
from collections import Counter

from paddock.plans import enrichment, jobs
from tests import bruteforce as bf


def _lookup(spark, source_dir):
    rows = spark.read.parquet(f"{source_dir}/country_lines.parquet").collect()
    lookup = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        fields = bf.csv_fields(r.line or "")
        if r.line_no != 1 and len(fields) == 11:
            lookup[bf.country_key(fields[0])] = {
                "Country": fields[0],
                "Capital": fields[1],
                "Continent": fields[8],
                "Main Official Language": fields[9],
                "Currency": fields[10],
            }
    return lookup


def _as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def test_enrich_fan_lines_row_for_row(spark, small_dir):
    lookup = _lookup(spark, small_dir)
    expected = Counter()
    for r in spark.read.parquet(f"{small_dir}/fan_lines.parquet").collect():
        outcome, _, value = bf.classify(r.line)
        if outcome != "object":
            continue
        record = bf.typed(value)
        record["RaceID"] = bf.norm_race(record["RaceID"])
        if bf.excluded(record["DeviceType"]):
            continue
        record["LocationData"] = lookup.get(bf.country_key(record["ViewerLocationCountry"]))
        expected[json.dumps(record, sort_keys=True)] += 1
    got = Counter(
        json.dumps(r.asDict(recursive=True), sort_keys=True) for r in enrichment.enrich_fan_lines(spark, small_dir).collect()
    )
    assert got == expected


def test_open_schema_row_for_row(spark, small_dir):
    lookup = _lookup(spark, small_dir)
    expected = Counter()
    for r in spark.read.parquet(f"{small_dir}/fan_lines.parquet").collect():
        outcome, text, _ = bf.classify(r.line)
        if outcome != "object":
            continue
        record = json.loads(text)
        record["RaceID"] = bf.norm_race(_as_text(record.get("RaceID")))
        if bf.excluded(_as_text(record.get("DeviceType"))):
            continue
        record["LocationData"] = lookup.get(bf.country_key(_as_text(record.get("ViewerLocationCountry"))))
        expected[json.dumps(record, sort_keys=True)] += 1
    got = Counter(
        json.dumps(json.loads(r.record), sort_keys=True) for r in jobs.enrich_open_schema(spark, small_dir).collect()
    )
    assert got == expected
