"""Line ingestion, quarantine and counters against the plain-Python rules."""

from __future__ import annotations

import json
from collections import Counter

from paddock.operators import ingest
from paddock.plans import enrichment, landing
from tests import bruteforce as bf
from tests.compare import assert_same, spark_rows


def _lines(spark, source_dir, table):
    return spark.read.parquet(f"{source_dir}/{table}.parquet").collect()


def test_line_outcomes_and_records(spark, small_dir):
    raw = _lines(spark, small_dir, "fan_lines")
    expected_valid, expected_invalid, expected_non_object, expected_records = Counter(), Counter(), Counter(), Counter()
    for r in raw:
        outcome, text, value = bf.classify(r.line)
        if outcome in ("object", "non_object"):
            expected_valid[(r.file_name, r.line_no)] += 1
        if outcome == "invalid":
            expected_invalid[(r.file_name, r.line_no, r.line)] += 1
        if outcome == "non_object":
            expected_non_object[(r.file_name, r.line_no, text, bf.kind(value))] += 1
        if outcome == "object":
            t = bf.typed(value)
            expected_records[(r.file_name, r.line_no, *t.values())] += 1

    valid = landing.land_raw_events(spark, small_dir).collect()
    assert Counter((r.file_name, r.line_no) for r in valid) == expected_valid
    source = {(r.file_name, r.line_no): bf.classify(r.line)[1] for r in raw}
    for r in valid:
        kept, original = (json.loads(t, parse_constant=str) for t in (r.line, source[r.file_name, r.line_no]))
        assert kept == original
    _, invalid = spark_rows(landing.quarantine_bad_json_lines(spark, small_dir))
    assert_same(invalid, expected_invalid)
    _, non_object = spark_rows(landing.quarantine_non_object_lines(spark, small_dir))
    assert_same(non_object, expected_non_object)
    _, records = spark_rows(landing.parse_fan_lines(spark, small_dir))
    assert_same(records, expected_records)


def test_counters_and_cleaned_lines(spark, small_dir):
    raw = _lines(spark, small_dir, "fan_lines")
    outcomes = Counter()
    cleaned = Counter()
    device_other = 0
    for r in raw:
        outcome, _, value = bf.classify(r.line)
        outcomes[outcome] += 1
        if outcome == "object":
            t = bf.typed(value)
            t["RaceID"] = bf.norm_race(t["RaceID"])
            if bf.excluded(t["DeviceType"]):
                device_other += 1
            else:
                cleaned[tuple(t.values())] += 1
    bad_csv = sum(
        1
        for r in _lines(spark, small_dir, "country_lines")
        if r.line_no != 1 and len(bf.csv_fields(r.line or "")) != 11
    )
    row = landing.quality_counters(spark, small_dir).first()
    assert row.lines == len(raw)
    assert (row.blank_lines, row.invalid_json, row.non_object) == (
        outcomes["blank"],
        outcomes["invalid"],
        outcomes["non_object"],
    )
    assert row.device_other == device_other
    assert row.bad_row_len == bad_csv
    assert row.lines == row.blank_lines + row.invalid_json + row.non_object + outcomes["object"]
    _, got = spark_rows(enrichment.clean_fan_lines(spark, small_dir))
    assert_same(got, cleaned)


def test_enriched_lines_keep_every_event(spark, small_dir):
    cleaned = enrichment.clean_fan_lines(spark, small_dir).count()
    enriched = enrichment.enrich_fan_lines(spark, small_dir)
    assert enriched.count() == cleaned
    assert enriched.columns[-1] == "LocationData"


def test_country_rows_match_python_csv(spark, small_dir):
    expected = Counter()
    for r in _lines(spark, small_dir, "country_lines"):
        fields = bf.csv_fields(r.line or "")
        if r.line_no != 1 and len(fields) == 11:
            expected[(r.file_name, r.line_no, *fields)] += 1
    _, got = spark_rows(landing.parse_country_lines(spark, small_dir))
    assert_same(got, expected)


def test_schema_drift_keys(spark, small_dir):
    expected = Counter()
    for r in _lines(spark, small_dir, "fan_lines"):
        outcome, text, _ = bf.classify(r.line)
        if outcome == "object":
            keys = set(json.loads(text, object_pairs_hook=lambda pairs: [k for k, _ in pairs], parse_constant=lambda c: c))
            for key in keys:
                expected[key] += 1
    got = {r.key_name: (r.lines, r.known) for r in landing.schema_drift_keys(spark, small_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(expected)
    assert got["FanID"][1] is True


def test_layer_reconciliation_laws_hold(spark, small_dir):
    rows = landing.layer_reconciliation(spark, small_dir).collect()
    assert len(rows) == 4
    assert all(r.holds for r in rows), rows
    counters = landing.quality_counters(spark, small_dir).first()
    assert rows[0].left == counters.lines


def _standard(ts):
    import datetime as dt
    import re as _re

    if not isinstance(ts, str) or not _re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", ts):
        return None
    try:
        return dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_file_landing_audit(spark, small_dir):
    expected = {}
    for r in _lines(spark, small_dir, "fan_lines"):
        outcome, _, value = bf.classify(r.line)
        row = expected.setdefault(r.file_name, {"lines": 0, "blank": 0, "invalid": 0, "non_object": 0, "objects": 0, "times": []})
        row["lines"] += 1
        row["objects" if outcome == "object" else outcome] += 1
        if outcome == "object":
            ts = bf.typed(value)["Timestamp"]
            if _standard(ts):
                row["times"].append(ts)
    got = {r.file_name: r for r in landing.file_landing_audit(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for name, e in expected.items():
        g = got[name]
        assert (g.lines, g.blank, g.invalid, g.non_object, g.objects) == (
            e["lines"], e["blank"], e["invalid"], e["non_object"], e["objects"]
        )
        assert (g.min_event_time, g.max_event_time) == (
            (min(e["times"]), max(e["times"])) if e["times"] else (None, None)
        )


def test_late_lines_by_race(spark, small_dir):
    expected = {}
    for r in _lines(spark, small_dir, "fan_lines"):
        outcome, _, value = bf.classify(r.line)
        if outcome != "object":
            continue
        t = bf.typed(value)
        event_time = _standard(t["Timestamp"])
        if event_time is None:
            continue
        lag = int((r.file_time - event_time).total_seconds())
        row = expected.setdefault(bf.norm_race(t["RaceID"]), [0, None, 0])
        row[0] += 1
        row[1] = lag if row[1] is None else max(row[1], lag)
        row[2] += lag > 3600
    got = {r.race: [r.records, r.max_lag_seconds, r.late_records] for r in landing.late_lines_by_race(spark, small_dir).collect()}
    assert got == expected


def test_watermark_drops_by_race(spark, small_dir):
    timed = []
    for r in _lines(spark, small_dir, "fan_lines"):
        outcome, _, value = bf.classify(r.line)
        if outcome != "object":
            continue
        t = bf.typed(value)
        event_time = _standard(t["Timestamp"])
        if event_time is not None:
            timed.append((bf.norm_race(t["RaceID"]), event_time, r.file_time))
    latest = {}
    for _, event_time, arrival in timed:
        latest[arrival] = max(latest.get(arrival, event_time), event_time)
    watermark, running = {}, None
    for arrival in sorted(latest):
        watermark[arrival] = None if running is None else running.timestamp() - 3600
        running = latest[arrival] if running is None else max(running, latest[arrival])
    expected = {}
    for race, event_time, arrival in timed:
        row = expected.setdefault(race, [0, 0])
        row[0] += 1
        mark = watermark[arrival]
        row[1] += mark is not None and event_time.timestamp() < mark
    got = {r.race: [r.records, r.dropped] for r in landing.watermark_drops_by_race(spark, small_dir).collect()}
    assert got == expected
    assert sum(v[1] for v in expected.values()) > 0


def test_last_of_repeated_keys_counts(spark):
    # Lines made up for the test.
    lines = [
        '{"EngagementMetric_secondswatched":5,"EngagementMetric_secondswatched":"x"}',
        '{"EngagementMetric_secondswatched":"x","EngagementMetric_secondswatched":6}',
        '{"PredictionClicked":true,"PredictionClicked":1,"MerchandisingClicked":null,"MerchandisingClicked":false}',
        '{"EngagementMetric_secondswatched":5.0,"FanID":7}',
        '{"EngagementMetric_secondswatched":9223372036854775808}',
        '{"EngagementMetric_secondswatched":NaN,"PredictionClicked":true}',
    ]
    table = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    records = ingest.event_records(ingest.classify_event_lines(table), keep_position=True).orderBy("line_no").collect()
    found = [(r.FanID, r.EngagementMetric_secondswatched, r.PredictionClicked, r.MerchandisingClicked) for r in records]
    assert found == [
        (None, None, None, None),
        (None, 6, None, None),
        (None, None, None, False),
        ("7", None, None, None),
        (None, None, None, None),
        (None, None, True, None),
    ]


def test_watermark_drops_parse_the_lines_once(spark, small_dir):
    # The report reads the written times alone; no plan of it holds the lines, to parse or to broadcast.
    read = landing.watermark_drops_by_race(spark, small_dir).inputFiles()
    assert read and not [path for path in read if "fan_lines" in path]
