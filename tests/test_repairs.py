"""Repairs of invalid event lines against a version with Python's JSON reader."""

from __future__ import annotations

import json
import re

from paddock.plans import jobs, repairs

# Corrupted lines made up for the test, with what is recovered.
CASES = {
    '{"a":{"b":1}': ("brace", ['{"a":{"b":1}}']),
    '{"a":"x,}", "b":[1,2 , ],}': ("comma", ['{"a":"x,}", "b":[1,2  ]}']),
    '{"a":007,"b":-00.5,"c":"007","d":1e007,"e":[000]}': ("zero", ['{"a":7,"b":-0.5,"c":"007","d":1e007,"e":[0]}']),
    "{'a':'b'}": ("quote", ['{"a":"b"}']),
    '{"a":"}{"} , {"b":[{},{}]}{"c":1}': ("split", ['{"a":"}{"}', '{"b":[{},{}]}', '{"c":1}']),
    '{"a":1},,{"b":2}': None,
    '{"a":1},{"b":}': None,
    '{"a":1},{"b":2},': None,
    '[{"a":1}': None,
    '{"a":1,,}': None,
    '{"a":01,}': None,
    "{'a':\"b\"}": None,
    '{"a":1} x {"b":2}': None,
    '{"a":"' : None,
    "x" * 100_000: None,
    '{"a":' * 1100 + "1" + "}" * 1099: ("brace", ['{"a":' * 1100 + "1" + "}" * 1100]),
}


def test_first_repair_that_works_counts(spark):
    lines = spark.createDataFrame([("f", i, f"﻿ {line}\t") for i, line in enumerate(CASES)], "file_name string, line_no long, line string")
    got = {r.line_no: r.found and (r.found.repair, r.found.lines) for r in repairs.repair_lines(lines).collect()}
    assert [got[i] for i in range(len(CASES))] == list(CASES.values())


def test_repaired_lines_can_be_read_by_the_next_run(spark, small_dir, tmp_path):
    rows = repairs.repair_bad_json_lines(spark, small_dir, str(tmp_path)).collect()
    invalid = {(r.file_name, r.line_no) for r in jobs.land_bad_lines(spark, small_dir).collect()}
    assert rows and {(r.file_name, r.line_no) for r in rows} <= invalid
    assert all(isinstance(json.loads(r.line), dict) and r.line == r.line.strip() for r in rows)
    layers = repairs.Layers(spark, str(tmp_path))
    assert sorted(r.line for r in layers.lines(repairs.REPAIRED).collect()) == sorted(re.sub("[\r\n]", " ", r.line) for r in rows)
    assert layers.lines(repairs.UNREPAIRED).count() == len(invalid) - len({(r.file_name, r.line_no) for r in rows})
