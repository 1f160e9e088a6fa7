"""Edge cases of the column functions, on small rows built here (odd rows included)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.functions.csv_lines import csv_field_count, csv_fields
from paddock.functions.json_lines import is_one_json_value, read_object, value_kind
from paddock.functions.text import country_key, device_is_excluded, norm_race, strip_ws
from paddock.functions.timestamps import is_iso_time, is_standard_time, leading_date
from paddock.plans import audits
from paddock.schemas import FAN_EVENT_SCHEMA

RACE_CASES = [
    ("Cup 25", "cup25"),
    ("league:04", "league04"),
    ("race_11", "race11"),
    ("World Cup 25", "world25"),
    ("cup25-heat2", "cup25"),
    ("2025 Cup 7", "cup7"),
    ("cup 2.5", "cup2"),
    ("cup\n9", "cup9"),
    ("Año 2025", "a2025"),
    ("Élite 3", "lite3"),
    ("cup ٢٥", "cup٢٥"),
    ("25 Cup", "25cup"),
    ("Grand-Final", "grandfinal"),
    ("12-34", "1234"),
    ("A.B #", "a.b#"),
    ("Ñ 5", "ñ5"),
    (" :_-", ""),
    (" Grand Final\t", "grandfinal"),
    ("", ""),
    (None, None),
    ("x" * 3000, "x" * 3000),
]


def _one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_norm_race(spark):
    got = _one_column(spark, [c for c, _ in RACE_CASES], norm_race)
    assert got == [e for _, e in RACE_CASES]


KEY_CASES = [
    ("  SOUTH   Africa ", "south africa"),
    ("South\tAfrica\n", "south africa"),
    (" South Africa", "south africa"),
    ("México", "méxico"),
    ("   ", ""),
    ("", ""),
    (None, ""),
    ("\x1cA\x1fB　", "a b"),
]


def test_country_key(spark):
    assert _one_column(spark, [c for c, _ in KEY_CASES], country_key) == [e for _, e in KEY_CASES]


def test_device_exclusion(spark):
    cases = {
        "Other": True,
        " Other ": True,
        "\tOther\n": True,
        " Other ": True,
        "other": False,
        "OTHER": False,
        "Others": False,
        "": False,
        None: False,
        " Mobile ": False,
    }
    assert _one_column(spark, list(cases), device_is_excluded) == list(cases.values())


def test_strip_keeps_inner_text(spark):
    assert _one_column(spark, ["﻿ x  ", " a b "], strip_ws) == ["﻿ x", "a b"]


# Lines made up for the test; several are deliberately malformed JSON.
JSON_CASES = [
    ('{"a":"x"}', True, "object"),
    ("{}", True, "object"),
    ('{"a":"1","a":"2"}', True, "object"),
    ('{"n":NaN}', True, "object"),
    ("42", True, "number"),
    ("-0.5e3", True, "number"),
    ("NaN", True, "number"),
    ("-Infinity", True, "number"),
    ("null", True, "null"),
    ("true", True, "boolean"),
    ('"s"', True, "string"),
    ('[{"a":1}]', True, "array"),
    ('{"a":"x"', False, None),
    ("{'a':'x'}", False, None),
    ('{"a":"x",}', False, None),
    ('{"n":01}', False, None),
    ('{"a":"x"} junk', False, None),
    ('{"a":1}{"a":2}', False, None),
    ('{"a":1},{"a":2}', False, None),
    ("+INF", False, None),
    ("INF", False, None),
    ('{"a": {"b": 1,}}', False, None),
    ('{"a": [1 2]}', False, None),
    ('"tab\there"', False, None),
    ('{"a":+INF}', False, None),
    ("[1,-INF]", False, None),
    ('{"a":[+Infinity]}', False, None),
    ('{"a":-Infinity,"b":"INFO +Infinity INF"}', True, "object"),
    ('{"a":"say \\"INF\\"","b":1e+5}', True, "object"),
]


def test_json_validity_and_kind(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in JSON_CASES], "t string")
    rows = df.select(is_one_json_value(F.col("t")).alias("ok"), value_kind(F.col("t")).alias("kind")).collect()
    for (text, ok, kind), row in zip(JSON_CASES, rows):
        assert row["ok"] == ok, text
        if ok:
            assert row["kind"] == kind, text


def test_typed_object_fields(spark):
    # Event objects made up for the test.
    texts = [
        '{"FanID":"F1","RaceID":7,"EngagementMetric_secondswatched":"300","PredictionClicked":"true"}',
        '{"fanid":"x","RaceID":"a","RaceID":"b","EngagementMetric_secondswatched":12.5,"MerchandisingClicked":false}',
        '{"FanID":null,"EngagementMetric_secondswatched":NaN,"PredictionClicked":true,"x":{"y":[1]}}',
        '{"EngagementMetric_secondswatched":3000000000,"ViewerLocationCountry":true}',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = [r["r"] for r in df.select(read_object(F.col("t"), FAN_EVENT_SCHEMA).alias("r")).collect()]
    assert (rows[0].FanID, rows[0].RaceID, rows[0].EngagementMetric_secondswatched, rows[0].PredictionClicked) == (
        "F1", "7", None, None,
    )
    assert (rows[1].FanID, rows[1].RaceID, rows[1].EngagementMetric_secondswatched, rows[1].MerchandisingClicked) == (
        None, "b", None, False,
    )
    assert (rows[2].FanID, rows[2].EngagementMetric_secondswatched, rows[2].PredictionClicked) == (None, None, True)
    assert (rows[3].EngagementMetric_secondswatched, rows[3].ViewerLocationCountry) == (3000000000, "true")


CSV_CASES = [
    ("a,b", 2, ["a", "b"]),
    ("a,b,c,d", 4, ["a", "b", "c", "d"]),
    ("a,b,c,", 4, ["a", "b", "c", ""]),
    ("", 0, []),
    ("   ", 1, ["   "]),
    ("a,,c", 3, ["a", "", "c"]),
    ('a,"",c', 3, ["a", "", "c"]),
    ('"x, y",b,c', 3, ["x, y", "b", "c"]),
    ('"x ""q"" y",b,c', 3, ['x "q" y', "b", "c"]),
    ("a, b ,c", 3, ["a", " b ", "c"]),
    ('"b"x,c', 2, ["bx", "c"]),
    ('a"b,c', 2, ['a"b', "c"]),
    ('"open, never closed', 1, ["open, never closed"]),
]


def test_csv_split(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CSV_CASES], "t string")
    rows = df.select(csv_field_count(F.col("t")).alias("n"), csv_fields(F.col("t")).alias("f")).collect()
    for (text, n, fields), row in zip(CSV_CASES, rows):
        assert row["n"] == n, text
        assert list(row["f"]) == fields, text


@pytest.mark.parametrize(
    "text,standard,iso,date",
    [
        ("2026-03-15 17:51:42", True, False, "2026-03-15"),
        ("2026-02-30 10:00:00", False, False, None),
        ("2026-03-15 24:00:00", False, False, "2026-03-15"),
        ("2026-03-15T17:51:42Z", False, True, "2026-03-15"),
        ("2026-03-15T17:51:42", False, True, "2026-03-15"),
        ("2026-03-15 17:51:42.123456", False, True, "2026-03-15"),
        ("2026-03-15 17:51:42.1234567", False, False, "2026-03-15"),
        ("15/03/2026 17:51", False, False, None),
        ("not recorded", False, False, None),
        ("", False, False, None),
        (None, False, False, None),
    ],
)
def test_timestamps(spark, text, standard, iso, date):
    row = (
        spark.createDataFrame([(text,)], "t string")
        .select(
            is_standard_time("t").alias("s"),
            is_iso_time("t").alias("i"),
            leading_date("t").cast("string").alias("d"),
        )
        .first()
    )
    assert (bool(row["s"]), bool(row["i"]), row["d"]) == (standard, iso, date)


def test_event_time_ends_with_its_text(spark):
    # Made-up times: a trailing line break is not part of the standard form.
    rows = [("2026-03-15 17:51:42",), ("2026-03-15 17:51:42\n",)]
    got = spark.createDataFrame(rows, "t string").select(is_standard_time("t").alias("ok")).collect()
    assert [r.ok for r in got] == [True, False]


def test_long_number_is_json(spark):
    text = '{"n": ' + "7" * 1200 + "}"
    assert spark.createDataFrame([(text,)], "t string").select(is_one_json_value(F.col("t")).alias("ok")).first().ok


def test_null_profile_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], FAN_EVENT_SCHEMA).write.parquet(str(tmp_path / "fan_events.parquet"))
    rows = audits.null_profile(spark, str(tmp_path)).collect()
    assert sorted(r.column_name for r in rows) == sorted(FAN_EVENT_SCHEMA.names)
    assert all(tuple(r)[1:] == (0, 0, 0, 0, 0) for r in rows)


def test_values_nested_beyond_the_reader(spark):
    from paddock.operators import ingest

    def nest(depth, inner=""):
        return "[" * depth + inner + "]" * depth

    # Lines made up for the test: (line, whether it is one JSON value).
    lines = [
        (nest(999), True), (nest(1000), True), (nest(1100), True), (nest(100_000), True), (nest(1100)[:-1], False),
        (nest(100_000) + "]", False), (nest(1500) + " x", False), (nest(1500, "1 2"), False),
        (nest(1500) + "," + nest(2), False), (nest(1500) + ',"b":' + nest(2), False),
        ('{"a":' + nest(1500) + '},{"b":1}', False), ("{'a':" + nest(1500) + "}", False), ('["' + "[" * 3000 + '"]', True),
        ('{"FanID":"F1","p":' + '{"a":' * 50_000 + "1" + "}" * 50_000 + ',"PredictionClicked":true}', True),
        ('{"FanID":"F1","MerchandisingClicked":' + nest(5000) + ',"PredictionClicked":true}', True),
    ]
    table = spark.createDataFrame([("f", i, t) for i, (t, _) in enumerate(lines)], "file_name string, line_no long, line string")
    found = ingest.with_records(ingest.classify_event_lines(table)).orderBy("line_no").collect()
    assert [r.outcome != ingest.OUTCOME_INVALID for r in found] == [valid for _, valid in lines]
    assert all((r.record.FanID, r.record.PredictionClicked) == ("F1", True) for r in found[-2:])
