"""Raw text files read into (file_name, line_no, line) rows, across file splits."""

from __future__ import annotations

import os
import tempfile

from paddock.operators import ingest
from paddock.sources.text_files import read_text_lines, skip_first_line


def _write(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="\n") as fh:
        fh.write("\n".join(lines) + "\n")


def test_line_numbers_survive_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="paddock-lines-")
    # Event lines made up for the test, some malformed on purpose.
    big = [f'{{"FanID": "F{i:08d}", "RaceID": "Cup {i % 7}"}}' for i in range(1, 3001)]
    big[10] = '{"FanID": "broken"'
    small = ['{"FanID": "F1"}', "", "42"]
    _write(folder, "a_fan_engagement.json", big)
    _write(folder, "b_fan_engagement.json", small)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_text_lines(spark, os.path.join(folder, "*.json"))
        rows = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = sorted(
        [("a_fan_engagement.json", i + 1, text) for i, text in enumerate(big)]
        + [("b_fan_engagement.json", i + 1, text) for i, text in enumerate(small)]
    )
    assert rows == expected
    classified = ingest.classify_event_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    outcomes = {r.outcome for r in classified.where("line_no = 11 AND file_name LIKE 'a%'").collect()}
    assert outcomes == {"invalid"}


def test_header_skip_drops_line_one_of_each_file(spark):
    folder = tempfile.mkdtemp(prefix="paddock-csv-")
    # Country rows made up for the test.
    _write(folder, "p1.csv", ["Country,Capital", "A,x", "B,y"])
    _write(folder, "p2.csv", ["country,capital", "C,z"])
    body = skip_first_line(read_text_lines(spark, os.path.join(folder, "*.csv")))
    assert sorted(r.line for r in body.collect()) == ["A,x", "B,y", "C,z"]


def test_run_from_raw_files(spark):
    from paddock.plans.jobs import run_files

    folder = tempfile.mkdtemp(prefix="paddock-run-")
    events = os.path.join(folder, "events")
    countries = os.path.join(folder, "countries")
    os.makedirs(events)
    os.makedirs(countries)
    # Events and profiles made up for the test, with one malformed line and one bad row.
    _write(
        events,
        "regatta41_views.json",
        [
            '{"FanID": "F1", "RaceID": "Regatta 41", "ViewerLocationCountry": " norvania ", "DeviceType": "Tablet"}',
            '{"FanID": "F2", "RaceID": "Regatta 41", "ViewerLocationCountry": "Atlantis", "DeviceType": " Other "}',
            '{"FanID": "F3", "RaceID": "Regatta 41"',
            "",
        ],
    )
    _write(
        countries,
        "profiles.csv",
        [
            "Country,Capital,GDP,Population,Growth,Life,Age,Urban,Continent,Language,Currency",
            'Norvania,Brünholm,41,3.7,1.9,71,29.5,52.0,Westmark,Norvanic,"Krone, Norvanian"',
            "Short,row",
        ],
    )
    out = os.path.join(folder, "layers")
    report = run_files(spark, os.path.join(events, "*.json"), os.path.join(countries, "*.csv"), out)
    assert report.rows == {"raw_events": 2, "raw_countries": 1, "cleaned_events": 1, "enriched_events": 1}
    assert report.counters == {"invalid_json": 1, "non_object": 0, "device_other": 1, "bad_row_len": 1}
    enriched = spark.read.json(report.paths["enriched_events"]).first()
    assert enriched.RaceID == "regatta41"
    assert enriched.LocationData.Capital == "Brünholm"
    assert enriched.LocationData.Currency == "Krone, Norvanian"


def test_command_line_run(spark):
    from paddock.__main__ import main

    folder = tempfile.mkdtemp(prefix="paddock-cli-")
    os.makedirs(os.path.join(folder, "events"))
    os.makedirs(os.path.join(folder, "countries"))
    # Events and a profile made up for the test.
    _write(
        os.path.join(folder, "events"),
        "sprint73_views.json",
        ['{"FanID": "F9", "RaceID": "sprint_73", "ViewerLocationCountry": "Tarquay", "DeviceType": "Mobile"}', "[1, 2]"],
    )
    _write(
        os.path.join(folder, "countries"),
        "profiles.csv",
        ["header", "Tarquay,Port Elm,77,8.1,2.2,69,27.0,61.0,Southreach,Tarquian,Tarq"],
    )
    summary = main(
        [
            "--events", os.path.join(folder, "events", "*.json"),
            "--countries", os.path.join(folder, "countries", "*.csv"),
            "--out", os.path.join(folder, "out"),
            "--stages", "raw,enrich",
        ]
    )
    assert summary["rows"] == {"raw_events": 2, "raw_countries": 1, "enriched_events": 1}
    assert summary["counters"]["non_object"] == 1
    enriched = spark.read.json(summary["paths"]["enriched_events"]).first()
    assert (enriched.RaceID, enriched.LocationData.Capital) == ("sprint73", "Port Elm")
