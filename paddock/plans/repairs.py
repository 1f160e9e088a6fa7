"""Repair of event lines that are not valid JSON because of a common writing fault."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.json_lines import JSON_STRING, KIND_OBJECT, is_one_json_value, line_text, value_kind
from paddock.operators import ingest
from paddock.operators.once import with_columns_once
from paddock.plans.inputs import classified_lines
from paddock.session import scratch_path, ship_package
from paddock.sources.layers import Layers

REPAIRED, UNREPAIRED = "repaired/events", "quarantine/unrepaired_lines"
# Each matches string literals too, which are put back as they were.
SPARE_COMMA = rf"({JSON_STRING})|,(?=[ \t\r\n]*[}}\]])"
LEADING_ZEROS = rf"({JSON_STRING})|(?<![0-9A-Za-z.+-])(-?)0+(?=[0-9])"
BRACKET_OR_STRING = re.compile(rf"{JSON_STRING}|[{{}}\[\]]", re.S)
SEPARATOR = re.compile(r"[ \t\r\n]*,?[ \t\r\n]*")


def split_objects(text: str) -> list[str] | None:
    """The texts of two or more objects with only white space and at most one comma between them.

    Only brackets are matched; whether each text is valid JSON is for the reader to say."""
    found, depth, start, end = [], 0, 0, 0
    for token in BRACKET_OR_STRING.finditer(text):
        mark = token[0]
        if mark in "{[":
            if not depth:
                start = token.start()
                if mark != "{" or not (SEPARATOR.fullmatch(text, end, start) if found else start == 0):
                    return None
            depth += 1
        elif mark in "}]":
            depth -= 1
            if depth < 0:
                return None
            if not depth:
                end = token.end()
                found.append(text[start:end])
    return found if len(found) > 1 and not depth and end == len(text) else None


def repaired_objects(text: Column) -> Column:
    """The first repair of ``text`` that leaves only valid JSON objects: (repair, lines), or null."""

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(split_objects)

    def repair(name: str, fixed: Column) -> Column:
        valid = (value_kind(fixed) == KIND_OBJECT) & is_one_json_value(fixed)
        return F.when(valid, F.struct(F.lit(name).alias("repair"), F.array(fixed).alias("lines")))

    parts = split(text)
    # Objects with matched brackets are all valid if the array of them is.
    together = F.concat(F.lit("["), F.array_join(parts, ","), F.lit("]"))
    return F.coalesce(
        repair("brace", F.concat(text, F.lit("}"))),
        repair("comma", F.regexp_replace(text, SPARE_COMMA, "$1")),
        repair("zero", F.regexp_replace(text, LEADING_ZEROS, "$1$2")),
        F.when(~text.contains('"'), repair("quote", F.translate(text, "'", '"'))),
        F.when(parts.isNotNull() & is_one_json_value(together), F.struct(F.lit("split").alias("repair"), parts.alias("lines"))),
    )


def repair_lines(invalid: DataFrame) -> DataFrame:
    """``invalid`` (file_name, line_no, line) with ``found``, the repaired objects of the stripped line."""
    ship_package(invalid.sparkSession)
    return with_columns_once(with_columns_once(invalid, _text=line_text(F.col("line"))), found=repaired_objects(F.col("_text"))).drop("_text")


def repair_bad_json_lines(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the objects recovered from invalid event lines as JSON Lines, and the lines that stay invalid
    beside them; return the objects with their source position and repair."""
    layers = Layers(spark, out_root or scratch_path(spark, "repairs"))
    path = scratch_path(spark, "repaired-lines")
    repaired = repair_lines(ingest.invalid_event_lines(classified_lines(spark, source_dir)))
    repaired.write.parquet(path)

    def objects(lines: DataFrame) -> DataFrame:
        return lines.select("file_name", "line_no", "found.repair", F.posexplode("found.lines").alias("at", "line")).select(
            "file_name", "line_no", (F.col("at") + 1).alias("part"), "repair", "line"
        )

    try:
        stored = layers.spark.read.schema(repaired.schema).parquet(path)
        # Line breaks stand only between the tokens of a valid value.
        events = objects(stored).select(F.translate("line", "\r\n", "  ").alias("line"))
        rest = stored.where("found IS NULL").select("file_name", "line_no", "line")
        layers.publish({REPAIRED: layers.write(events, REPAIRED).files, UNREPAIRED: layers.write(rest, UNREPAIRED).files})
    finally:
        layers.remove_unused()
    return objects(spark.read.schema(repaired.schema).parquet(path))
