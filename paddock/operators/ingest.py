"""Tolerant ingestion of raw event lines (JSON Lines) and country lines (CSV).

Both work on the (file_name, line_no, line) shape, so tables and raw text files are
handled alike. Every line is parsed once; outcomes are kept as columns so the raw layer,
the quarantine sets and the counters all derive from the same parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.csv_lines import csv_field_count, csv_fields
from paddock.functions.json_lines import (
    KIND_OBJECT,
    hash_token,
    is_deep,
    is_valid_parse,
    is_valid_when_skipped,
    line_text,
    parse_with_sentinel,
    read_deep_object,
    read_object,
    value_kind,
    value_of_type,
)
from paddock.operators.once import with_columns_once
from paddock.schemas import COUNTRY_COLUMNS, FAN_EVENT_COLUMNS, FAN_EVENT_FIELDS, FAN_EVENT_SCHEMA, FAN_EVENT_VALUES_SCHEMA

OUTCOME_BLANK = "blank"
OUTCOME_INVALID = "invalid"
OUTCOME_NON_OBJECT = "non_object"
OUTCOME_OBJECT = "object"

CSV_FIELD_COUNT = len(COUNTRY_COLUMNS)


def classify_event_lines(lines: DataFrame) -> DataFrame:
    """Add the parse outcome of each event line.

    Adds ``text`` (line without BOM and surrounding whitespace), ``outcome`` (blank,
    invalid, non_object or object) and ``kind`` (JSON kind of a valid value). Each line
    is checked once; typed fields are read separately (``with_records``) and only by the
    jobs that need them.
    """
    text = line_text(F.coalesce(F.col("line"), F.lit("")))
    with_text = lines.withColumn("text", text).withColumn("_token", hash_token(F.col("text")))
    parsed = with_columns_once(
        with_text,
        _parsed=F.when(F.col("text") != "", parse_with_sentinel(F.col("text"), F.col("_token"))),
        _deep=F.when(is_deep(F.col("text")), is_valid_when_skipped(F.col("text"), F.col("_token"))).otherwise(F.lit(False)),
    )
    valid = is_valid_parse(F.col("_parsed"), F.col("_token"), F.col("text")) | F.col("_deep")
    checked = parsed.withColumn("_valid", (F.col("text") != "") & valid).drop("_parsed", "_token", "_deep")
    kind = value_kind(F.col("text"))
    outcome = (
        F.when(F.col("text") == "", F.lit(OUTCOME_BLANK))
        .when(~F.col("_valid"), F.lit(OUTCOME_INVALID))
        .when(kind != KIND_OBJECT, F.lit(OUTCOME_NON_OBJECT))
        .otherwise(F.lit(OUTCOME_OBJECT))
    )
    return checked.withColumn("outcome", outcome).withColumn("kind", F.when(F.col("_valid"), kind)).drop("_valid")


def with_records(classified: DataFrame) -> DataFrame:
    """Add ``record``, the eight typed event fields of each object line (null otherwise),
    read once per object."""
    is_object = F.col("outcome") == OUTCOME_OBJECT
    values = F.when(is_object & ~is_deep(F.col("text")), read_object(F.col("text"), FAN_EVENT_VALUES_SCHEMA))
    deep = F.when(is_object & is_deep(F.col("text")), read_deep_object(F.col("text"), FAN_EVENT_SCHEMA))
    typed = [
        (F.col("_values")[name] if dtype == T.StringType() else value_of_type(F.col("_values")[name], dtype)).alias(name)
        for name, dtype in FAN_EVENT_FIELDS
    ]
    record = F.when(F.col("_values").isNotNull(), F.struct(*typed)).otherwise(F.col("_deep"))
    return with_columns_once(classified, _values=values, _deep=deep).withColumn("record", record).drop("_values", "_deep")


def valid_event_lines(classified: DataFrame) -> DataFrame:
    """Lines holding exactly one JSON value, as (file_name, line_no, line=stripped text).

    Line breaks stand only between the tokens of a valid value; as spaces, they keep it on one line."""
    return classified.where(F.col("outcome").isin(OUTCOME_OBJECT, OUTCOME_NON_OBJECT)).select(
        "file_name", "line_no", F.translate("text", "\r\n", "  ").alias("line")
    )


def event_records(classified: DataFrame, keep_position: bool = False) -> DataFrame:
    """Typed event records of the JSON-object lines, optionally with file position."""
    position = ["file_name", "line_no"] if keep_position else []
    objects = classified.where(F.col("outcome") == OUTCOME_OBJECT)
    if "record" not in objects.columns:
        objects = with_records(objects)
    return objects.select(
        *position, *[F.col("record").getField(c).alias(c) for c in FAN_EVENT_COLUMNS]
    )


def invalid_event_lines(classified: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON value, with their original text."""
    return classified.where(F.col("outcome") == OUTCOME_INVALID).select("file_name", "line_no", "line")


def non_object_lines(classified: DataFrame) -> DataFrame:
    """Valid lines whose value is not an object, with stripped text and JSON kind."""
    return classified.where(F.col("outcome") == OUTCOME_NON_OBJECT).select(
        "file_name", "line_no", F.col("text").alias("line"), "kind"
    )


def split_country_lines(lines: DataFrame) -> DataFrame:
    """Country lines other than each file's line 1, with their CSV fields and count."""
    body = lines.where(F.col("line_no") != 1)
    line = F.coalesce(F.col("line"), F.lit(""))
    return body.withColumn("fields", csv_fields(line)).withColumn("n_fields", csv_field_count(line))


def country_rows(split: DataFrame) -> DataFrame:
    """Rows with exactly 11 fields, named by position, with their file position."""
    return split.where(F.col("n_fields") == CSV_FIELD_COUNT).select(
        "file_name",
        "line_no",
        *[F.col("fields")[i].alias(name) for i, name in enumerate(COUNTRY_COLUMNS)],
    )


def bad_country_lines(split: DataFrame) -> DataFrame:
    """Lines whose field count is not 11, with the count found."""
    return split.where(F.col("n_fields") != CSV_FIELD_COUNT).select(
        "file_name", "line_no", "line", F.col("n_fields").cast("int").alias("n_fields")
    )
