"""Strict validation and typed parsing of JSON Lines with Spark's JSON reader.

A line is valid when, after dropping one leading U+FEFF and stripping whitespace, it is
exactly one RFC 8259 JSON value (NaN, Infinity and -Infinity are accepted as numbers).
Spark's ``from_json`` alone accepts trailing text after the first value, so each text is
wrapped as ``[<text>,"<hash of text>"]`` and read as ``array<string>``: the array has
exactly two elements, the second being the hash, only when the reader consumed the whole
text as one value. (A struct wrapper would not do: field-level recovery of partial
results can step over a syntax error inside a nested object.) Object values are then
read into typed fields by a second ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.text import drop_leading_bom, strip_ws

# Reader options that make Spark's JSON parser follow RFC 8259, except that the
# non-numeric numbers NaN and Infinity stay allowed.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
    # A number may have any length.
    "maxNumLen": str(2**31 - 1),
    "mode": "PERMISSIVE",
}

# The reader gives up on values nested deeper than this, as reading one takes a stack frame per level.
READER_DEPTH = 1000
# Without that limit it can still step over such values, which takes no stack.
SKIPPING_OPTIONS = {**STRICT_JSON_OPTIONS, "maxNestingDepth": str(2**31 - 1)}

# A top-level number must be a plain JSON number or one of the three named values.
JSON_NUMBER = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)$"

# A JSON string literal (possessive, so long strings are scanned in linear time).
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Non-standard infinities outside string literals.
ODD_NUMBER = r"INF(?!inity)|\+I"

KIND_OBJECT = "object"
KIND_ARRAY = "array"
KIND_STRING = "string"
KIND_BOOLEAN = "boolean"
KIND_NULL = "null"
KIND_NUMBER = "number"


def line_text(line: Column) -> Column:
    """The line without a leading byte-order mark and without surrounding whitespace."""
    return strip_ws(drop_leading_bom(line))


def value_kind(text: Column) -> Column:
    """Kind of the JSON value in ``text``, judged by its first character."""
    first = F.substring(text, 1, 1)
    return (
        F.when(first == "{", F.lit(KIND_OBJECT))
        .when(first == "[", F.lit(KIND_ARRAY))
        .when(first == '"', F.lit(KIND_STRING))
        .when(first.isin("t", "f"), F.lit(KIND_BOOLEAN))
        .when(first == "n", F.lit(KIND_NULL))
        .otherwise(F.lit(KIND_NUMBER))
    )


def hash_token(text: Column) -> Column:
    """Sentinel for ``text``: the text of its 64-bit hash."""
    return F.xxhash64(text).cast("string")


def parse_with_sentinel(text: Column, token: Column) -> Column:
    """``[<text>,"<token>"]`` read as ``array<string>`` (the one parse of a line)."""
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), token, F.lit('"]'))
    return F.from_json(wrapped, T.ArrayType(T.StringType()), STRICT_JSON_OPTIONS)


def is_valid_parse(parsed: Column, token: Column, text: Column) -> Column:
    """Validity of ``text`` given its sentinel parse: exactly two elements, the second the
    token, a top-level number in plain form, and no odd infinity inside."""
    whole = F.coalesce((F.size(parsed) == 2) & (parsed[1] == token), F.lit(False))
    plain_number = (value_kind(text) != KIND_NUMBER) | text.rlike(JSON_NUMBER)
    return whole & plain_number & ~has_nested_odd_number(text)


def is_deep(text: Column) -> Column:
    """True when ``text`` may nest values deeper than the reader goes."""
    brackets = F.length(text) - F.length(F.translate(text, "[{", ""))
    return F.when(F.length(text) >= 2 * (READER_DEPTH - 1), brackets >= READER_DEPTH - 1).otherwise(F.lit(False))


def is_valid_when_skipped(text: Column, token: Column) -> Column:
    """Validity of an array or object of any depth, checked by stepping over it.

    The text is put where an object expects one value, and again where an array does. Text that
    closes its own value early and goes on fits at most one of the two places.
    """

    def fits(before: str, after: str) -> Column:
        wrapped = F.concat(F.lit("[" + before), text, F.lit(after + ',{"token":"'), token, F.lit('"}]'))
        read = F.from_json(wrapped, "array<struct<token:string>>", SKIPPING_OPTIONS)
        return F.coalesce((F.size(read) == 2) & (read[1]["token"] == token), F.lit(False))

    return fits('{"value":', "}") & fits('{"value":[', "]}") & ~has_nested_odd_number(text)


def is_one_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value (see the module docstring).

    As a single expression the parse appears twice; ``paddock.operators.ingest`` parses
    once and applies ``is_valid_parse`` to the result.
    """
    token = hash_token(text)
    valid = is_valid_parse(parse_with_sentinel(text, token), token, text)
    return valid | F.when(is_deep(text), is_valid_when_skipped(text, token)).otherwise(F.lit(False))


def has_nested_odd_number(text: Column) -> Column:
    """True when a number inside the value is written 'INF', '-INF' or '+Infinity', which
    the JSON reader accepts but RFC 8259 (with NaN and ±Infinity) does not.

    Only texts holding 'INF' or '+I' at all are examined: their string literals are
    blanked out and the remaining text is searched.
    """
    suspicious = text.contains("INF") | text.contains("+I")
    outside_strings = F.regexp_replace(text, JSON_STRING, '""')
    return F.when(suspicious, outside_strings.rlike(ODD_NUMBER)).otherwise(F.lit(False))


def value_of_type(value: Column, data_type: T.DataType) -> Column:
    """A variant as bigint or boolean if it holds just that; null for any other value."""
    name = data_type.simpleString()
    return F.when(F.schema_of_variant(value) == name.upper(), F.try_variant_get(value, "$", name))


def read_object(text: Column, value_type: T.DataType) -> Column:
    """Read a JSON object text into ``value_type``.

    For a struct, fields are matched case-sensitively, the last of repeated keys wins,
    numbers and booleans in string fields become their JSON text, and a field holding
    the wrong JSON type is null while the other fields are kept.
    """
    return F.from_json(text, value_type, STRICT_JSON_OPTIONS)


def read_deep_object(text: Column, value_type: T.DataType) -> Column:
    """Read an object that nests deeper than ``read_object`` goes into ``value_type``, which must
    have no variant fields. A field that itself holds a deep value is null."""
    return F.from_json(text, value_type, SKIPPING_OPTIONS)
