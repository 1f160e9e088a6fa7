"""Positional CSV splitting of single text lines with Spark regex built-ins.

Fields are separated by commas. A field that starts with a double quote runs to the
matching closing quote, may hold commas, and reads a doubled quote as one quote; text
after the closing quote joins the field, and a quote never closed runs to the end of the
line. Fields are neither trimmed nor cast, and an empty field is '' (never null). An
empty line has no fields; a line of spaces has one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match over ',' + line: a quoted field (possessive, so parsing is linear)
# with optional text after its closing quote, or an unquoted run without commas.
CSV_FIELD = r',("(?:[^"]|"")*+(?:"[^,]*+)?|[^,]*+)'
QUOTED_BODY = r'^"((?:[^"]|"")*+)'
AFTER_CLOSING_QUOTE = r'(?s)^"(?:[^"]|"")*+"(.*)$'


def csv_tokens(line: Column) -> Column:
    """Raw field tokens of a CSV line, quotes still in place; empty array for ''."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.when(line == "", F.array().cast("array<string>")).otherwise(tokens)


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields in ``line`` (0 for an empty line)."""
    return F.size(csv_tokens(line))


def unquote_field(token: Column) -> Column:
    """Value of one raw field token: quotes removed, doubled quotes made single."""
    body = F.regexp_replace(F.regexp_extract(token, QUOTED_BODY, 1), '""', '"')
    tail = F.regexp_extract(token, AFTER_CLOSING_QUOTE, 1)
    return F.when(token.startswith('"'), F.concat(body, tail)).otherwise(token)


def csv_fields(line: Column) -> Column:
    """All field values of ``line`` as an array of strings."""
    return F.transform(csv_tokens(line), unquote_field)
