"""Text normalization: whitespace stripping, race ID canonicalization, country keys.

All helpers return native ``Column`` expressions so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace by every strip and collapse in this library:
# the Unicode White_Space property plus the information separators U+001C-U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex character class.
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# A race ID's canonical form: the first run of ASCII letters that has a decimal digit
# (any script) somewhere after it, and the first digit run after that run. Anchored and
# possessive, so a 3,000-character value with no digit is rejected in linear time.
RACE_LETTERS_THEN_DIGITS = r"^[^A-Za-z]*+([A-Za-z]++)\P{Nd}*+(\p{Nd}++)"
# Without such a pair the lower-cased value loses whitespace, ':', '_' and '-'.
RACE_FALLBACK_REMOVED = r"[\p{IsWhite_Space}\x1c-\x1f:_\-]+"

EXCLUDED_DEVICE = "Other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (see ``WHITESPACE_CHARS``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def drop_leading_bom(c: Column | str) -> Column:
    """Remove one leading U+FEFF byte-order mark, if present."""
    c = _col(c)
    return F.when(c.startswith("\ufeff"), F.substring(c, 2, 1 << 30)).otherwise(c)


def norm_race(c: Column | str) -> Column:
    """Canonical race ID.

    Null and '' pass through. Otherwise the first ASCII letter run that is followed
    later by a digit, lower-cased, joined to the first digit run after it
    ('World Cup 25' -> 'world25', 'league:04' -> 'league04'). Without such a pair,
    the value lower-cased with whitespace, ':', '_' and '-' removed ('25 Cup' -> '25cup').
    """
    c = _col(c)
    letters = F.regexp_extract(c, RACE_LETTERS_THEN_DIGITS, 1)
    digits = F.regexp_extract(c, RACE_LETTERS_THEN_DIGITS, 2)
    return (
        F.when(c.isNull() | (c == ""), c)
        .when(letters != "", F.concat(F.lower(letters), digits))
        .otherwise(race_name(c))
    )


def race_name(c: Column | str) -> Column:
    """The value lower-cased with whitespace, ':', '_' and '-' removed."""
    return F.regexp_replace(F.lower(_col(c)), RACE_FALLBACK_REMOVED, "")


def country_key(c: Column | str) -> Column:
    """Join key of a country name: null -> '', strip, lower-case, collapse whitespace runs.

    No accent folding and no aliases, so 'México' and 'Mexico' stay different keys.
    """
    c = _col(c)
    stripped = strip_ws(F.coalesce(c, F.lit("")))
    return F.regexp_replace(F.lower(stripped), WHITESPACE_CLASS + "+", " ")


def device_is_excluded(c: Column | str) -> Column:
    """True when the device value, stripped of whitespace, is exactly 'Other'.

    Null, 'other', 'OTHER', 'Others' and '' are never excluded.
    """
    return F.coalesce(strip_ws(c) == F.lit(EXCLUDED_DEVICE), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for a non-empty value made only of whitespace."""
    c = _col(c)
    return (c != "") & (strip_ws(c) == "")
