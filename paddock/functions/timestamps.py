"""Checks and conversions of event-time text, which carries no time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_T_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
STANDARD_WITH_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_THEN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standard_time(c: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a 'YYYY-MM-DD HH:MM:SS' text with a real date and
    time; null for anything else."""
    c = _col(c)
    return F.when(c.rlike(STANDARD_FORMAT), c.try_cast("timestamp_ntz"))


def is_standard_time(c: Column | str) -> Column:
    """True when the text fully matches 'YYYY-MM-DD HH:MM:SS' with a real date and time."""
    return standard_time(c).isNotNull()


def is_iso_time(c: Column | str) -> Column:
    """True for 'YYYY-MM-DDTHH:MM:SS' with an optional 'Z', or a standard time followed
    by a fraction of 1 to 6 digits."""
    c = _col(c)
    with_fraction = c.rlike(STANDARD_WITH_FRACTION) & F.substring(c, 1, 19).try_cast(
        "timestamp_ntz"
    ).isNotNull()
    return F.coalesce(c.rlike(ISO_T_FORMAT) | with_fraction, F.lit(False))


def leading_date(c: Column | str) -> Column:
    """DATE of a text that starts with a real 'YYYY-MM-DD' date; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(DATE_PREFIX), F.substring(c, 1, 10).try_cast("date"))


def date_before_time(c: Column | str) -> Column:
    """DATE of a text that starts with a real 'YYYY-MM-DD' date followed by ' ' or 'T'."""
    c = _col(c)
    return F.when(c.rlike(DATE_THEN_TIME), F.substring(c, 1, 10).try_cast("date"))
