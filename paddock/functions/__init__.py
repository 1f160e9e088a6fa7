"""Column expressions built from Spark built-ins only (no Python UDFs)."""

from paddock.functions.text import (
    WHITESPACE_CHARS,
    WHITESPACE_CLASS,
    country_key,
    device_is_excluded,
    norm_race,
    strip_ws,
)

__all__ = [
    "WHITESPACE_CHARS",
    "WHITESPACE_CLASS",
    "country_key",
    "device_is_excluded",
    "norm_race",
    "strip_ws",
]
