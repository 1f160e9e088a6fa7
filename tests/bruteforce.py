"""Plain-Python statements of the landing rules, one line at a time, for cross-checks."""

from __future__ import annotations

import csv
import json

EVENT_STRINGS = ["FanID", "RaceID", "Timestamp", "ViewerLocationCountry", "DeviceType"]
SEPARATORS = ":_-"


def norm_race(raw):
    """The first word that has a digit somewhere behind it, then the first number behind the word."""
    if not raw:
        return raw
    last_digit = max((i for i, c in enumerate(raw) if c.isdecimal()), default=-1)
    starts = [i for i, c in enumerate(raw[: last_digit + 1]) if c.isascii() and c.isalpha()]
    if not starts:
        return "".join(c for c in raw.lower() if not c.isspace() and c not in SEPARATORS)
    end = starts[0]
    while raw[end].isascii() and raw[end].isalpha():
        end += 1
    number = next(i for i in range(end, len(raw)) if raw[i].isdecimal())
    stop = number
    while stop < len(raw) and raw[stop].isdecimal():
        stop += 1
    return raw[starts[0] : end].lower() + raw[number:stop]


def country_key(value):
    """Words of the value in lower case, one space between them."""
    return " ".join((value or "").lower().split())


def _constant(name):
    if name in ("NaN", "Infinity", "-Infinity"):
        return float(name)
    raise ValueError(name)


def classify(line):
    """(outcome, stripped text, parsed value) of one raw line."""
    text = line or ""
    if text.startswith("﻿"):
        text = text[1:]
    text = text.strip()
    if not text:
        return "blank", text, None
    try:
        value = json.loads(text, parse_constant=_constant)
    except ValueError:
        return "invalid", text, None
    return ("object" if isinstance(value, dict) else "non_object"), text, value


def kind(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array"


def typed(obj):
    out = {}
    for key in EVENT_STRINGS:
        value = obj.get(key)
        if value is None or isinstance(value, str):
            out[key] = value
        else:
            out[key] = json.dumps(value, separators=(",", ":"))
    seconds = obj.get("EngagementMetric_secondswatched")
    ok = isinstance(seconds, int) and not isinstance(seconds, bool) and -(2**63) <= seconds < 2**63
    out["EngagementMetric_secondswatched"] = seconds if ok else None
    for key in ("PredictionClicked", "MerchandisingClicked"):
        value = obj.get(key)
        out[key] = value if isinstance(value, bool) else None
    return out


def excluded(device):
    return device is not None and device.strip() == "Other"


def csv_fields(line):
    return next(csv.reader([line]), [])
