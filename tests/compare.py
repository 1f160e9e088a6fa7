"""Helpers that compare Spark results with DuckDB or Python results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("fan_events", "fan_lines", "country_lines")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    columns = df.columns
    rows = Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())
    return columns, rows


def duckdb_rows(sql: str, source_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(source_dir, name)}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    assert sorted(names) == sorted(columns), (names, columns)
    index = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in index) for row in result.fetchall())


def assert_same(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:2]}"
    )
