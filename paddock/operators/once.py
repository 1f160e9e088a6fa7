"""Columns computed exactly once per row.

Catalyst pushes filters below projections by substituting the projected expressions,
so an expensive expression (a JSON parse, a regular expression) can be copied into every
filter that reads its result. A one-row generator is a boundary filters on its output
cannot cross, so the expressions it produces run once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, each evaluated once per row."""
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(struct)))


def replace_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` with column ``name`` replaced by ``expr`` (evaluated once), same position."""
    tmp = f"_{name}_once"
    added = with_columns_once(df, **{tmp: expr})
    return added.select(*[F.col(tmp).alias(name) if c == name else F.col(f"`{c}`") for c in df.columns])
