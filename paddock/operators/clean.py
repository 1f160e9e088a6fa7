"""Cleaning: canonical race IDs and the exact-match device exclusion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paddock.functions.text import device_is_excluded, norm_race
from paddock.operators.once import replace_column_once


def standardize_race_id(df: DataFrame, column: str = "RaceID", filtered: bool = False) -> DataFrame:
    """Replace ``column`` with its canonical race ID, keeping its position.

    Set ``filtered`` when later filters read the result: the regular expressions then run
    once per row all the same. Without it, a job that never uses the column does not read it.
    """
    race = norm_race(F.col(column))
    return replace_column_once(df, column, race) if filtered else df.withColumn(column, race)


def exclude_device(
    df: DataFrame, column: str = "DeviceType", observation: Observation | None = None
) -> DataFrame:
    """Drop rows whose device, stripped of whitespace, is exactly 'Other'.

    When an ``Observation`` is given, the dropped rows are counted into it as
    ``device_other`` (observed before the filter, so the count is exact).
    """
    excluded = device_is_excluded(F.col(column))
    if observation is not None:
        df = df.observe(observation, F.count_if(excluded).alias("device_other"))
    return df.where(~excluded)


def clean_events(df: DataFrame, observation: Observation | None = None, race_filtered: bool = False) -> DataFrame:
    """The cleaning stage: canonical RaceID, then the device exclusion."""
    return exclude_device(standardize_race_id(df, filtered=race_filtered), observation=observation)
