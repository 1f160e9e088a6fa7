"""The country lookup and the enrichment join.

The lookup holds one location per normalized country key, the later row in
(file_name, line_no) order winning. Enrichment is a left equi-join on the key, so every
event comes out exactly once. The lookup is broadcast only after its row count has been
checked against a bound; beyond it, both sides are shuffled on a salted key so that a
hot country cannot pile into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.text import country_key
from paddock.operators.broadcast import DEFAULT_BROADCAST_MAX_ROWS
from paddock.schemas import LOCATION_FIELDS

LOCATION_COLUMNS = [column for _, column in LOCATION_FIELDS]
# Lookups up to this many keys are broadcast (a few hundred bytes per entry).
DEFAULT_BROADCAST_MAX_KEYS = DEFAULT_BROADCAST_MAX_ROWS
# Salt buckets used for the shuffle join of a lookup too large to broadcast.
DEFAULT_SALT_BUCKETS = 32


def lookup_unique_keys(rows: DataFrame) -> DataFrame:
    """One row per ``country_key`` with the five location fields of its last row.

    ``rows`` are parsed country rows with ``file_name`` and ``line_no``; file names
    compare as strings. A partial aggregate per key runs before the shuffle.
    """
    keyed = rows.select(
        country_key(F.col("Country")).alias("country_key"),
        F.struct("file_name", "line_no").alias("position"),
        F.struct(*LOCATION_COLUMNS).alias("location"),
    )
    latest = keyed.groupBy("country_key").agg(F.max_by("location", "position").alias("location"))
    return latest.select("country_key", *[F.col("location").getField(c).alias(c) for c in LOCATION_COLUMNS])


def location_entries(lookup: DataFrame) -> DataFrame:
    """(country_key, LocationData) pairs; LocationData is built before any join so a
    miss stays a null struct rather than a struct of nulls."""
    return lookup.select(
        "country_key",
        F.struct(*[F.col(column).alias(name) for name, column in LOCATION_FIELDS]).alias("LocationData"),
    )


def enrich_with_location(
    events: DataFrame,
    lookup: DataFrame,
    country_column: str = "ViewerLocationCountry",
    broadcast_max_keys: int = DEFAULT_BROADCAST_MAX_KEYS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Attach ``LocationData`` (last column) to every event by normalized country key.

    An existing LocationData column is replaced. A miss gives null. The event columns
    are unchanged and the row count equals the input row count.
    """
    base = events.drop("LocationData") if "LocationData" in events.columns else events
    event_columns = [F.col(f"`{c}`") for c in base.columns]
    entries = location_entries(lookup).withColumnRenamed("country_key", "_lookup_key")
    keyed = base.withColumn("_event_key", country_key(F.col(country_column)))
    if entries.count() <= broadcast_max_keys:
        joined = keyed.join(F.broadcast(entries), keyed["_event_key"] == entries["_lookup_key"], "left")
        return joined.select(*event_columns, "LocationData")
    # Every salt value has its own copy of each lookup row, so any salt finds its match;
    # the row id spreads even exact repeats of one hot event over all buckets.
    salt = F.pmod(F.xxhash64(*event_columns, F.monotonically_increasing_id()), F.lit(salt_buckets))
    salted_events = keyed.withColumn("_salt", salt)
    salted_entries = entries.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    joined = salted_events.join(
        salted_entries,
        (salted_events["_event_key"] == salted_entries["_lookup_key"])
        & (salted_events["_salt"] == salted_entries["_salt"]),
        "left",
    )
    return joined.select(*[salted_events[f"`{c}`"] for c in base.columns], "LocationData")
