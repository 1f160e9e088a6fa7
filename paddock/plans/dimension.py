"""The country lookup kept as a table: versioned snapshots merged by normalized key.

A merge writes a complete new snapshot ``version=<n+1>`` next to the previous ones; a
snapshot counts once Spark's commit has written its ``_SUCCESS`` marker, so a failed
merge leaves the table at its previous version. Merging the same rows again yields a
snapshot equal to the current one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.lookup import lookup_unique_keys
from paddock.plans import sql as _sql
from paddock.plans.inputs import parsed_country_rows
from paddock.session import scratch_path
from paddock.sources.versions import VERSION_PREFIX, committed_versions

def read_lookup_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current snapshot of the lookup table."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed lookup snapshot under {table_dir}")
    return spark.read.parquet(os.path.join(table_dir, f"{VERSION_PREFIX}{versions[-1]}"))


def merge_into_lookup(spark: SparkSession, table_dir: str, new_rows: DataFrame) -> int:
    """Merge parsed country rows into the lookup table; return the new snapshot number.

    The later row wins within ``new_rows``; each of its keys replaces or inserts the
    table's entry, and keys absent from it stay.
    """
    updates = lookup_unique_keys(new_rows)
    versions = committed_versions(spark, table_dir)
    if versions:
        current = read_lookup_table(spark, table_dir)
        kept = current.join(updates.select("country_key"), "country_key", "left_anti")
        merged = kept.unionByName(updates)
        version = versions[-1] + 1
    else:
        merged = updates
        version = 1
    merged.write.mode("errorifexists").parquet(os.path.join(table_dir, f"{VERSION_PREFIX}{version}"))
    return version


def upsert_country_lookup(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the lookup from the first profile file, merge each later file in file-name
    order (the last one twice, which must change nothing), and return the table."""
    table_dir = table_dir or scratch_path(spark, "country-lookup")
    rows = parsed_country_rows(spark, source_dir)
    # The profile files are a handful of names: listing them on the driver is bounded.
    files = [r["file_name"] for r in rows.select("file_name").distinct().orderBy("file_name").collect()]
    for name in files + files[-1:]:
        merge_into_lookup(spark, table_dir, rows.where(F.col("file_name") == name))
    return read_lookup_table(spark, table_dir)


# After merging every profile file, the table equals the lookup built from all of them.
UPSERT_COUNTRY_LOOKUP_SQL = f"""WITH {_sql.LOOKUP_CTE}
SELECT * FROM lookup"""
