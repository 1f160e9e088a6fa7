"""Datasets of JSON Lines that change together.

Each write of records goes to a new folder that no reader knows yet. ``publish`` then writes a
version table that names the files of every dataset. It counts from the moment Spark commits it, so
readers see all datasets of the previous version or all of the new one. A job that changes few
records rewrites only the files that hold them; the other files stay in the next version.

Records are stored compressed: their keys repeat on every line, so the text takes about a tenth of its
size. Spark's readers, and ``zcat``, read the files as text.

The driver handles file names, as Spark's own file listing does, and never records.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import scan_session
from paddock.sources.sinks import read_jsonl, record_json, write_json_text
from paddock.sources.versions import VERSION_PREFIX, committed_versions, file_system

VERSIONS = "_versions"
VERSION_SCHEMA = "dataset string, file string"
SOURCE = "source"


def source_key(file_name: Column) -> Column:
    """The folder value of a source file: a hash, as names may hold characters that paths escape."""
    return F.sha2(F.coalesce(file_name, F.lit("")), 256)


@dataclass
class Written:
    """A dataset's new files and the number of records written to them."""

    folder: str
    files: list[str]
    rows: int


class Layers:
    """The datasets under ``root``. Jobs on them run in a session of their own, ``spark``, as a session that
    has observed a query can no longer be sent to tasks, which some ML evaluators do with theirs. What is
    handed back to the caller should be read in the caller's. An object removes only files that it wrote itself; files of
    earlier runs that no version needs any more are left to the owner of the storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.caller = spark
        self.spark = scan_session(spark)
        self.root = root
        self._working = os.path.join(root, f"_working-{uuid.uuid4().hex[:12]}")
        self._written: dict[str, list[str]] = {}

    def write(self, records: DataFrame, dataset: str, by_source: bool = False) -> Written:
        """Write ``records`` to new files for ``dataset`` (a path such as ``raw/raw_events``): a
        single text column as it is, else one JSON object per row with explicit nulls.

        With ``by_source``, records have a column ``file_name`` that is not written: each of its
        values has stored files of its own (see ``source_key``).

        ``records`` should come from this object's session, which counts them as they are written."""
        folder = os.path.join(self.root, dataset, f"run={uuid.uuid4().hex[:12]}")
        self._written[folder] = []
        fields = [c for c in records.columns if not (by_source and c == "file_name")]
        line = F.col("line") if fields == ["line"] else record_json(fields)
        lines = records.select(line.alias("line"), *([source_key(F.col("file_name")).alias(SOURCE)] if by_source else []))
        counted = Observation()
        write_json_text(
            lines.observe(counted, F.count(F.lit(1)).alias("rows")),
            "line",
            folder,
            partition_by=[SOURCE] if by_source else [],
            compression="gzip",
        )
        files = list(self.spark.read.text(folder).inputFiles())
        self._written[folder] = files
        return Written(folder, files, counted.get["rows"])

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to a working table of this run, which ``remove_unused`` removes."""
        self._written[self._working] = []
        folder = os.path.join(self._working, f"{name}-{uuid.uuid4().hex[:12]}")
        df.write.option("compression", "zstd").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def files(self) -> dict[str, list[str]]:
        """The files of each published dataset; nothing before the first version."""
        versions = committed_versions(self.spark, os.path.join(self.root, VERSIONS))
        if not versions:
            return {}
        table = os.path.join(self.root, VERSIONS, f"{VERSION_PREFIX}{versions[-1]}")
        found: dict[str, list[str]] = {}
        for row in self.spark.read.schema(VERSION_SCHEMA).parquet(table).collect():
            found.setdefault(row.dataset, []).append(row.file)
        return found

    def publish(self, changed: dict[str, list[str]]) -> None:
        """Switch readers to the new files of all datasets in ``changed`` at once. Other datasets
        stay as they are. If another run has published meanwhile, this fails and changes nothing."""
        versions = committed_versions(self.spark, os.path.join(self.root, VERSIONS))
        rows = [(dataset, file) for dataset, files in {**self.files(), **changed}.items() for file in files]
        table = os.path.join(self.root, VERSIONS, f"{VERSION_PREFIX}{versions[-1] + 1 if versions else 1}")
        self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(table)

    def lines(self, dataset: str, session: SparkSession | None = None) -> DataFrame:
        """A published dataset's records as (line, file, path, bytes), in this object's session by
        default: the text, and the name, path and size of the stored file."""
        files, session = self.files().get(dataset, []), session or self.spark
        if not files:
            return session.createDataFrame([], "line string, file string, path string, bytes bigint")
        text = session.read.option("lineSep", "\n").schema("value string").text(files)
        stored = [F.col(f"_metadata.{field}").alias(name) for field, name in (("file_name", "file"), ("file_path", "path"), ("file_size", "bytes"))]
        return text.select(F.col("value").alias("line"), *stored)

    def read(
        self,
        dataset: str,
        schema: T.StructType | str,
        files: list[str] | None = None,
        session: SparkSession | None = None,
    ) -> DataFrame:
        """A published dataset's records, or those of some of its files, with a declared schema."""
        files, session = self.files().get(dataset, []) if files is None else files, session or self.spark
        return read_jsonl(session, files, schema) if files else session.createDataFrame([], schema)

    def remove_unused(self) -> None:
        """Remove what this object wrote and the current version does not name: working tables,
        replaced files and datasets of runs that stopped before they published."""
        used = {file for files in self.files().values() for file in files}
        for folder, files in list(self._written.items()):
            stale = [file for file in files if file not in used]
            for path in [folder] if len(stale) == len(files) else stale:
                fs, hadoop_path = file_system(self.spark, path)
                fs.delete(hadoop_path, True)
            self._written[folder] = [file for file in files if file in used]
            if not self._written[folder]:
                del self._written[folder]
