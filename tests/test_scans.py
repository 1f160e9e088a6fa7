"""Scans of the event tables."""

from __future__ import annotations

import pytest

from paddock import session
from paddock.schemas import FAN_EVENT_SCHEMA
from paddock.sources import tables


def test_tasks_read_a_bounded_part_of_the_events(spark, tmp_path, monkeypatch):
    rows = [(f"F{i}", "race", None, None, None, i, None, None) for i in range(800)]
    spark.createDataFrame(rows, FAN_EVENT_SCHEMA).repartition(8).write.parquet(str(tmp_path / "fan_events.parquet"))
    limit = max(file.stat().st_size for file in (tmp_path / "fan_events.parquet").glob("*.parquet"))
    monkeypatch.setattr(session, "SPLIT_BYTES", limit)
    caller = spark.newSession()
    caller.conf.set("spark.sql.files.minPartitionNum", "1")
    caller.conf.set("spark.sql.files.openCostInBytes", "1")
    events = tables.fan_events(caller, str(tmp_path))
    assert events.rdd.getNumPartitions() >= 8
    assert events.count() == 800


@pytest.mark.parametrize(("limit", "expected"), [("1m", 1 << 20), ("1g", session.SPLIT_BYTES)])
def test_a_lower_limit_of_the_caller_stays(spark, limit, expected):
    caller = spark.newSession()
    caller.conf.set("spark.sql.files.maxPartitionBytes", limit)
    scanning = session.scan_session(caller)
    assert int(scanning.conf.get("spark.sql.files.maxPartitionBytes").rstrip("b")) == expected
    assert caller.conf.get("spark.sql.files.maxPartitionBytes") == limit
