"""Range-partitioned running aggregates against pandas, with a hot group and nulls."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paddock.operators.running import running_aggregates, session_starts


@pytest.mark.parametrize("exclusive", [False, True])
def test_running_sums_and_maxima(spark, exclusive):
    rng = random.Random(3)
    groups = ["hot"] * 4000 + [None] * 300 + [f"g{i}" for i in range(500)]
    rows = list({(g, rng.random()): rng.randint(-5, 60) for g in groups}.items())
    df = spark.createDataFrame([(g, t, v) for (g, t), v in rows], "g string, t double, v long")
    out = running_aggregates(df, ["g"], "t", sums=["v"], maxes=["t"], exclusive=exclusive, num_ranges=12).toPandas()
    pdf = df.toPandas().sort_values(["g", "t"], na_position="first")
    key = pdf["g"].fillna("<null>")
    expected_sum = pdf.groupby(key)["v"].cumsum()
    expected_max = pdf.groupby(key)["t"].cummax()
    if exclusive:
        expected_sum = expected_sum - pdf["v"]
        expected_max = pdf.groupby(key)["t"].shift(1)
    pdf = pdf.assign(es=expected_sum, em=expected_max)
    merged = pdf.merge(out, on=["g", "t"], how="outer")
    assert len(merged) == len(pdf) == len(out)
    assert (merged["es"] == merged["run_v"]).all()
    assert ((merged["em"] == merged["run_t"]) | (merged["em"].isna() & merged["run_t"].isna())).all()


def test_sessions_across_ranges(spark):
    rng = random.Random(11)
    rows = set()
    for g in ["hot"] * 3000 + [None] * 200 + [f"f{i}" for i in range(300)]:
        rows.add((g, float(rng.randint(0, 400_000))))
    df = spark.createDataFrame(sorted(rows, key=str), "g string, t double")
    gap = 1800.0
    out = session_starts(df, ["g"], "t", gap, num_ranges=11).toPandas()
    pdf = df.toPandas().sort_values(["g", "t"], na_position="first")
    key = pdf["g"].fillna("<null>")
    prev = pdf.groupby(key)["t"].shift(1)
    starts = pdf["t"].where(prev.isna() | (pdf["t"] - prev > gap))
    pdf["expected"] = starts.groupby(key).ffill()
    merged = pdf.merge(out, on=["g", "t"], how="outer")
    assert len(merged) == len(pdf) == len(out)
    assert (merged["expected"] == merged["session_start"]).all()


def test_sums_above_double_precision_stay_exact(spark):
    rows = [("a", i, 2**55 + 1) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    out = running_aggregates(df, ["g"], "t", sums=["v"], num_ranges=5).collect()
    assert {r["t"]: r["run_v"] for r in out} == {i: (i + 1) * (2**55 + 1) for i in range(20)}


def test_sessions_keep_late_years_and_empty_input(spark):
    rows = [("a", 0, "1970-01-01 00:00:00"), ("a", 253402300799, "9999-12-31 23:59:59")]
    df = spark.createDataFrame(rows, "g string, t long, text string").withColumn("time", F.expr("cast(text as timestamp_ntz)"))
    out = session_starts(df, ["g"], "t", 1800, num_ranges=3)
    assert sorted(r["session_start"] for r in out.select("session_start", F.col("time").cast("string")).collect()) == [0, 253402300799]
    assert session_starts(df.where("t < 0"), ["g"], "t", 1800).count() == 0


def test_running_sums_stay_in_the_jvm(spark):
    df = spark.range(10).selectExpr("id % 2 AS g", "id AS t", "id AS v")
    plan = running_aggregates(df, ["g"], "t", sums=["v"])._jdf.queryExecution().toString()
    assert "Python" not in plan and "InPandas" not in plan
