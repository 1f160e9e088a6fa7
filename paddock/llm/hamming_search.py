"""Exact top-k search in Hamming space with incremental multi-index hashing.

A 64-bit code is cut into segments, each with an index of its own. In round r a query looks up,
per segment, all values that differ from its own in exactly r bits. After that round every code
within segments * (r + 1) - 1 bits has been found, so a query is finished once its k-th
distance is no larger. Equal codes are searched once and keep their k smallest ids only; no
others of them can be in a result.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.spread import scratch_table
from paddock.sources.tables import read_table

BITS = 64
NEIGHBOURS = 10
QUERY_STEP = 50


def sign_code(vector: Column) -> Column:
    """The signs of a vector's values as a 64-bit code; null for a null or empty vector, an error for over 64 values."""
    bits = F.transform(vector, lambda v, i: F.when(v > 0, F.expr("1L")).otherwise(F.expr("0L")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))
    too_long = F.raise_error(F.lit(f"a vector has more than {BITS} values")).cast("long")
    return F.when(F.size(vector) > BITS, too_long).when(F.size(vector) > 0, code)


def segments(codes: int) -> list[tuple[int, int]]:
    """(shift, width) of each segment; at most log2 of the number of codes wide, so that most
    looked-up values hold a code however many there are."""
    number = min(16, math.ceil(BITS / math.log2(max(codes, 16))))
    edges = [BITS * i // number for i in range(number + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _value(code: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(code, shift).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))


def _lookups(parts: list[tuple[int, int]], radius: int) -> Column:
    """(part, value) of all segment values this many bits from those of ``_query``."""
    found = []
    for part, (shift, width) in enumerate(parts):
        flips = [sum(1 << b for b in bits) for bits in combinations(range(width), radius)]
        if flips:
            masks = F.expr(f"array({','.join(f'{flip}L' for flip in flips)})")
            own = _value(F.col("_query"), shift, width)
            found.append(_flipped(part, own, masks))
    return F.concat(*found)


def _flipped(part: int, value: Column, masks: Column) -> Column:
    return F.transform(masks, lambda m: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(m).alias("value")))


def _first_reached(parts: list[tuple[int, int]], radius: int) -> Column:
    """Whether this round and segment are the first to reach a code, so that it is taken once."""
    apart = F.col("_query").bitwiseXOR(F.col("code"))
    tests = [
        F.when(F.lit(i) < F.col("part"), F.bit_count(_value(apart, *p)) > radius).otherwise(F.bit_count(_value(apart, *p)) >= radius)
        for i, p in enumerate(parts)
    ]
    return reduce(lambda a, b: a & b, tests)


def search(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries``; both are (id, code).

    Returns (query_id, rank, neighbor_id, distance), equal distances by smaller id. A query that
    is itself in ``codes`` finds itself. Rows without a code are neither searched nor found; a
    table with fewer than ``k`` rows gives all of them. Repeated rows are found each, and a
    repeated query is answered each time.
    """
    by_id = Window.partitionBy("code").orderBy("id")
    index = scratch_table(
        codes.where("code IS NOT NULL")
        .withColumn("_n", F.row_number().over(by_id))
        .where(F.col("_n") <= k)
        .groupBy("code")
        .agg(F.collect_list("id").alias("ids")),
        "codes",
    )
    parts = segments(index.count())
    values = F.array(*[F.struct(F.lit(i).alias("part"), _value(F.col("code"), *p).alias("value")) for i, p in enumerate(parts)])
    postings = scratch_table(
        index.select("code", F.size("ids").alias("_copies"), F.explode(values).alias("_s")).select("_s.*", "code", "_copies"),
        "postings",
    )
    asked = queries.where("code IS NOT NULL")
    waiting = scratch_table(asked.select(F.col("code").alias("_query"), F.lit(BITS).alias("_bound")).distinct(), "queries")
    nearer = Window.partitionBy("_query").orderBy("_distance").rangeBetween(Window.unboundedPreceding, -1)
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    finished = []
    best = codes.sparkSession.createDataFrame([], "_query long, code long, _copies int, _distance int")
    for radius in range(max(width for _, width in parts) + 1):
        distance = F.bit_count(F.col("_query").bitwiseXOR(F.col("code")))
        hits = (
            # A few queries in one file still make many lookups, so they are dealt to all tasks.
            waiting.repartition(tasks, "_query")
            .select("_query", "_bound", F.explode(_lookups(parts, radius)).alias("_look"))
            .select("_query", "_bound", "_look.*")
            # Each query row becomes many lookups, more than Spark's estimate lets it broadcast.
            .hint("merge")
            .join(postings, ["part", "value"])
            .where(_first_reached(parts, radius) & (distance <= F.col("_bound")))
            .select("_query", "code", "_copies", distance.alias("_distance"))
        )
        # All codes at the k-th distance stay, as their ids decide among them.
        best = scratch_table(
            best.unionByName(hits)
            .withColumn("_before", F.coalesce(F.sum("_copies").over(nearer), F.lit(0)))
            .where(F.col("_before") < k)
            .drop("_before"),
            f"nearest-{radius}",
        )
        bounds = best.groupBy("_query").agg(F.max("_distance").alias("_far"), F.sum("_copies").alias("_found"))
        bound = F.when(F.col("_found") >= k, F.col("_far")).otherwise(F.lit(BITS))
        known = scratch_table(
            waiting.select("_query").join(bounds, "_query", "left").select("_query", F.coalesce(bound, F.lit(BITS)).alias("_bound")),
            f"bounds-{radius}",
        )
        covered = len(parts) * (radius + 1) - 1
        waiting = known.where(F.col("_bound") > covered)
        finished.append(best.join(known.where(F.col("_bound") <= covered), "_query", "left_semi"))
        best = best.join(waiting, "_query", "left_semi")
        if waiting.isEmpty():
            break
    found = reduce(DataFrame.unionByName, [*finished, best])
    nearest = Window.partitionBy("_query").orderBy("distance", "neighbor_id")
    lists = scratch_table(
        found.join(index, "code")
        .select("_query", F.col("_distance").alias("distance"), F.explode("ids").alias("neighbor_id"))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .groupBy("_query")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "neighbor_id", "distance"))).alias("_found")),
        "neighbours",
    )
    return (
        asked.select(F.col("id").alias("query_id"), "code")
        .join(lists, F.col("code") == F.col("_query"))
        .select("query_id", F.inline("_found"))
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest sign codes, among all vectors, of every vector whose id is divisible by 50."""
    vectors = read_table(spark, source_dir, "embeddings")
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return search(codes, codes.where(F.col("id") % QUERY_STEP == 0))
