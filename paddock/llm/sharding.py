"""Sharding: cut a corpus into a fixed number of shards of nearly equal bytes.

Rows with equal texts are atomic: they share a shard, so a later reader meets all copies
together. Texts are ordered by their hash. A group of copies larger than an even share has a
shard of its own. For the others, the smallest capacity that lets a greedy walk fill at most
the shards left is found by binary search, and all of these shards are cut as evenly as that
capacity allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.spread import bucket_count, running_sums, scratch_table
from paddock.sources.tables import read_table

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
# Equal texts always fall into one hash range, so ranges are atomic too. Their number bounds
# what the driver holds; one range is 1/65536 of the texts, far below a shard.
HASH_RANGES = 1 << 16


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Start positions of the shards when each takes groups in order while they fit."""
    cuts, load = [], None
    for i, size in enumerate(sizes):
        if load is None or load + size > capacity:
            cuts.append(i)
            load = 0
        load += size
    return cuts


def least_capacity(sizes: list[int], shards: int) -> int:
    """The smallest possible largest total of at most ``shards`` contiguous shards."""
    low, high = max(max(sizes), -(-sum(sizes) // shards)), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Start positions of ``shards`` contiguous shards whose largest total is minimal, or of one per group if these are fewer.

    Each shard ends as near to an even share of what is left as the later ones allow.
    """
    if not sizes:
        return []
    capacity, count, sums = least_capacity(sizes, shards), len(sizes), [0, *accumulate(sizes)]
    furthest = [bisect_right(sums, start + capacity) - 1 for start in sums]
    # Shards that the groups from a position on need at least.
    needed = [0] * (count + 1)
    for i in reversed(range(count)):
        needed[i] = needed[furthest[i]] + 1
    cuts = [0]
    for left in range(min(shards, count) - 1, 0, -1):
        start = cuts[-1]
        share = sums[start] + (sums[-1] - sums[start]) / (left + 1)
        end = bisect_left(sums, share)
        if share - sums[end - 1] < sums[end] - share:
            end -= 1
        end = min(max(end, start + 1), furthest[start], count - left)
        while needed[end] > left:
            end += 1
        cuts.append(end)
    return cuts


def place_groups(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """Positions of the groups with a shard of their own, and start positions of the shards that hold the others."""
    alone: list[int] = []
    left = sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free = shards - len(alone)
        if free == 1 or sizes[i] * free <= left:
            break
        alone.append(i)
        left -= sizes[i]
    others = sorted(set(range(len(sizes))) - set(alone))
    # Groups just over an even share can pack better with their neighbours.
    if alone and others and least_capacity([sizes[i] for i in others], shards - len(alone)) > least_capacity(sizes, shards):
        alone, others = [], list(range(len(sizes)))
    return alone, [others[c] for c in minimax_cuts([sizes[i] for i in others], shards - len(alone))]


def shard_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per input row: (``id_col``, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as an empty one. ``slot``
    numbers a shard's rows from 0 without gaps. Repeated rows each get a slot. No shard is empty
    unless there are fewer texts than shards. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = scratch_table(
        docs.select(
            F.col(id_col).alias("_id"),
            (F.octet_length(text) + F.lit(ROW_OVERHEAD_BYTES)).cast("long").alias("_size"),
            F.crc32(text.cast("binary")).alias("_crc32"),
            F.pmod(F.xxhash64(text), F.lit(HASH_RANGES)).cast("int").alias("_range"),
        ),
        "sharding",
    )
    ranges = rows.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    ranges.sort(key=lambda r: r["_range"])
    alone, cuts = ([ranges[i]["_range"] for i in found] for found in place_groups([r["bytes"] for r in ranges], shards))
    shard: Column = reduce(lambda a, b: a + b, [(F.col("_range") >= c).cast("int") for c in cuts[1:]], F.lit(0))
    for number, large in enumerate(alone, len(cuts)):
        shard = F.when(F.col("_range") == large, number).otherwise(shard)
    placed = running_sums(
        rows.withColumn("_shard", shard),
        "_shard",
        ["_id", "_crc32", "_size"],
        {"_slot": F.lit(1)},
        bucket_count(sum(r["rows"] for r in ranges)),
    )
    return placed.select(
        F.col("_id").alias(id_col),
        F.col("_size").alias("size"),
        F.col("_crc32").alias("text_crc32"),
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes. The ``bytes`` law moves rows freely when
    a shard is added, so there is no ``grown_shard``."""
    return shard_texts(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
