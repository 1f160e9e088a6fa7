"""Exact deduplication that shuffles only rows which may have a copy.

Pass one inserts every text's hash into a blocked Bloom filter and keeps the bits that were
hit more than once. Pass two tests each row against these bits. A row that misses one has no
copy and passes straight through; the others are grouped by their SHA-256, so the result is
exact whatever the filter lets through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.spread import scratch_table
from paddock.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# bitmap_construct_agg builds bitmaps of this many bits (4 KB).
BLOCK_BITS = 32768
BITS_PER_ROW = 16
# At most 65,536 blocks, 256 MB: the size bound of the broadcast filter. Beyond 134 million
# rows the filter lets more rows through to the grouping.
MAX_BLOCKS = 1 << 16


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and all else kept; null as empty."""
    text = F.coalesce(text, F.lit(""))
    # On pure ASCII lower() does the same, much faster than translate().
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _positions(key: Column, blocks: int) -> tuple[Column, Column, Column]:
    """A key's block and its two bits there."""
    second = F.xxhash64(key, F.lit(1))
    return (
        F.pmod(key, F.lit(blocks)),
        F.pmod(second, F.lit(BLOCK_BITS)),
        F.pmod(F.shiftright(second, 20), F.lit(BLOCK_BITS)),
    )


def repeated_bits(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Pass one over 64-bit ``key``: (_block, _bits) of the bits hit more than once, and the
    number of blocks that the filter was laid out for."""
    blocks = min(MAX_BLOCKS, max(16, -(-keys.count() * BITS_PER_ROW // BLOCK_BITS)))
    block, one, two = _positions(F.col(key), blocks)
    bits = (
        keys.select(block.alias("_block"), F.explode(F.array_distinct(F.array(one, two))).alias("_bit"))
        .groupBy("_block", "_bit")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .where("_hits > 1")
        .groupBy("_block")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    return bits, blocks


def with_suspicion(df: DataFrame, key: Column, bits: DataFrame, blocks: int) -> DataFrame:
    """Pass two: ``df`` with boolean ``_suspect``, false only where ``key`` occurs once."""
    block, one, two = _positions(F.col("_key"), blocks)

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("_bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.call_function("shiftright", byte, F.pmod(bit, F.lit(8)).cast("int")).bitwiseAND(1) == 1

    keyed = df.withColumn("_key", key)
    return (
        keyed.join(F.broadcast(bits.withColumnRenamed("_block", "_at")), block == F.col("_at"), "left")
        .withColumn("_suspect", F.coalesce(is_set(one) & is_set(two), F.lit(False)))
        .drop("_at", "_bits", "_key")
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (``id_col``, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row with
    the largest id stays; a null id loses to any other. Rows repeated with their id are
    counted each, and all rows with the id that stays are marked kept. Other columns are not
    read.
    """
    rows = scratch_table(
        docs.select(F.col(id_col).alias("_id"), F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("_digest")),
        "digests",
    )
    bits, blocks = repeated_bits(rows.select(F.xxhash64("_digest").alias("_key")), "_key")
    flagged = with_suspicion(rows, F.xxhash64("_digest"), bits, blocks)
    suspects = scratch_table(flagged.where("_suspect").drop("_suspect"), "suspects")
    # Counted with map-side sums and written out: the join below then reads two plain tables,
    # which lets Spark split a digest that many rows share.
    groups = scratch_table(
        suspects.groupBy(F.col("_digest").alias("_group")).agg(
            F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size")
        ),
        "copy-groups",
    )
    single = flagged.where("NOT _suspect").select(
        "_id", "_digest", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_size")
    )
    grouped = suspects.join(groups, F.col("_digest") == F.col("_group")).select("_id", "_digest", "_keep", "_size")
    return single.unionByName(grouped).select(
        F.col("_id").alias(id_col),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one whole row for each text, the one with the largest id.

    Equality is that of ``mark_copies``. Of repeated rows one stays; rows with a null id are
    dropped only for a copy. All columns of ``docs`` are kept, whatever their names.
    """
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    text = normalised(F.col("_row")[text_col])
    bits, blocks = repeated_bits(inner.select(F.xxhash64(text).alias("_key")), "_key")
    flagged = with_suspicion(inner, F.xxhash64(text), bits, blocks)
    last = F.max_by("_row", F.struct(F.col("_row")[id_col]))
    kept = flagged.where("_suspect").groupBy(F.sha2(text, 256)).agg(last.alias("_row")).select("_row")
    return flagged.where("NOT _suspect").select("_row").unionByName(kept).select("_row.*")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return mark_copies(read_table(spark, source_dir, "documents"))
