"""Mixing sources to target weights by drawing fixed-length blocks of words.

The words of each source form one stream, its documents in hash order, cut into blocks. A
source's target gives its number of slots in the mix. Every slot draws an output shard, so a
shard's counts per source are a multinomial draw in which each source's total is fixed to its
target. A pseudorandom index permutation per source maps slots to blocks, and blocks are
joined to the documents in them by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.spread import bucket_count, running_sums, scratch_table
from paddock.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Sources in code point order weigh 5, 2, 1, 5, 2, 1, ...
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
BLOCK_WORDS = 2048
SLOTS_PER_SHARD = 4096
SLOTS_PER_CHUNK = 1024
SEED = 17
# Rounds of the block permutation; each moves about half of the indexes.
ROUNDS = 24


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets per source from (source, size): (source, source_size, target).

    All sources share ``MIX_SHARE`` of the total by weight; a source stops at ``MAX_REPEATS``
    times its size and its excess goes to the others by weight. With the sources sorted by
    cap over weight, the first whose equal share fits under its cap sets the level of all
    that follow. The windows hold one row per source.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy("_ratio", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weight = F.element_at(weights, (F.pmod("_rank", F.lit(len(WEIGHTS))) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(MAX_REPEATS)
    left = F.col("_total") - F.coalesce(F.sum("_cap").over(by_ratio), F.lit(0.0))
    first_fit = F.struct("_ratio", "_rank", "_level")
    weight_left = F.col("_weights") - F.coalesce(F.sum("_weight").over(by_ratio), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_rank", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(MIX_SHARE))
        .withColumn("_weights", F.sum("_weight").over(everything))
        .withColumn("_level", left / weight_left)
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_ratio"), first_fit)).over(everything)["_level"])
        .select(
            "source",
            "source_size",
            F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))).alias("target"),
        )
    )


def block_index(at: Column, blocks: Column, source: Column | None = None) -> Column:
    """The block that slot ``at`` of a pass takes: a pseudorandom permutation of 0 to ``blocks`` - 1 for each
    ``source``, with the last in its place.

    Each round pairs the indexes x and k - x for a random k and swaps a pair or not by a random bit, so
    every round is a permutation of a range of any size.
    """
    source = F.lit(0) if source is None else source
    others = F.greatest(blocks - 1, F.lit(1)).cast("long")

    def swap_or_not(x: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit(SEED), source, number), others) - x, others)
        bit = F.pmod(F.xxhash64(F.lit(SEED + 1), source, number, F.greatest(x, partner)), F.lit(2))
        return F.when(bit == 0, x).otherwise(partner)

    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), at.cast("long"), swap_or_not)
    return F.when(at == blocks - 1, at.cast("long")).otherwise(mixed)


def _slots(targets: DataFrame) -> DataFrame:
    """One row per slot of the mix: (_source, _index, _words, _pass, _shard).

    A source passes over its blocks as often as its target holds its size; a last pass takes
    the words that remain and trims its last block. The short block at a stream's end comes
    last in the permutation, so every other slot holds a full block.
    """
    sized = targets.where("source_size > 0 AND target > 0").select(
        F.struct("source").alias("_source"),
        F.col("source_size").alias("_size"),
        F.round("target").cast("long").alias("_take"),
        F.ceil(F.col("source_size") / F.lit(BLOCK_WORDS)).alias("_blocks"),
    )
    slots = F.expr(f"_take DIV _size * _blocks + CAST(ceil((_take % _size) / {BLOCK_WORDS}) AS BIGINT)")
    total = sized.select(F.sum(slots).alias("n")).first()["n"] or 0
    shards = max(1, -(-total // SLOTS_PER_SHARD))
    numbered = (
        sized.withColumn("_slots", slots)
        .where("_slots > 0")
        .withColumn("_chunk", F.explode(F.expr(f"sequence(0, (_slots - 1) DIV {SLOTS_PER_CHUNK})")))
        .repartition("_source", "_chunk")
        .withColumn("_slot", F.explode(F.expr(
            f"sequence(_chunk * {SLOTS_PER_CHUNK}, least(_slots, (_chunk + 1) * {SLOTS_PER_CHUNK}) - 1)"
        )))
    )
    at = F.col("_slot") % F.col("_blocks")
    return (
        numbered.withColumn("_pass", F.expr("_slot DIV _blocks"))
        .withColumn("_at", at)
        .withColumn("_index", block_index(at, F.col("_blocks"), F.col("_source")))
        .withColumn("_left", F.least(F.col("_take") - F.col("_pass") * F.col("_size"), F.col("_size")) - F.col("_at") * BLOCK_WORDS)
        .select(
            "_source",
            "_index",
            F.least(F.lit(BLOCK_WORDS), "_left").alias("_words"),
            F.col("_pass").cast("int").alias("_pass"),
            F.pmod(F.xxhash64(F.lit(SEED), "_source", "_slot"), F.lit(shards)).alias("_shard"),
        )
    )


def _streams(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` (_row, _id, _text_hash, source, size) as streams: adds _source and _start, the words of the
    same source before the row. The order rests on ids and texts alone, so it does not depend on how the
    input is split; rows equal in both are interchangeable."""
    return running_sums(
        rows.withColumn("_source", F.struct("source")), "_source", ["_id", "_text_hash"], {"_start": F.col("size")}, bucket_count(count)
    )


def _taken(streams: DataFrame, slots: DataFrame) -> DataFrame:
    """The parts of rows that the mix takes: (_row, _pass, _shard, _from, _to), in words of the row."""
    blocks = F.expr(f"sequence(_start DIV {BLOCK_WORDS}, (_start + size - 1) DIV {BLOCK_WORDS})")
    pieces = streams.where("size > 0").select("_row", "_source", "_start", "size", F.explode(blocks).alias("_index"))
    block_start = F.col("_index") * BLOCK_WORDS
    return (
        # The slots grow with the corpus, though Spark estimates them by the few sources.
        pieces.join(slots.hint("merge"), ["_source", "_index"])
        .select(
            "_row",
            "_pass",
            "_shard",
            F.greatest(block_start - F.col("_start"), F.lit(0)).alias("_from"),
            F.least(block_start + F.col("_words") - F.col("_start"), "size").alias("_to"),
        )
        .where("_to > _from")
    )


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row: (``id_col``, size, source_size, target, taken).

    ``taken`` counts the words that the mix takes from the row, repeats included: per source
    they sum to the rounded target, and no row gives more than twice its words. Null texts
    have no words and a null source is a source. Reruns over the same rows agree. Other
    columns are not read.
    """
    rows = scratch_table(
        docs.select(
            F.monotonically_increasing_id().alias("_row"),
            F.col(id_col).alias("_id"),
            F.xxhash64(text_col).alias("_text_hash"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "mix-sizes",
    )
    targets = scratch_table(source_targets(rows), "mix-targets")
    streams = _streams(rows, rows.count())
    taken = _taken(streams, _slots(targets)).groupBy("_row").agg(F.sum(F.col("_to") - F.col("_from")).alias("taken"))
    known = targets.select(F.struct("source").alias("_source"), "source_size", "target")
    sized = rows.withColumn("_source", F.struct("source")).join(known, "_source")
    return sized.join(taken, "_row", "left").select(
        F.col("_id").alias(id_col),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )


def mix_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", shard_col: str | None = None
) -> DataFrame:
    """The mixed corpus, with the columns of ``docs`` and, if ``shard_col`` names one, the output shard.

    A row comes once for each pass of its source over its blocks that takes words from it, at
    most twice. Its text is whole, or the words taken where a block's border cuts it. Rows
    that the mix takes nothing from are left out, those without words among them. A row goes to the
    shard that drew the first of its blocks; ``shard_col`` must not be a column of ``docs``.
    """
    inner = scratch_table(
        docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")),
        "mix-input",
    )
    rows = scratch_table(
        inner.select(
            "_row",
            F.col("_doc")[id_col].alias("_id"),
            F.xxhash64(F.col("_doc")[text_col]).alias("_text_hash"),
            F.col("_doc")[source_col].alias("source"),
            word_count(F.col("_doc")[text_col]).alias("size"),
        ),
        "mix-sizes",
    )
    targets = scratch_table(source_targets(rows), "mix-targets")
    spans = (
        _taken(_streams(rows, rows.count()), _slots(targets))
        .groupBy("_row", "_pass")
        .agg(
            F.sort_array(F.collect_list(F.struct("_from", "_to"))).alias("_spans"),
            F.sum(F.col("_to") - F.col("_from")).alias("_words"),
            F.min_by("_shard", "_from").alias("_shard"),
        )
        .groupBy("_row")
        .agg(F.collect_list(F.struct("_pass", "_spans", "_words", "_shard")).alias("_passes"))
    )
    text = F.col("_doc")[text_col]
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    parts = F.transform(F.col("_take._spans"), lambda s: F.array_join(F.slice(words, s["_from"].cast("int") + 1, (s["_to"] - s["_from"]).cast("int")), ""))
    taken = F.when(F.col("_take._words") == word_count(text), text).otherwise(F.array_join(parts, ""))
    mixed = inner.join(spans, "_row").select("_doc", F.explode("_passes").alias("_take")).select("_doc", taken.alias("_text"), F.col("_take._shard").alias("_shard"))
    return mixed.select(
        *[(F.col("_text") if c == text_col else F.col("_doc")[c]).alias(c) for c in docs.columns],
        *([F.col("_shard").alias(shard_col)] if shard_col else []),
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of all documents takes from each, with its source's target."""
    return mix_report(read_table(spark, source_dir, "documents"))
