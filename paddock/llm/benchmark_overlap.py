"""Documents cleared of benchmark passages, found by shared runs of ten words.

The windows of all benchmark items form a hash set that is broadcast while the documents are
scanned. A scan looks up one hash per word and keeps the few places that match. The words there
are then compared with the windows themselves, so hash collisions never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exact_dedup import normalised
from paddock.operators.broadcast import bounded_broadcast
from paddock.operators.spread import scratch_table
from paddock.sources.tables import read_table

WINDOW_WORDS = 10
# All ASCII characters but letters and digits.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"
# A word with the separators before it, or what follows the last word.
PIECE = f"[{SEPARATORS}]*{WORD}|[{SEPARATORS}]+$"
# Hashes of windows broadcast at most, 8 bytes each; more are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 2_000_000


def _words(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    return F.regexp_extract_all(normalised(text), F.lit(WORD), F.lit(0))


def _starts(words: Column, length: Column) -> Column:
    """Where windows of ``length`` words begin, from 0."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _window_hash(words: Column, start: Column, length: Column) -> Column:
    return F.xxhash64(F.slice(words, start + 1, length))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(hash, length, words, items) of every distinct window of the benchmark items.

    A window is ten consecutive words; an item with fewer words is one window, and one without
    words has none. ``items`` are the ids, as strings, of the items that hold the window.
    """
    items = benchmark.select(F.col(f"`{id_col}`").cast("string").alias("_item"), _words(F.col(f"`{text_col}`")).alias("_words"))
    length = F.least(F.size("_words"), F.lit(WINDOW_WORDS))
    windows = items.where(F.size("_words") > 0).select(
        "_item", length.alias("length"), F.explode(F.transform(_starts(F.col("_words"), length), lambda i: F.slice("_words", i + 1, length))).alias("words")
    )
    return (
        windows.groupBy("length", "words")
        .agg(F.collect_set("_item").alias("items"))
        .select(F.xxhash64("words").alias("hash"), "length", "words", "items")
    )


def _matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Per text, by its digest ``_key``, the places whose window hashes are in the benchmark."""
    lengths = F.array(*[F.lit(r.length) for r in windows.select("length").distinct().collect()]).cast("array<int>")
    places = F.flatten(
        F.transform(
            lengths,
            lambda n: F.transform(
                _starts(F.col("_words"), n),
                lambda i: F.struct(i.alias("start"), _window_hash(F.col("_words"), i, n).alias("hash")),
            ),
        )
    )
    # Equal texts match in the same places, so these are kept once, whatever the number of copies.
    found = (
        texts.select("_key", F.inline(places))
        .join(bounded_broadcast(windows.select("hash").distinct(), MAX_BROADCAST_WINDOWS), "hash", "left_semi")
        .distinct()
    )
    return (
        found.join(windows, "hash")
        .groupBy(F.col("_key").alias("_matched"))
        .agg(F.collect_list(F.struct("start", "length", "words", "items")).alias("_places"))
    )


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with ``n_words``, ``hit_words`` and ``items``.

    ``hit_words`` are the numbers, from 0, of the words inside any occurrence of a benchmark
    window (see ``benchmark_windows``), ``items`` the sorted ids of the items that occur. Words are
    runs of ASCII letters, digits and characters outside ASCII, compared with A-Z lower-cased.
    Null texts have no words. Rows may repeat, and columns may have any name.
    """
    windows = scratch_table(benchmark_windows(benchmark), "benchmark-windows")
    text = F.col("row")[text_col]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    keyed = rows.withColumn("_key", F.unhex(F.sha2(normalised(text), 256)))
    # Written out, so that Spark knows the size and shuffles the texts only for very many matches.
    matches = scratch_table(_matches(keyed.select("_key", _words(text).alias("_words")), windows), "benchmark-matches")
    verified = F.filter("_places", lambda p: F.slice("_words", p["start"] + 1, p["length"]) == p["words"])
    joined = keyed.join(matches, F.col("_key") == F.col("_matched"), "left").withColumn("_words", _words(text))
    hit = F.array_distinct(F.flatten(F.transform("_places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("_places", lambda p: p["items"]))))
    return joined.withColumn("_places", verified).select(
        "row",
        F.coalesce(F.size("_words"), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(hit, F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window."""
    return find_overlaps(docs, benchmark, text_col).where(F.size("hit_words") == 0).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the words inside benchmark windows cut out of ``text_col``, each with the
    separators before it. Other texts stay as they are."""
    found = find_overlaps(docs, benchmark, text_col)
    text = F.col("row")[text_col]
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), "hit_words")
    cut = F.array_join(F.transform(kept, lambda i: F.get("_pieces", i)), "")
    changed = found.withColumn("_pieces", pieces).withColumn("_text", F.when(F.size("hit_words") > 0, cut).otherwise(text))
    return changed.select(
        *[F.col("_text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its words inside benchmark windows and a digest of the items that occur."""
    found = find_overlaps(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
