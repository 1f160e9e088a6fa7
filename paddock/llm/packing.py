"""Best-fit packing of tokenised documents into fixed-length training sequences.

Only lengths matter for the fit, and equal lengths are interchangeable. So the documents are
counted by length, and each round takes the longest length left: it sweeps the open gaps
upwards from the smallest that holds it, gives the documents to the gaps by rank, updates the
gaps and repeats. A round moves whole runs of equal gaps at once. At most ``SEQUENCE_TOKENS``
lengths exist, whatever the corpus holds; Spark counts them, ranks the pieces and places each
one by its length and rank.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.spread import bucket_count, running_sums, scratch_table
from paddock.session import ship_package
from paddock.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Word ids kept per worker, about 150 bytes each; the table starts anew when it is full.
CACHED_WORDS = 1_000_000
# ASCII punctuation without the apostrophe, which can begin a token such as 's.
END_MARKS = string.punctuation.replace("'", "")
PIECES = "_id long, piece int, start long, length long, ids_crc32 long"
PLACEMENTS = "_length long, _first long, _count long, _per long, _sequence long, _offset long"


class WordTokenizer:
    """Token ids of whole texts, with the ids of recent words kept.

    The tokenizer drops white space and never merges across it, so a text's ids are those of
    its space-separated parts in order.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit numbers."""
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            try:
                ids = b"".join(map(self._known.__getitem__, words))
            except KeyError:
                if len(self._known) > CACHED_WORDS:
                    self._known.clear()
                self._learn({w for w in words if w not in self._known})
                ids = b"".join(map(self._known.__getitem__, words))
            yield ids

    def _learn(self, words: set[str]) -> None:
        """Find the ids of words from those of their parts."""
        parts = {w: self._parts(w) for w in words}
        new = list({p for found in parts.values() for p in found if p not in self._known})
        if new:
            for part, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self._known[part] = array("I", found.ids).tobytes()
        for word, found in parts.items():
            if len(found) > 1 or found[0] != word:
                self._known[word] = b"".join([self._known[p] for p in found])

    @staticmethod
    def _parts(word: str) -> tuple[str, ...]:
        """Letters and the marks after them are tokenised apart, save for apostrophes. ASCII
        letters have the ids of their lower-case form."""
        letters = word.rstrip(END_MARKS)
        if not letters.isalpha():
            return (word,)
        if letters.isascii():
            letters = letters.lower()
        return (letters, word[len(letters) :]) if len(letters) < len(word) else (letters,)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str) -> DataFrame:
    """(_id, piece, start, length, ids_crc32) of each text's ids and closing id, cut where they
    exceed a sequence."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(tokenizer_path)
        size = 4 * SEQUENCE_TOKENS
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch["_id"], tokenizer(batch["_text"].tolist())):
                ids += END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            made = pd.DataFrame(out, columns=["_id", "piece", "start", "length", "ids_crc32"])
            yield made.astype({"_id": "Int64"})

    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return texts.mapInPandas(pieces, PIECES)


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts`` (documents per length) into sequences of ``capacity``.

    Returns runs (length, first rank, documents, documents per sequence, first sequence,
    offset): the documents of a length with these ranks fill consecutive sequences from that
    offset on.
    """
    gaps: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}
    placed = []
    sequences = 0

    def add_gap(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in open_runs:
                insort(gaps, gap)
                open_runs[gap] = []
            open_runs[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            else:
                gap, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            per = gap // length
            full = min(number, left // per)
            if full:
                placed.append((length, rank, full * per, per, first, capacity - gap))
                add_gap(gap - per * length, first, full)
                rank, left = rank + full * per, left - full * per
            if full < number:
                if left:
                    placed.append((length, rank, left, left, first + full, capacity - gap))
                    add_gap(gap - left * length, first + full, 1)
                    full, left = full + 1, 0
                add_gap(gap, first + full, number - full)
    return placed


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: (``id_col``, piece, start, length, ids_crc32, sequence_id, offset).

    A null or empty text is its closing id alone. Texts longer than a sequence are cut into
    full pieces and a rest; all others stay whole. Repeated rows are packed each. Other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    pieces = scratch_table(tokenised_pieces(docs, tokenizer_path, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = docs.sparkSession.createDataFrame(best_fit(counts), PLACEMENTS)
    ranked = running_sums(
        pieces, "length", ["_id", "piece", "ids_crc32"], {"_rank": F.lit(1)}, bucket_count(sum(counts.values()))
    )
    inside = F.col("_rank") - F.col("_first")
    # The placements are a few runs for each of at most SEQUENCE_TOKENS lengths.
    return ranked.join(
        F.broadcast(placed), (F.col("length") == F.col("_length")) & (inside >= 0) & (inside < F.col("_count"))
    ).select(
        F.col("_id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("_sequence") + F.floor(inside / F.col("_per"))).alias("sequence_id"),
        (F.col("_offset") + inside % F.col("_per") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read_table(spark, source_dir, "documents"), path)
