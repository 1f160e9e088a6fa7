"""Links between the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into pieces of its bytes. Sorted by start, the tokens of both fall into
groups: a group ends where a token starts at or past the furthest end so far, which is where tokens
of both kinds end together. Inside a group all tokens with overlapping bytes are linked.

Neither tokenizer merges across the start of a run of white space that begins with a space. So
a text is cut there, and each distinct part is tokenised and aligned once per batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.text_batches import text_batches
from paddock.operators.broadcast import bounded_broadcast
from paddock.operators.spread import scratch_table
from paddock.session import ship_package
from paddock.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# How byte-level tokenizers cut a text before they merge bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_BORDER = re.compile(r"(?<=\S)(?= )")
SPACE_MARK = "▁"
# Distinct pairs of linked ids broadcast at most, 25 bytes each; more are joined by a shuffle.
MAX_BROADCAST_PAIRS = 4_000_000
# Tokens and links take about 70 times the text they come from.
BATCH_BYTES = 2 << 20
# A pair of ids as one number: first id * PAIR_BASE + second id.
PAIR_BASE = 1 << 32


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def id_texts(bits: int) -> list[str]:
    """Every id of so many bits as text, followed by each of four marks."""
    return [f"{i}{mark}" for i in range(1 << bits) for mark in ",|;\n"]


class ByteTokens:
    """A byte-level tokenizer read from its JSON file; its ids follow the order of merges."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        special = {i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special}
        symbols = byte_symbols()
        self.bytes = [b""] * tokenizer.get_vocab_size()
        for token, i in tokenizer.get_vocab().items():
            if i not in special:
                self.bytes[i] = bytes(symbols[c] for c in token)
        self.sizes = np.array([len(token) for token in self.bytes])
        ranks = {token: i for i, token in enumerate(self.bytes) if token}
        self._encoding = tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part of a text."""
        # Parts that end in white space would merge with the next one; the others are joined.
        solid = [i for i, part in enumerate(parts) if not part[-1].isspace()]
        ids: list[list[int]] = [[]] * len(parts)
        joined = np.array(self._encoding.encode_ordinary("".join([parts[i] for i in solid])), dtype=np.int64)
        ends = np.cumsum(self.sizes[joined])
        cuts = np.searchsorted(ends, np.cumsum([len(parts[i].encode()) for i in solid]), side="right").tolist()
        joined = joined.tolist()
        for i, first, last in zip(solid, [0, *cuts], cuts):
            ids[i] = joined[first:last]
        for i, part in enumerate(parts):
            if part[-1].isspace():
                ids[i] = self._encoding.encode_ordinary(part)
        return ids


class PieceTokens:
    """A sentence-piece tokenizer that puts a space before the text."""

    def __init__(self, path: str):
        import sentencepiece

        self._processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self._last_space = self._processor.encode("a ")[len(self._processor.encode("a")) :]
        self.bytes = []
        for i in range(self._processor.get_piece_size()):
            piece = self._processor.id_to_piece(i)
            if SPACE_MARK in piece.lstrip(SPACE_MARK):
                raise ValueError(f"{path} merges words: {piece}")
            is_byte = self._processor.is_byte(i)
            self.bytes.append(bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(SPACE_MARK, " ").encode())
        self.sizes = np.array([len(token) for token in self.bytes])

    def encode(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part of a text; parts begin with the space that is added."""
        ids = self._processor.encode([part[1:] for part in parts], num_threads=1)
        # No space is added to nothing, so a space that ends a text is encoded behind a letter.
        return [self._last_space if part == " " else found for part, found in zip(parts, ids)]


def _ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each first on, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(firsts - (np.cumsum(counts) - counts), counts)


class PartAlignment:
    """Groups and links of many parts at once.

    ``usable`` tells the parts that both tokenizers reproduce; the others have no tokens. Counts,
    ``groups`` and ``links`` (pairs of ids, part after part) are those of each part."""

    def __init__(self, parts: list[str], a: ByteTokens, b: PieceTokens):
        ids = [a.encode(parts), b.encode(parts)]
        wanted = [part.encode() for part in parts]
        self.usable = np.array(
            [
                b"".join([a.bytes[i] for i in x]) == text == b"".join([b.bytes[i] for i in y])
                for x, y, text in zip(*ids, wanted)
            ],
            dtype=bool,
        )
        self.n_a, self.n_b = (np.array([len(x) for x in side], dtype=np.int64) * self.usable for side in ids)
        flat = [np.array([i for x, ok in zip(side, self.usable) if ok for i in x], dtype=np.int64) for side in ids]
        sizes = [side.sizes[i] for side, i in zip((a, b), flat)]
        end = [np.cumsum(s) for s in sizes]
        start = [e - s for e, s in zip(end, sizes)]
        part = np.concatenate([np.repeat(np.arange(len(parts)), n) for n in (self.n_a, self.n_b)])
        group = self._groups(np.concatenate(start), np.concatenate(end))
        self.groups = self._group_texts(flat, part, group, len(parts))
        heads = np.unique(group, return_index=True)[1]
        self.n_groups = np.bincount(part[heads], minlength=len(parts))
        first = np.searchsorted(end[1], start[0], side="right")
        count = np.searchsorted(start[1], end[0], side="left") - first
        self.links = np.repeat(flat[0], count) * PAIR_BASE + flat[1][_ranges(first, count)]
        self.n_links = np.bincount(part[: len(flat[0])], weights=count, minlength=len(parts)).astype(np.int64)

    @staticmethod
    def _groups(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each token's group: overlapping intervals are coalesced."""
        order = np.lexsort((start,))
        furthest = np.maximum.accumulate(end[order])
        group = np.zeros(len(start), dtype=np.int64)
        group[order[1:]] = np.cumsum(start[order[1:]] >= furthest[:-1])
        return group

    @staticmethod
    def _group_texts(ids: list[np.ndarray], part: np.ndarray, group: np.ndarray, n_parts: int) -> np.ndarray:
        """Per part its groups as ``a1,a2|b1;a3|b2``."""
        side = np.repeat([0, 1], [len(i) for i in ids])
        order = np.lexsort((group * 2 + side,))
        cell = (group * 2 + side)[order]
        # What follows a token: another of its side, the other side, another group, another part.
        mark = np.zeros(len(order), dtype=np.int64)
        mark[:-1] = np.where(cell[1:] == cell[:-1], 0, np.where(side[order][:-1] == 0, 1, 2))
        mark[:-1][part[order][1:] != part[order][:-1]] = 3
        mark[-1:] = 3
        names = id_texts(int(np.concatenate(ids).max(initial=0)).bit_length())
        texts = "".join([names[i] for i in (np.concatenate(ids)[order] * 4 + mark).tolist()]).split("\n")[:-1]
        found = np.full(n_parts, "", dtype=object)
        found[np.unique(part)] = texts
        return found


OUTPUT = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a:int,b:int,links:int>>"
)


def _aligned_rows(byte_path: str, piece_path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteTokens(byte_path), PieceTokens(piece_path)
        for batch in text_batches(batches, limit=BATCH_BYTES):
            yield _align_batch(batch, a, b)

    return run


def _align_batch(batch: pa.RecordBatch, a: ByteTokens, b: PieceTokens) -> pa.RecordBatch:
    cut = [PART_BORDER.split(" " + text) if text else [] for text in batch.column("text").to_pylist()]
    size = np.array([len(parts) for parts in cut], dtype=np.int64)
    code, distinct = pd.factorize(np.array([part for parts in cut for part in parts], dtype=object))
    known = PartAlignment(list(distinct), a, b)
    row = np.repeat(np.arange(len(cut)), size)
    # One part that a tokenizer does not reproduce leaves the whole text without tokens.
    usable = np.ones(len(cut), dtype=bool)
    usable[row[~known.usable[code]]] = False
    code, row = code[usable[row]], row[usable[row]]
    size = np.where(usable, size, 0)

    def total(per_part: np.ndarray) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(per_part[code])])
        ends = np.cumsum(size)
        return pa.array(sums[ends] - sums[ends - size])

    count = known.n_links[code]
    pair, pair_code = np.unique(known.links, return_inverse=True)
    linked = pair_code[_ranges((np.cumsum(known.n_links) - known.n_links)[code], count)]
    held, times = np.unique(np.repeat(row, count) * max(len(pair), 1) + linked, return_counts=True)
    offsets = np.searchsorted(held, np.arange(len(cut) + 1) * max(len(pair), 1)).astype(np.int32)
    pairs = pair[held % max(len(pair), 1)]
    links = pa.StructArray.from_arrays(
        [pa.array(c.astype(np.int32)) for c in (pairs // PAIR_BASE, pairs % PAIR_BASE, times)], ["a", "b", "links"]
    )
    groups = [";".join(texts) for texts in np.split(known.groups[code], np.cumsum(size)[:-1])]
    return pa.RecordBatch.from_arrays(
        [
            batch.column("id"),
            *map(total, (known.n_a, known.n_b, known.n_groups, known.n_links)),
            pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets), links),
        ],
        ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
    )


def align_tokens(
    docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: (``id_col``, n_a, n_b, n_groups, n_links, groups, links).

    The text with a space before it is encoded by the byte-level tokenizer in ``byte_path`` (a) and
    by the sentence-piece model in ``piece_path`` (b), without special tokens. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``: the ids of each group in order. ``links`` holds each linked pair of ids
    with the number of its links. Null and empty texts, and texts that the tokens of one side
    do not reproduce byte by byte, have no tokens: counts of 0, empty ``groups`` and ``links``.
    Ids may be null or repeated. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(_aligned_rows(byte_path, piece_path), f"id {id_type}, {OUTPUT}").withColumnRenamed("id", id_col)


def with_link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` (see ``align_tokens``) with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair's count is the number of rows that hold it linked. ``n_best`` counts a row's links whose
    pair has the highest count of its id on side a, ties included; ``count_sum`` adds up the
    counts of all its links.
    """
    rows = scratch_table(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments")
    held = rows.select("_row", F.inline("links"))
    # One id has at most as many pairs as the other vocabulary has ids.
    of_a = Window.partitionBy("_a")
    counts = held.groupBy(F.col("a").alias("_a"), F.col("b").alias("_b")).agg(F.count(F.lit(1)).alias("_count"))
    ranked = scratch_table(counts.withColumn("_best", F.col("_count") == F.max("_count").over(of_a)), "pair-counts")
    support = (
        held.join(bounded_broadcast(ranked, MAX_BROADCAST_PAIRS), (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")))
        .groupBy(F.col("_row").alias("_of"))
        .agg(
            F.sum(F.when(F.col("_best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("links") * F.col("_count")).alias("count_sum"),
        )
    )
    zero = F.lit(0).cast("long")
    return rows.join(support, F.col("_row") == F.col("_of"), "left").select(
        *[c for c in aligned.columns if c != "links"],
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
    )


def aligned_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document how the tokens of two public tokenizers line up. Their files are looked up in
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        read_table(spark, source_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER)
    )
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    found = with_link_support(aligned.withColumn("_digest", digest).drop("groups"))
    return found.withColumnRenamed("_digest", "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
