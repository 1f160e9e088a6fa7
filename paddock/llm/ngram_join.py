"""N-gram Jaccard self-join: documents whose sets of word n-grams are nearly the same.

Documents with equal sets are folded into one representative first. MinHash signatures of the
representatives are cut into bands, whose number and height follow from the wanted recall.
Representatives that share a band are linked to the smallest one there, and linked ones form
a candidate group. Every pair inside a group is then verified on the full n-gram sets, so each
set is shuffled once, not once per band. Pairs are counted in the task that verifies them;
only a spanning forest of the links leaves it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.spread import scratch_table
from paddock.session import ship_package
from paddock.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 160
SEED = 11
# Documents of one candidate group that are verified against each other in one task.
BLOCK = 1500
# n-grams per step of a verification: bounds its memory whatever the texts hold.
COLUMNS = 2048
BASE = 0x9E3779B97F4A7C15


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The tallest bands, and how many, that find pairs of this similarity with this chance."""
    for rows in range(32, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("no number of bands reaches the recall within the hashes")


class Shingler:
    """Hashed word n-grams of texts. The hash of any stretch of bytes is a difference of
    running sums, so all n-grams of a text are hashed at once."""

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        inverse = pow(BASE, -1, 1 << 64)
        self._powers = np.cumprod(np.full(size, BASE, dtype=np.uint64))
        self._inverses = np.cumprod(np.full(size, inverse, dtype=np.uint64))

    def __call__(self, text: str) -> np.ndarray:
        """The distinct n-grams of a lower-cased text, sorted. A shorter text is one n-gram of all
        its words; one without words has none."""
        data = np.frombuffer((" ".join(text.lower().split()) + " ").encode("utf-8", "replace"), dtype=np.uint8)
        if len(data) == 1:
            return np.empty(0, dtype=np.uint64)
        if len(data) > len(self._powers):
            self._grow(2 * len(data))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)])])
        ends = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        last = ends[WORDS - 1 :] if len(ends) >= WORDS else ends[-1:]
        first = starts[: len(last)]
        grams = (sums[last] - sums[first]) * self._inverses[first]
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return np.unique(grams ^ (grams >> np.uint64(29)))


def signature(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash per band of the MinHash signature."""
    rng = np.random.default_rng(SEED)
    factors = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    offsets = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(bands * rows, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(short), 512):
        part = short[at : at + 512, None] * factors + offsets
        np.minimum(lowest, part.min(axis=0), out=lowest)
    values = lowest.reshape(bands, rows).astype(np.uint64)
    mixed = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(BASE)
    for column in values.T:
        mixed = (mixed ^ column) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """(_key, _id, _text) to (_key, _id, _set, _bands): a hash of the n-gram set, null when empty,
    and one per band."""
    bands, rows = choose_bands()

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            sets, found = [], []
            for text in batch["_text"]:
                grams = shingler(text or "")
                sets.append(int(np.bitwise_xor.reduce(grams * np.uint64(BASE)).view(np.int64)) if len(grams) else None)
                found.append(signature(grams, bands, rows) if len(grams) else [])
            yield pd.DataFrame(
                {"_key": batch["_key"], "_id": batch["_id"].astype("Int64"), "_set": pd.array(sets, dtype="Int64"), "_bands": pd.Series(found, dtype=object)}
            )

    return docs.mapInPandas(work, "_key long, _id long, _set long, _bands array<long>")


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of edges (_a, _b) between hashed keys: (_node, _root).

    Each round points every node to its smallest neighbour and merges the two. With keys in
    random order the graph shrinks by a constant factor a round. All steps are joins and
    map-side combined minima over written tables, so a node with many edges can be split.
    """
    edges = scratch_table(edges.where("_a != _b").distinct(), "edges")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("_b", "_a"))
        parents = scratch_table(
            both.groupBy(F.col("_a").alias("_node")).agg(F.least(F.min("_b"), F.col("_a")).alias("_root")), "parents"
        )
        moved = parents.select(F.col("_node").alias("_old"), F.col("_root").alias("_new"))
        if roots is None:
            roots = parents
        else:
            roots = scratch_table(
                roots.join(moved, F.col("_root") == F.col("_old"), "left").select("_node", F.coalesce("_new", "_root").alias("_root")),
                "roots",
            )
        half = edges.join(moved, F.col("_a") == F.col("_old")).select(F.col("_new").alias("_a"), "_b")
        merged = half.join(moved, F.col("_b") == F.col("_old")).select("_a", F.col("_new").alias("_b"))
        edges = scratch_table(merged.where("_a != _b").distinct(), "edges")
    return roots if roots is not None else edges.select(F.col("_a").alias("_node"), F.col("_b").alias("_root"))


def similar(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Which pairs of the two lists of sorted sets reach the Jaccard similarity."""
    everything = [*sets, *others]
    sizes = np.array([len(s) for s in everything])
    owner = np.repeat(np.arange(len(everything)), sizes)
    _, column, counts = np.unique(np.concatenate(everything), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(others)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        member = np.zeros((len(everything), COLUMNS), dtype=np.float32)
        member[owner[a:b], column[a:b] - start] = 1
        common += member[: len(sets)] @ member[len(sets) :].T
    union = sizes[: len(sets), None] + sizes[None, len(sets) :] - common
    return common >= SIMILARITY * union - 1e-6


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each node of a link matrix, the smallest node of its component."""
    labels = np.arange(len(linked))
    for node in range(len(linked)):
        if labels[node] == node:
            frontier = np.array([node])
            while len(frontier):
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & (labels > node))
                labels[frontier] = node
    return labels


def verify(group: pd.DataFrame) -> pd.DataFrame:
    """Links among the documents of one block, or between two: (_a, _b, _links, _texts).

    ``_b`` is a document of the same component, ``_links`` the linked documents with their copies
    and ``_texts`` the linked representatives.
    """
    shingler = Shingler()
    group = group.drop_duplicates(["_key", "_side"])
    left = group[group["_side"] == 0]
    right = group[group["_side"] == 1]
    members = pd.concat([left, right])
    sets = [shingler(t) for t in members["_text"]]
    keys, copies = members["_key"].to_numpy(), members["_copies"].to_numpy()
    n = len(left)
    linked = np.zeros((len(keys), len(keys)), dtype=bool)
    if len(right):
        linked[:n, n:] = similar(sets[:n], sets[n:])
        linked |= linked.T
    else:
        linked = similar(sets, sets)
        np.fill_diagonal(linked, False)
    found = np.flatnonzero(linked.any(axis=1))
    return pd.DataFrame(
        {"_a": keys[found], "_b": keys[_forest(linked)[found]], "_links": (linked @ copies)[found], "_texts": linked.sum(axis=1)[found]}
    )


def _links(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links of representatives (_key, _copies, _bands): (_a, _b, _links, _texts)."""
    bands = scratch_table(docs.select(F.col("_key").alias("_a"), F.explode("_bands").alias("_band")), "bands")
    hubs = scratch_table(
        bands.groupBy(F.col("_band").alias("_hub_band")).agg(F.min("_a").alias("_b"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"),
        "band-hubs",
    )
    groups = connected(bands.join(hubs, F.col("_band") == F.col("_hub_band")).select("_a", "_b"))
    sizes = groups.groupBy(F.col("_root").alias("_group")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_blocks"))
    # A block meets itself and every other block of its group; most groups are one block.
    block = F.pmod(F.xxhash64("_node"), F.col("_blocks"))
    placed = (
        groups.join(scratch_table(sizes, "group-sizes"), F.col("_root") == F.col("_group"))
        .withColumn("_block", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .select(
            F.col("_node"), "_group", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"),
            (F.col("_block") > F.col("_other")).cast("int").alias("_side"),
        )
    )
    members = placed.join(docs.select(F.col("_key").alias("_node"), "_copies"), "_node")
    return (
        members.join(texts, F.col("_node") == F.col("_key"))
        .select("_group", "_low", "_high", "_side", "_key", "_copies", "_text")
        .groupBy("_group", "_low", "_high")
        .applyInPandas(verify, "_a long, _b long, _links long, _texts long")
    )


def _decisions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: (_key, _id, _class, _keep, _links, _copies). ``_key`` is ``row_key``."""
    ship_package(docs.sparkSession)
    texts = docs.select(
        row_key(docs, id_col, text_col).alias("_key"), F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")
    )
    sketches = scratch_table(sketch(texts), "sketches")
    by_id = F.struct(F.col("_id").isNull(), "_id", "_key")
    sets = scratch_table(
        sketches.where("_set IS NOT NULL")
        .groupBy("_set")
        .agg(
            F.min("_key").alias("_key"),
            F.min_by("_bands", "_key").alias("_bands"),
            F.min(by_id).alias("_first"),
            F.count(F.lit(1)).alias("_copies"),
        ),
        "gram-sets",
    )
    links = scratch_table(_links(sets.select("_key", "_copies", "_bands"), texts), "links")
    roots = connected(links.select("_a", "_b"))
    counts = links.groupBy("_a").agg(F.sum("_links").alias("_linked"))
    placed = scratch_table(
        sets.join(roots, F.col("_key") == F.col("_node"), "left")
        .join(counts, F.col("_key") == F.col("_a"), "left")
        .select("_set", F.coalesce("_root", "_key").alias("_root"), "_first", "_copies", F.coalesce("_linked", F.lit(0)).alias("_linked")),
        "gram-set-roots",
    )
    firsts = placed.groupBy(F.col("_root").alias("_top")).agg(F.min("_first").alias("_top_first"))
    classes = scratch_table(
        placed.join(firsts, F.col("_root") == F.col("_top")).select(
            F.col("_set").alias("_of"), "_top_first", (F.col("_copies") - 1 + F.col("_linked")).alias("_links")
        ),
        "gram-set-classes",
    )
    # Two written tables: a set that many rows share can be split.
    return sketches.select("_key", "_id", "_set").join(classes, F.col("_set") == F.col("_of"), "left").select(
        "_key",
        "_id",
        F.when(F.col("_of").isNull(), F.col("_id")).otherwise(F.col("_top_first._id")).alias("_class"),
        (F.col("_of").isNull() | (F.col("_top_first._key") == F.col("_key"))).alias("_keep"),
        F.coalesce("_links", F.lit(0)).cast("long").alias("_links"),
    )


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A hash that names a row by its id and text."""
    return F.xxhash64(docs[id_col].cast("long"), docs[text_col])


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (``id_col``, class_id, links, kept).

    Two documents are linked when the Jaccard similarity of their sets of five-word n-grams is
    0.8 or more; words are separated by white space and compared in lower case. ``links`` counts
    a row's linked rows, copies included. ``class_id`` is the smallest id that a chain of links
    leads to, and that row is ``kept``. A text of fewer than five words is one n-gram; one
    without words is linked to nothing. Rows repeated with their id are linked copies and are
    kept or not together. Other columns are not read.
    """
    return _decisions(docs, id_col, text_col).select(
        F.col("_id").alias(id_col), F.col("_class").alias("class_id"), F.col("_links").alias("links"), F.col("_keep").alias("kept")
    )


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of ``join_similar``, whole and with all columns."""
    dropped = _decisions(docs, id_col, text_col).where("NOT _keep").select(F.col("_key").alias("_dropped"))
    return docs.join(dropped, row_key(docs, id_col, text_col) == F.col("_dropped"), "left_anti")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return join_similar(read_table(spark, source_dir, "documents"))
