"""Passages that repeat with a period, found in the word sequence of each text.

A run is a stretch of words in which words ``period`` apart are equal, at least three periods
long. It covers three neighbouring points of the grid 0, p, 2p, ... of its period p, so every
run is reached from a grid point where the words one and two periods on are equal. From there
it is extended both ways by longest common extensions.

An extension takes constant time. Only suffixes at positions of a difference cover modulo 7 are
sorted: any two positions reach two sorted ones after the same few words, and the common prefix of
sorted suffixes is a minimum over neighbours, read from a sparse table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.text_batches import text_batches
from paddock.session import ship_package

WORD = re.compile(r"[^ \t-\r]+")
MIN_PERIODS = 3
MIN_WORDS = 24
# Every difference modulo 7 is one between two of these residues.
MODULUS, COVER = 7, (0, 1, 3)
# Grid points extended at once.
MAX_CANDIDATES = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class CommonPrefixes:
    """Lengths of the longest common prefixes of suffixes of ``words``, for arrays of positions."""

    def __init__(self, words: np.ndarray):
        self._size = len(words)
        blocks = -(-self._size // MODULUS) + 1
        # Past the end every position holds a word of its own, so no two suffixes are equal.
        tail = np.arange(-1, -1 - (blocks + 1) * MODULUS + self._size, -1)
        self._words = np.concatenate([words, tail])
        self._slot = np.full(MODULUS, -1)
        self._slot[list(COVER)] = np.arange(len(COVER))
        self._shift = np.array(
            [
                [next(d for d in range(MODULUS) if (a + d) % MODULUS in COVER and (b + d) % MODULUS in COVER) for b in range(MODULUS)]
                for a in range(MODULUS)
            ]
        )
        self._sort(self._position(np.arange(blocks * len(COVER))))

    @staticmethod
    def _position(sample: np.ndarray) -> np.ndarray:
        """Where the sampled suffixes of these numbers begin."""
        return sample // len(COVER) * MODULUS + np.array(COVER)[sample % len(COVER)]

    def _sort(self, sampled: np.ndarray) -> None:
        """Rank the sampled suffixes by ever longer beginnings, then find the common prefixes of
        neighbours and their minima over 2, 4, 8, ... neighbours."""
        columns = [self._words[sampled + k] for k in range(MODULUS)]
        order = np.lexsort(columns[::-1])
        new = np.zeros(len(order), dtype=bool)
        for column in columns:
            new[1:] |= column[order][1:] != column[order][:-1]
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.cumsum(new)
        levels, step = [rank], len(COVER)
        while rank.max() < len(rank) - 1:
            later = np.zeros_like(rank)
            later[:-step] = rank[step:] + 1
            key = rank * (len(rank) + 1) + later
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            levels.append(rank)
            step *= 2
        self._rank = rank
        order = np.argsort(rank)
        self._minima = [self._neighbours(order[:-1], order[1:], levels)]
        while 2 * (width := 1 << (len(self._minima) - 1)) <= len(order) - 1:
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-width], last[width:]))

    def _neighbours(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefixes of sampled suffixes: whole blocks by their ranks, then single words."""
        a, b, first = a.copy(), b.copy(), self._position(a)
        for level in range(len(levels) - 1, -1, -1):
            inside = np.maximum(a, b) < len(levels[0])
            same = np.zeros(len(a), dtype=bool)
            same[inside] = levels[level][a[inside]] == levels[level][b[inside]]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        a, b = self._position(a), self._position(b)
        return a - first + self._direct(a, b, np.full(len(a), MODULUS))

    def _direct(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, at most ``limit`` of them, compared one by one."""
        length = np.zeros(len(a), dtype=np.int64)
        last = len(self._words) - 1
        for k in range(MODULUS):
            equal = self._words[np.minimum(a + k, last)] == self._words[np.minimum(b + k, last)]
            length += (length == k) & (k < limit) & equal
        return length

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Longest common prefix of the suffixes at ``a`` and ``b``; the positions differ."""
        shift = self._shift[a % MODULUS, b % MODULUS]
        length = self._direct(a, b, shift)
        far = np.flatnonzero(length == shift)
        x, y = (a + shift)[far], (b + shift)[far]
        x = self._rank[x // MODULUS * len(COVER) + self._slot[x % MODULUS]]
        y = self._rank[y // MODULUS * len(COVER) + self._slot[y % MODULUS]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            table = self._minima[k]
            length[far[at]] += np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return length


def _grid(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, periods) that may begin a run at the first grid point in it.

    ``words`` holds the texts one after another, the longest first, a word of its own before
    each; one grid serves all texts long enough for the period."""
    ends = np.cumsum(sizes + 1)
    found, count = [], 0
    for period in range(1, int(sizes[0]) // MIN_PERIODS + 1 if len(sizes) else 0):
        fitting = int(np.searchsorted(-sizes, -max(MIN_WORDS, MIN_PERIODS * period), side="right"))
        if not fitting:
            break
        grid = words[: ends[fitting - 1] : period]
        at = np.flatnonzero((grid[:-2] == grid[1:-1]) & (grid[1:-1] == grid[2:])) * period
        # The whole first period from there on repeats; a few of its words tell most others apart.
        for probe in (period - 1, period // 2, period // 4, 1):
            if len(at) and 0 < probe < period:
                at = at[words[at + probe] == words[at + probe + period]]
        if len(at):
            found.append((at, np.full(len(at), period)))
            count += len(at)
        if count >= MAX_CANDIDATES:
            yield tuple(map(np.concatenate, zip(*found)))
            found, count = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Per text, given as word numbers from 0, its runs as rows (start, length, period) by start
    and period: all stretches with smallest period q that are at least ``MIN_PERIODS`` * q and
    ``MIN_WORDS`` words long and that no neighbouring word extends."""
    nothing = np.empty((0, 3), dtype=np.int64)
    runs = [nothing] * len(texts)
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
    if not len(sizes) or sizes[0] < MIN_WORDS:
        return runs
    top = 1 + max(int(texts[i].max()) for i in order if len(texts[i]))

    def joined(chosen: Iterable[int]) -> np.ndarray:
        return np.concatenate([part for n, i in enumerate(chosen) for part in ([top + n], texts[i])])

    firsts = np.cumsum(sizes + 1) - sizes
    words = joined(order)
    for at, period in _grid(words, sizes):
        # Only the texts with such grid points are sorted.
        text = np.searchsorted(firsts, at, side="right") - 1
        inside = text >= 0
        at, period, text = at[inside], period[inside], text[inside]
        if not len(at):
            continue
        chosen, local = np.unique(text, return_inverse=True)
        part = joined(order[t] for t in chosen)
        starts = np.cumsum(sizes[chosen] + 1) - sizes[chosen]
        at = at - firsts[text] + starts[local]
        ahead = CommonPrefixes(part).of(at, at + period)
        behind = CommonPrefixes(part[::-1]).of(len(part) - at, len(part) - at - period)
        length = behind + ahead + period
        keep = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        rows = np.stack([at - behind - starts[local], length, period], axis=1)[keep]
        by_text = np.argsort(local[keep], kind="stable")
        borders = np.searchsorted(local[keep][by_text], np.arange(1, len(chosen)))
        for t, found in zip(chosen, np.split(rows[by_text], borders)):
            runs[order[t]] = np.concatenate([runs[order[t]], found])
    return [_smallest_periods(r) if len(r) else r for r in runs]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of equal stretches the one with the smallest period; multiples of it find the same one."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[str], runs: np.ndarray) -> str:
    """The text with each run cut down to its first period."""
    if not len(runs):
        return " ".join(words)
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def _run_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = [WORD.findall(text or "") for text in batch.column("text").to_pylist()]
        numbers = pd.factorize(np.array([w for text in words for w in text], dtype=object))[0].astype(np.int64)
        runs = find_runs(np.split(numbers, np.cumsum([len(text) for text in words])[:-1]))
        flat = np.concatenate(runs)
        offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        fields = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(RUN))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.ListArray.from_arrays(pa.array(offsets), fields),
                pa.array([_collapsed(w, r) for w, r in zip(words, runs)], pa.string()),
            ],
            ["id", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (``id_col``, runs, collapsed).

    ``runs`` lists the runs of the text's words (split at ASCII white space, counted from 0) as
    (start, length, period), by start and period; ``collapsed`` is the text with every run cut down
    to its first period and its words joined by one space. A null or empty text has no words,
    no runs and an empty ``collapsed``. Ids may be null or repeated. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(_run_rows, schema).withColumnRenamed("id", id_col)


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the run with the most periods (of equal
    ones the first, then the one with the shortest period) and digests of the runs and the
    collapsed text. ``exponent_milli`` is the number of periods in thousandths, rounded down."""
    run = "struct<start:long,length:long,period:long>"
    longest = F.aggregate(
        "runs",
        F.lit(None).cast(run),
        lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_best", longest).select(
        F.col(id_col),
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("_best")[c].alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
