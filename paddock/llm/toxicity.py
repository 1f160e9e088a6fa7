"""Toxicity of documents, robust to disguised words.

A disguised word ("1d!ot", "i.d.i.o.t", "idiooot") is read as the noisy form of a plain one.
Each of its characters stands for itself, for the letters it is used for, for nothing or for
the border of two words; Viterbi decoding finds the likeliest plain words in this lattice under a character model whose
counts come from the whole corpus. The restored words are then scored by how surely each
word, or its beginning, marks a labelled document as toxic.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.spread import scratch_table
from paddock.session import ship_package
from paddock.sources.tables import read_table

# Labelled rows that the classifier is fitted on, for each label.
TRAIN_ROWS = 6000
# Words and beginnings kept in the model, the strongest first.
MODEL_ENTRIES = 20_000
# Least share of toxic rows among those with an entry, and least gain in log-likelihood over
# the base rate from its families of texts.
MIN_RATE = 0.8
MIN_EVIDENCE = 12.0
PREFIXES = (4, 5, 6)
FOLDS = 5
CACHED_WORDS = 200_000
# Texts per numpy call: bounds a worker's memory.
TEXTS_PER_CALL = 50

LETTERS = "abcdefghijklmnopqrstuvwxyz"
OTHER, EDGE = 26, 27
SYMBOLS = 28
# Letters that digits and signs stand for in disguised words.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
# The costs, in natural log units, of reading a doubled letter as one, a longer run as two,
# a sign as a letter, and a separator as the border of two words.
SINGLE_COST = 3.0
DOUBLE_COST = 1.0
LEET_COST = 0.5
BORDER_COST = 3.0
LETTER = re.compile(r"[^\W\d_]")
PAIR = re.compile(r"[^\W\d_]{2}")
INNER_SIGN = re.compile(r"[\d@$!|+(€£._*~-]")
FIRST_SIGN = re.compile(r"[\d@$!|+(€£]")
LAST_SIGN = re.compile(r"[\d$@|+€£]")
LETTER_TRIPLE = re.compile(r"([^\W\d_])\1\1")
# At least three single letters or their stand-ins in a row, with a space or sign between them.
SPACED = re.compile(r"(?<![\w@$!|+(€£])(?:[^\W_]|[@$!|+(€£])(?:[ .*_~-]{1,2}(?:[^\W_]|[@$!|+(€£])){2,}(?![\w@$|+€£])")
TRIPLE = re.compile(r"(.)\1\1")
PUNCTUATION = ".,;:?\"'()[]{}<>#&%"
EDGES = ".,;:!?\"'()[]{}<>«»„“”…-*_~#&%"


def letter_codes(text: str) -> np.ndarray:
    """Codes of a text's characters: 0-25 for a-z, OTHER for other letters, EDGE for the rest."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.full(len(points), EDGE, dtype=np.int64)
    codes[points >= 0xC0] = OTHER
    plain = (points >= 97) & (points <= 122)
    codes[plain] = points[plain].astype(np.int64) - 97
    return codes


def triple_counts(text: str) -> np.ndarray:
    """How often each triple of character codes occurs."""
    codes = np.concatenate([[EDGE, EDGE], letter_codes(text), [EDGE]])
    return np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS**3)


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of a character after two others, counted over all texts.

    The driver receives one sum per triple that occurs, 21,952 at most.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            texts = [t for t in batch["_text"] if t]
            for at in range(0, len(texts), TEXTS_PER_CALL):
                counts += triple_counts(" ".join(texts[at : at + TEXTS_PER_CALL]))
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"triple": found, "n": counts[found]})

    sums = (
        docs.select(F.col(text_col).alias("_text"))
        .mapInPandas(count, "triple long, n long")
        .groupBy("triple")
        .agg(F.sum("n").alias("n"))
    )
    counts = np.full(SYMBOLS**3, 0.01)
    for row in sums.collect():
        counts[row["triple"]] += row["n"]
    table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(table / table.sum(axis=2, keepdims=True))


def disguised(word: str) -> bool:
    """Whether a word has a separator, digit or sign between letters, a digit or sign at one end
    and a pair of letters, or a letter three times in a row. Takes time in proportion to the word."""
    first = LETTER.search(word)
    if not first:
        return False
    last = len(word) - LETTER.search(word[::-1]).start()
    if INNER_SIGN.search(word, first.start(), last) or LETTER_TRIPLE.search(word):
        return True
    return bool(PAIR.search(word) and (FIRST_SIGN.match(word) or LAST_SIGN.match(word[-1])))


def _lattice(word: str) -> list[list[tuple[str, float]]]:
    """Per run of equal characters, the letters it may stand for and what each reading costs.

    Separators between two letters are one step: nothing, or a space for the border of two words.
    """
    steps, border = [], [("", 0.0), (" ", BORDER_COST)]
    for run in re.finditer(r"(.)\1*", word, re.S):
        char, length = run[1], len(run[0])
        letters = LEET.get(char, char if char.isalpha() else "")
        if not letters:
            if steps and steps[-1] is not border:
                steps.append(border)
            continue
        cost = LEET_COST if char in LEET else 0.0
        readings = [(letter, cost + (SINGLE_COST if length == 2 else 0.0)) for letter in letters]
        if length > 1:
            readings += [(letter * 2, cost + (0.0 if length == 2 else DOUBLE_COST)) for letter in letters]
        steps.append(readings)
    return steps[:-1] if steps and steps[-1] is border else steps


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain words behind a disguised one or a run of them, in lower case, with
    spaces between them."""
    code = {c: i for i, c in enumerate(LETTERS)} | {" ": EDGE}
    # Per last two codes: the score of the best path, and its readings as a chain of pairs.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(EDGE, EDGE): (0.0, None)}
    for readings in _lattice(word.lower()):
        ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (one, two), (score, chain) in paths.items():
            for letters, cost in readings:
                a, b, total = one, two, score - cost
                for letter in letters:
                    c = code.get(letter, OTHER)
                    total += model[a, b, c]
                    a, b = b, c
                if (a, b) not in ahead or total > ahead[a, b][0]:
                    ahead[a, b] = (total, (chain, letters))
        paths = ahead
    chain = max(((score + model[a, b, EDGE], chain) for (a, b), (score, chain) in paths.items()), key=lambda p: p[0])[1]
    parts = []
    while chain:
        chain, letters = chain
        parts.append(letters)
    return "".join(reversed(parts))


class Restorer:
    """Distinct plain words of a text, disguised ones decoded."""

    def __init__(self, model: np.ndarray):
        self._model = model
        self._known: dict[str, tuple[str, ...]] = {}

    def word(self, raw: str) -> tuple[str, ...]:
        plain = self._known.get(raw)
        if plain is None:
            plain = (raw.strip(EDGES),)
            if not plain[0].isalpha() or TRIPLE.search(plain[0]):
                marked = raw.strip(PUNCTUATION)
                if disguised(marked):
                    plain = self.decoded(marked)
            if len(self._known) > CACHED_WORDS:
                self._known.clear()
            self._known[raw] = plain
        return plain

    def decoded(self, marked: str) -> tuple[str, ...]:
        """The words behind a disguise, and all of them as one, should a border be misread."""
        words = restore(marked, self._model).split()
        return (*words, "".join(words)) if len(words) > 1 else tuple(words)

    def words(self, text: str) -> set[str]:
        text = text.lower()
        found = {plain for w in set(text.split()) for plain in self.word(w)}
        for match in SPACED.finditer(text):
            found.update(self.decoded(match[0]))
        return found


def features(word: str) -> list[str]:
    """A word and its beginnings; these carry over to endings not seen in training."""
    return [word, *[f"{word[:n]}*" for n in PREFIXES if len(word) > n]] if len(word) > 2 else []


def fit(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> dict[str, float]:
    """How surely each telling word or beginning marks a toxic document, from (_id, _text) and
    (_id, _toxic).

    Up to ``TRAIN_ROWS`` rows of each label are used, the first by a hash of their id. A clean row
    then counts for as many as its label's share in all of ``labels`` asks for. Spark counts the
    entries by label. Copies of a toxic text would make all of its words look toxic,
    so an entry's evidence comes from the families of texts it occurs in.
    """
    # The labelled rows that one row of the sample stands for, by label.
    each = {r["_toxic"]: max(1.0, r["count"] / TRAIN_ROWS) for r in labels.where("_toxic IN (0, 1)").groupBy("_toxic").count().collect()}
    weight = each.get(0, 1.0) / each.get(1, 1.0)
    # Rates start from one row, and from a whole clean row of the sample where that weighs more.
    prior = max(1.0, weight)
    order = F.xxhash64("_id")
    sample = (
        labels.where("_toxic = 1").orderBy(order).limit(TRAIN_ROWS)
        .unionByName(labels.where("_toxic = 0").orderBy(order).limit(TRAIN_ROWS))
    )
    # Two samples of at most TRAIN_ROWS ids.
    rows = scratch_table(docs.join(F.broadcast(sample), "_id").select("_text", "_toxic"), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, counts = Restorer(model), {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["_text"], batch["_toxic"]):
                counts[toxic].update({f for w in restorer.words(text or "") for f in features(w)})
                counts[toxic][""] += 1
        names = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame(
            {"feature": pd.Series(names, dtype=object), "toxic": [counts[1][f] for f in names], "clean": [counts[0][f] for f in names]}
        )

    sums = scratch_table(
        rows.mapInPandas(count, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), (F.sum("clean") * F.lit(weight)).alias("clean")),
        "toxicity-counts",
    )
    total = sums.where("feature = ''").first()
    if total is None or not total["toxic"]:
        return {}
    base = total["toxic"] / (total["toxic"] + total["clean"] + prior)
    part, toxic, clean = F.col("feature").endswith("*"), F.col("toxic"), F.col("clean")
    strong = (
        sums.where("feature != '' AND toxic > 1")
        .withColumn("rate", (toxic + base * prior) / (toxic + clean + prior))
        # A beginning counts only when hardly any clean word shares it.
        .where((F.col("rate") >= max(MIN_RATE, base)) & (~part | (clean * 50 <= toxic)))
        .orderBy(F.desc("toxic"), "clean", "feature")
        .limit(MODEL_ENTRIES)
    )
    rates = {r["feature"]: r["rate"] for r in strong.collect()}

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model)
        for batch in batches:
            found = [restorer.words(text or "") for text in batch["_text"]]
            entries = [sorted({f for w in words for f in features(w)} & rates.keys()) for words in found]
            yield pd.DataFrame({"family": [family(w) for w in found], "hits": pd.Series(entries, dtype=object)})

    families = (
        rows.where("_toxic = 1")
        .mapInPandas(hits, "family long, hits array<string>")
        .select("family", F.explode("hits").alias("feature"))
        .groupBy("feature")
        .agg(F.count_distinct("family").alias("families"))
    )
    return {
        r["feature"]: rates[r["feature"]]
        for r in families.collect()
        if r["families"] * math.log(rates[r["feature"]] / base) >= MIN_EVIDENCE
    }


def family(words: set[str]) -> int:
    """A number that copies of a text share, near copies mostly: built from the three smallest
    hashes of its long words, or of all its words when it has fewer long ones."""
    long = [w for w in words if len(w) > 7]
    return zlib.crc32(repr(sorted(zlib.crc32(w.encode()) for w in (long if len(long) > 2 else words))[:3]).encode())


def toxicity_score(rates: dict[str, float], model: np.ndarray) -> Callable[[str], Column]:
    """A function from a text column to its score: the chance that at least one word is toxic."""
    floor = 0.01

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer, known = Restorer(model), {}
        for batch in batches:
            scores = []
            for text in batch:
                clean = 0.0
                for word in restorer.words(text or ""):
                    risk = known.get(word)
                    if risk is None:
                        if len(known) > CACHED_WORDS:
                            known.clear()
                        best = max((rates.get(f, 0.0) for f in features(word)), default=0.0)
                        risk = known[word] = -math.log1p(-min(best, 0.999))
                    clean += risk
                scores.append(max(floor, 1 - math.exp(-clean)))
            yield pd.Series(scores, dtype="float64")

    return score


def trained_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Callable[[str], Column]:
    """Fit both models on ``docs`` and ``labels`` (doc_id, toxic); returns the scoring function.

    Rows in every fifth hash class of their id are held out of the labels. Rows without an id,
    a label or a text teach nothing.
    """
    ship_package(docs.sparkSession)
    model = character_model(docs, text_col)
    marked = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("long").alias("_toxic"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return toxicity_score(fit(texts, marked.where(~held_out(F.col("_id"))), model), model)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: (doc_id, held_out, score, predicted).

    Null and empty texts get the lowest score. Repeated rows score alike. Of the other columns
    none is read.
    """
    score = trained_score(docs, labels)
    # Scored before the columns are combined, so that the Python stage runs once.
    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; all columns are kept."""
    return docs.where(trained_score(docs, labels)("text") < 0.5)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return score_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
