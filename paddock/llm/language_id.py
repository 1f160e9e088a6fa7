"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths run over a window's
bytes, each keeps its strongest response, and a softmax layer turns these into a probability
per language; a text's probabilities are the means over its windows. The network is trained
in numpy on labelled texts. A filter is a table of one value per offset and byte, so applying
it is a lookup and a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import ship_package
from paddock.sources.tables import read_table

WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
# Labelled windows for training, per language. Each comes from a text of its own.
TRAIN_WINDOWS = 3000
EPOCHS = 12
BATCH = 64
LEARNING_RATE = 0.01
SEED = 5
FOLDS = 4
HELD_OUT_FOLD = 2
UNKNOWN = "und"
# Windows per numpy call: bounds a worker's memory for texts of any length.
WINDOWS_PER_CALL = 64


@dataclass
class ByteNetwork:
    """Filter tables per width (width, 256, FILTERS), and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per width, the filters' responses at each position: (windows, positions, FILTERS)."""
        return [convolve(table, windows) for table in self.tables]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities per window."""
        pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows)], axis=1)
        return softmax(np.maximum(pooled, 0) @ self.weights + self.bias)


def convolve(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of a filter bank's table rows for the bytes under it, at each position."""
    width = len(table)
    positions = windows.shape[1] - width + 1
    total = table[0].take(windows[:, :positions], axis=0)
    for offset in range(1, width):
        total += table[offset].take(windows[:, offset : offset + positions], axis=0)
    return total


def softmax(scores: np.ndarray) -> np.ndarray:
    """Rows of scores as probabilities."""
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def to_windows(text: str) -> np.ndarray:
    """All bytes of a lower-cased text in rows of ``WINDOW_BYTES``; the last is filled with spaces."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    rows = np.full(-(-max(len(data), 1) // WINDOW_BYTES) * WINDOW_BYTES, 32, dtype=np.uint8)
    rows[: len(data)] = data
    return rows.reshape(-1, WINDOW_BYTES)


def train(texts: list[str], languages: list[str]) -> ByteNetwork:
    """Fit the network with Adam on one window per text."""
    names = sorted(set(languages))
    windows = np.concatenate([to_windows(t)[:1] for t in texts])
    wanted = np.eye(len(names), dtype=np.float32)[[names.index(x) for x in languages]]
    rng = np.random.default_rng(SEED)
    tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(names))).astype(np.float32)
    network = ByteNetwork(names, tables, weights, np.zeros(len(names), dtype=np.float32))
    parameters = [*tables, network.weights, network.bias]
    means = [np.zeros_like(p) for p in parameters]
    squares = [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            step += 1
            gradients = _gradients(network, windows[chosen], wanted[chosen])
            for p, g, m, s in zip(parameters, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)
    return network


def _gradients(network: ByteNetwork, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Cross-entropy gradients of the tables, the weights and the bias."""
    responses = network.responses(windows)
    best = [r.argmax(axis=1) for r in responses]
    pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
    active = np.maximum(pooled, 0)
    error = (softmax(active @ network.weights + network.bias) - wanted) / len(windows)
    back = (error @ network.weights.T) * (pooled > 0)
    rows, filters = np.arange(len(windows))[:, None], np.arange(FILTERS)[None, :]
    gradients = []
    for i, table in enumerate(network.tables):
        gradient = np.zeros_like(table)
        part = back[:, i * FILTERS : (i + 1) * FILTERS]
        for offset in range(len(table)):
            np.add.at(gradient[offset], (windows[rows, best[i] + offset], filters), part)
        gradients.append(gradient)
    return [*gradients, active.T @ error, error.sum(axis=0)]


def training_sample(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Up to ``TRAIN_WINDOWS`` labelled pieces of text per language: (_piece, _lang).

    Each piece starts where a hash of its text says, so all parts of texts are seen.
    """
    text = F.col(text_col)
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - WINDOW_BYTES, F.lit(1))).cast("int") + 1
    pieces = docs.where(text.isNotNull() & F.col(lang_col).isNotNull()).select(
        F.substring(text, start, F.lit(WINDOW_BYTES)).alias("_piece"), F.col(lang_col).alias("_lang")
    )
    by_hash = Window.partitionBy("_lang").orderBy(F.xxhash64("_piece"), "_piece")
    return (
        pieces.where(F.col("_piece").rlike(r"\p{L}"))
        .withColumn("_rank", F.row_number().over(by_hash))
        .where(F.col("_rank") <= TRAIN_WINDOWS)
        .select("_piece", "_lang")
    )


def predict(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (``id_col``, lang_pred, score) from the whole text.

    Null texts, texts without a letter, and all texts when there is no network, give ``und``
    with score 0. Other columns are not read.
    """

    @F.pandas_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_identify(t, network) for t in texts], columns=["lang", "score"])

    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    found = docs.select(F.col(id_col).alias("_id"), identify(text).alias("_found"))
    return found.select(F.col("_id").alias(id_col), F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def _identify(text: str | None, network: ByteNetwork | None) -> tuple[str, float]:
    if not text or network is None:
        return UNKNOWN, 0.0
    windows = to_windows(text)
    total = sum(
        network.probabilities(windows[at : at + WINDOWS_PER_CALL]).sum(axis=0)
        for at in range(0, len(windows), WINDOWS_PER_CALL)
    )
    best = int(total.argmax())
    return network.languages[best], min(1.0, float(total[best]) / len(windows))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fold."""
    ship_package(spark)
    docs = read_table(spark, source_dir, "documents")
    sample = training_sample(docs.where(~held_out(F.col("doc_id"))), "text", "lang").collect()
    network = train([r["_piece"] for r in sample], [r["_lang"] for r in sample]) if sample else None
    return predict(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
