"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, written as Parquet and read again: toxic documents
go, then exact copies, then near copies; the sources are mixed to their target weights; and
the mix is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import exact_dedup, mixture, ngram_join, packing, toxicity
from paddock.operators.spread import scratch_table
from paddock.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, source_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The sources at their target weights; a document may come twice, or in part."""
    return mixture.mix_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of the mix lies in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_similar),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
