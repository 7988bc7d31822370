"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the columns of ``documents``; the last returns the pieces of the
packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.exact import drop_exact_duplicates
from panelcast.llm.mixture import mixed_documents
from panelcast.llm.packing import packed_pieces
from panelcast.llm.quality import keep_good_documents
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.llm.store import written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of equal texts."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources stand in their target proportions."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``, each one's result written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
