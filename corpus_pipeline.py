"""From raw documents to packed training sequences.

Each stage works on all rows that the one before it kept. Its result is stored
as Parquet and read back, so a failed run costs one stage at most to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_copies import keep_one_copy
from quarry.llm.near_copies import keep_one_near_copy
from quarry.llm.packing import pack_documents
from quarry.llm.quality import keep_good
from quarry.llm.repeated_text import LONG_BYTES, OVER_50_WORDS, remove_later_copies
from quarry.llm.staging import documents_of, stage


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its text."""
    return keep_one_near_copy(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passages of over 50 words, or of 400 bytes, left only where they occur first."""
    cleaned = remove_later_copies(docs, LONG_BYTES, OVER_50_WORDS)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_bad_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents_of(spark, sf_dir)
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
