"""Prepares a corpus for training a language model, from raw documents to packed sequences.

Toxic and poor texts are dropped, one text of each class of near-duplicates is
kept, passages that many texts repeat are cut out, and the rest is packed into
sequences of equal length. Every stage is written as a Parquet table in the
shared work folder, so a failed run can be looked into and a lost executor
costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.llm.near_duplicates import without_near_duplicates
from tickline.llm.packing import packed_documents
from tickline.llm.quality import without_poor
from tickline.llm.repeated_passages import without_repeats
from tickline.llm.storage import stored
from tickline.llm.toxicity import without_toxic
from tickline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the language models of toxic and ordinary text do not reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents likely to be rated good."""
    return without_poor(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too."""
    return without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return packed_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is the packing plan of what is left."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
