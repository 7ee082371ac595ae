"""Prepares a document corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; run() writes
every stage's result to the session's shared checkpoint folder and reads it back
for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from paymart.llm.common import documents, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that score as toxic, learned from all labels."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit(toxicity.labelled_sample(docs, labels)))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their weights, in training order."""
    return mixing.mixed_corpus(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table of tables_dir; returns the packed sequences."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
