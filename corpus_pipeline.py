"""From raw documents to packed training tokens: what is toxic or repeated goes, sources are mixed, the rest is encoded.

Each stage takes the documents that the one before it kept, as a table it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensia.llm import bpe, exact_dedup, mixing, simhash, toxicity
from propensia.llm.common import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; learned from the labelled documents."""
    model = toxicity.fit_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return toxicity.scored(docs, model, score="_toxicity").where(f"_toxicity < {toxicity.THRESHOLD}").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text, the one with the smallest id."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by similar fingerprints, the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the number of copies that brings their sources to their target weights."""
    return mixing.resampled(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their packed token ids instead of their text."""
    return bpe.encoded(docs, bpe.vocabulary_path()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
