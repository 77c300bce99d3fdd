"""From raw documents to training batches: clean, de-duplicate and pack a corpus.

Each stage reads what the stage before it wrote, so a run can go on after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_duplicates, near_duplicates, packing, repeated_passages, toxicity
from tillroll.llm.text import documents, saved, small_batches

#: UTF-8 bytes from which a passage that repeats across documents is cut: about fifty short words.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, doesn't reject."""
    small_batches(spark)
    return toxicity.without_toxic(docs, toxicity.fit(docs, documents(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.keep_one_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of passages that occur earlier."""
    return repeated_passages.without_repeats(docs, min_bytes=PASSAGE_BYTES)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document that is left, whole, with its length bucket, batch and place."""
    return packing.pack(packing.with_byte_lengths(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each stage's result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
