"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

from . import exact_duplicates as exact
from . import near_duplicates as near
from . import fingerprints, packing, piece_tokens, repeated_passages, sharding, simhash, token_files, toxicity, url_filter
from .text import documents

#: Hosts and paths that are allowed or blocked whatever the URL looks like.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's length bucket, batch and place in it."""
    return packing.pack(packing.byte_lengths(documents(spark, data_dir)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out of the fit."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, documents(spark, data_dir, "labels"), usable=~held_out)
    return toxicity.score(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any passage of 400 bytes that occurs twice."""
    return repeated_passages.repeat_digests(documents(spark, data_dir), min_bytes=400)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return exact.exact_duplicates(documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates over four-word shingles."""
    return near.near_duplicates(documents(spark, data_dir), shingle_words=4)


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, written to token files and read back."""
    path = new_work_dir(spark, "token-files")
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer, end_id=1)
    return token_files.token_digests(spark, path)


def piece_token_parity(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece tokens, compared with the model's own library."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return piece_tokens.encode_and_verify(documents(spark, data_dir), model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rules or else by its looks."""
    pages = documents(spark, data_dir, "pages")
    return url_filter.verdicts(pages, URL_RULES, url_filter.fit(url_filter.labelled_by_words(pages)))


def fingerprint_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how near an edited and another text come to it."""
    return fingerprints.edit_trial(documents(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 24 and its place in it."""
    shards = sharding.assign(documents(spark, data_dir), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near fingerprints."""
    found = simhash.simhash_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
