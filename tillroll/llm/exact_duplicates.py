"""Exact de-duplication by recursive hash partitioning (Grace hashing).

Documents are parted into buckets by a hash of their text, and buckets that are
still too large are parted again by another hash, until each bucket's distinct
texts fit into one table in memory.  The table finds its slot by hash and
compares complete texts.  Copies within one batch of input are merged before
they are moved, so a text that a third of all rows share is moved a few times only.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import saved, utf8

#: Bytes of distinct texts that one table holds.
TABLE_BYTES = 32 << 20


def _merged_batches(docs: DataFrame) -> DataFrame:
    """One row per document, with the number (``lead``) of the first row of its text in
    the same batch.  That row also carries the text, its copies and their largest doc_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            # A dict is an open-addressing table: a slot is found by hash, then whole keys are compared.
            table: dict[bytes, dict] = {}
            groups, firsts, ids = [], {}, batch.column(0).to_pylist()
            for i, (doc, text) in enumerate(zip(ids, batch.column(1).to_pylist())):
                text = text.lower()  # of bytes, this changes A-Z only
                group = table.get(text)
                if group is None:
                    group = table[text] = firsts[i] = {"lead": base + i, "copies": 0, "top_id": doc, "top": i, "text": text, "sha": sha256(text).hexdigest()}
                group["copies"] += 1
                if doc is not None and (group["top_id"] is None or doc > group["top_id"]):
                    group["top_id"], group["top"] = doc, i
                groups.append(group)
            of_first = lambda key, kind: pa.array([firsts[i][key] if i in firsts else None for i in range(len(ids))], kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([g["lead"] for g in groups], pa.int64()), pa.array([g["top"] == i for i, g in enumerate(groups)], pa.bool_()),
                 pa.array([g["sha"] for g in groups], pa.string()), of_first("text", pa.binary()), of_first("copies", pa.int64()), of_first("top_id", pa.int64())],
                ["doc_id", "lead", "top", "text_sha256", "text", "copies", "top_id"])
            base += len(ids)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")) \
               .mapInArrow(run, "doc_id long, lead long, top boolean, text_sha256 string, text binary, copies long, top_id long")


def _tables(bucketed: DataFrame) -> DataFrame:
    """For each lead row the class of its text: largest doc_id, its lead row and all copies."""
    def classes(table: dict[bytes, list]) -> pa.RecordBatch:
        rows = [(lead, top_id, top, copies) for copies, top_id, top, leads in table.values() for lead in leads]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["lead", "keep_id", "keep_lead", "group_size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bucket = {}, None
        for batch in batches:
            for of, lead, text, copies, top_id in zip(*(c.to_pylist() for c in batch.columns)):
                if of != bucket and table:
                    yield classes(table)
                    table = {}
                bucket = of
                entry = table.setdefault(text, [0, None, lead, []])
                entry[0] += copies
                if top_id is not None and (entry[1] is None or top_id > entry[1]):
                    entry[1:3] = top_id, lead
                entry[3].append(lead)
        if table:
            yield classes(table)

    rows = bucketed.select("bucket", "lead", "text", "copies", "top_id")
    return rows.mapInArrow(run, "lead long, keep_id long, keep_lead long, group_size long")


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Groups of documents whose texts are equal after lower-casing A-Z.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (largest doc_id
    of the group), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased
    text.  Exactly one row of each group is kept, also when rows repeat a doc_id
    or have none.  Null texts equal empty ones.
    """
    rows = saved(_merged_batches(docs), "texts")
    rest = rows.filter("text is not null").withColumn("bucket", F.lit(0).cast("long"))
    found, level = None, 0
    while True:
        # Distinct texts by their hash; copies in other batches don't count again.
        sizes = rest.groupBy("bucket", "text_sha256").agg(F.max(F.length("text")).alias("size"))
        parts = max(1, -(-(sizes.agg(F.sum("size")).first()[0] or 0) * 2 // table_bytes))
        digit = lambda: F.xxhash64("bucket", "text_sha256", F.lit(level)) % parts
        large = saved(sizes.withColumn("bucket", digit()).groupBy("bucket").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("texts"))
                           .filter((F.col("size") > table_bytes) & (F.col("texts") > 1)).select("bucket"), "large-buckets")
        rest = rest.withColumn("bucket", digit())
        more = not large.isEmpty()
        fits = rest.join(large, "bucket", "left_anti") if more else rest
        classes = _tables(fits.repartition(parts, "bucket").sortWithinPartitions("bucket"))
        found = classes if found is None else found.unionByName(classes)
        if not more:
            break
        rest, level = rest.join(large, "bucket", "left_semi"), level + 1
    return rows.select("doc_id", "lead", "top", "text_sha256").join(found, "lead") \
               .select("doc_id", "keep_id", "group_size", (F.col("top") & (F.col("lead") == F.col("keep_lead"))).alias("kept"), "text_sha256")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without exact duplicates: of equal texts the largest doc_id stays.

    Rows are matched by doc_id and text, as a doc_id may repeat.  Of rows that
    repeat both, one stays.
    """
    kept = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_kept"), F.col("text_sha256").alias("_kept_text")).distinct()
    lowered = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    named = docs.withColumn("_text", F.sha2(lowered.cast("binary"), 256))
    same = named.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_text") == F.col("_kept_text")), "left_semi")
    return same.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
