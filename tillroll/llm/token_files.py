"""Token files: a corpus as compressed token ids in ascending order of doc_id.

A token file table is a folder written by Spark.  Each row is a run of whole
documents: their ids and lengths, and their tokens as blocks of ``token_coder``,
each of which can be checked and read alone.  Spark commits the folder when all
tasks are done, so a lost executor or a repeated task leaves no partial file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .token_coder import BLOCK_TOKENS, decode_block, encode_block
from .word_cache import WordTokens

_ROW = "part int, first long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_TEXTS_TOGETHER = 256


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encodes every whole text of ``docs`` and writes a token file table to the new folder ``path``.

    ``tokenizer`` is the JSON of a tokenizer (``tokenizers`` library) that drops
    white space, so that words can be encoded one by one.  ``end_id`` follows each
    document.  Null texts count as empty; rows without a doc_id come first; rows
    that repeat a doc_id follow each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, and threads of its own would each hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = Tokenizer.from_str(tokenizer)
        size = own.get_vocab_size()
        encode = WordTokens(lambda words: [e.ids for e in own.encode_batch_fast(words, add_special_tokens=False)])
        part, first = TaskContext.get().partitionId(), 0
        ids, lengths, held = [], [], []

        def row() -> pa.RecordBatch:
            nonlocal ids, lengths, held, first
            tokens = np.concatenate(held)
            blocks = [encode_block(tokens[i:i + BLOCK_TOKENS], max(size, end_id + 1)) for i in range(0, len(tokens), BLOCK_TOKENS)]
            out = pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                                              pa.array([lengths], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.binary()))], ["part", "first", "doc_ids", "lengths", "blocks"])
            first, ids, lengths, held = first + len(tokens), [], [], []
            return out

        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_TOGETHER):
                few = batch.slice(i, _TEXTS_TOGETHER)
                texts = [t.replace("\n", " ").split(" ") for t in few.column(1).to_pylist()]
                tokens, counts = encode(texts)
                ends = np.cumsum(counts)
                held.append(np.insert(tokens, ends, end_id))
                ids += few.column(0).to_pylist()
                lengths += (counts + 1).tolist()
                if sum(map(len, held)) >= BLOCK_TOKENS * 7 // 8:
                    yield row()
        if ids:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(run, _ROW).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, int, Iterator[np.ndarray]]]:
    """Part, doc_id, ids before it in its part, and its ids in pieces, one per block."""
    for batch in batches:
        for part, first, ids, lengths, blocks in zip(*(batch.column(c) for c in ("part", "first", "doc_ids", "lengths", "blocks"))):
            stream, rest, start = iter(blocks.values), np.zeros(0, np.uint32), first.as_py()
            for doc, length in zip(ids.as_py(), lengths.as_py()):
                pieces, missing = [], length
                while missing:
                    if not len(rest):
                        rest = decode_block(next(stream).as_py())
                    pieces.append(rest[:missing])
                    rest, missing = rest[len(pieces[-1]):], missing - len(pieces[-1])
                yield part.as_py(), doc, start, pieces
                start += length


def _read(spark: SparkSession, path: str, names: dict[str, str], of) -> DataFrame:
    """One row per document, with its position in the whole corpus and what ``of`` makes of its ids."""
    files = spark.read.schema(_ROW).parquet(path)
    kinds = [pa.int32(), pa.int64(), pa.int64(), *({"long": pa.int64(), "array<long>": pa.list_(pa.int64())}[t] for t in names.values())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for part, doc, start, pieces in _documents(batches):
            rows.append((part, doc, start, *of(pieces)))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "doc_id", "start", *names])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "doc_id", "start", *names])

    rows = files.mapInArrow(run, "part int, doc_id long, start long, " + ", ".join(f"{n} {t}" for n, t in names.items()))
    # One row per part that was written.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(sizes.select("part", before.alias("before")), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), *names)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document."""
    return _read(spark, path, {"ids": "array<long>"}, lambda pieces: (np.concatenate(pieces).astype(np.int64),))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers) of every document, read from its file."""
    def of(pieces: list[np.ndarray]) -> tuple[int, int]:
        crc = 0
        for p in pieces:
            crc = zlib.crc32(p.astype("<u4").tobytes(), crc)
        return sum(map(len, pieces)), crc

    return _read(spark, path, {"n_tokens": "long", "ids_crc32": "long"}, of)
