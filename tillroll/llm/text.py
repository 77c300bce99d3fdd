"""Text columns inside tasks: NumPy views of Arrow batches, word and substring hashes.

Spark hands a task its rows as Arrow batches.  The functions here look at the
UTF-8 bytes of a whole batch at once, so no Python loop runs over words or
characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOT_ALNUM = np.ones(256, bool)
_NOT_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Lets Spark hand its Python workers ``rows`` rows at a time from now on.  Whole texts are
    long, so the default of ten thousand rows fills memory for nothing."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def utf8(text: str | Column = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.cast("string"), F.lit("")).cast("binary")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared work folder and read back, so
    that later steps neither recompute it nor depend on any one executor."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and the offsets of its rows in them."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def row_groups(offsets: np.ndarray, size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes; a longer row is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1))
        yield i, j
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any substring."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("up", len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end): equal text, equal hash."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words of some rows, and each row's first word.

    Words are runs without the bytes that ``outside`` marks, by default ASCII
    white space.  ``offsets`` delimit the rows and begin with 0.
    """
    inside = ~outside[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z lower-cased."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some rows, A-Z lower-cased, and each row's first word.

    Words are runs without ASCII white space, or with ``letters_only`` runs of
    letters and digits.  ``offsets`` delimit the rows in ``data``.
    """
    data = _LOWER[data[offsets[0]:offsets[-1]]]
    starts, ends, first = word_spans(data, offsets - offsets[0], _NOT_ALNUM if letters_only else _SPACES)
    return span_hashes(prefix_codes(data), starts, ends), first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each row's sorted set of hashed ``size``-word shingles.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    one, factor = np.uint64(1), np.uint64(0xD6E8FEB86659FD93)
    for i, j in row_groups(offsets):
        codes, first = words(data, offsets[i:j + 1])
        joined = np.zeros(max(0, len(codes) - size + 1), np.uint64)
        for k in range(size):
            joined = (joined ^ codes[k:k + len(joined)]) * factor + one
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(joined[a:b - size + 1])
            elif b > a:
                code = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    code = (code ^ codes[k]) * factor + one
                yield mix(code)
            else:
                yield codes[:0]
