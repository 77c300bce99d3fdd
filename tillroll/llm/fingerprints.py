"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases whose borders depend
only on a few symbols around them.  Each phrase gets a name from its content, the
names are parsed again, and so on.  Equal passages therefore get the same names
inside, wherever they stand.  A fingerprint is a minwise sketch of those names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import buffers, mix, row_groups, saved

#: Values in a fingerprint, of 16 bits each.
VALUES = 64
#: Levels of phrases; names of the first level are too short to tell texts apart.
LEVELS = 4
_FACTORS = np.random.default_rng(13).integers(1, 2**62, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TURNS = mix(np.arange(1, 4096, dtype=np.uint64)) | np.uint64(1)
_ONE = np.uint64(1)


def _reduced(x: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Coin tossing: twice the lowest bit position in which a symbol differs from the
    one before it, plus that bit.  Neighbours that differ keep differing."""
    differ = x ^ before
    lowest = differ & (~differ + _ONE)
    return (np.bitwise_count(lowest - _ONE).astype(np.uint64) << _ONE) | ((x & lowest) != 0)


def parse(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: names of phrases, and each text's first phrase.

    ``first`` holds the position of each text's first name, and the end.
    """
    head = np.zeros(len(names) + 1, bool)
    head[first] = True
    head = head[:-1]
    # A run of one symbol becomes one symbol, so that neighbours differ.
    starts = np.flatnonzero(head | np.append(True, names[1:] != names[:-1]))
    length = np.diff(np.append(starts, len(names))).astype(np.uint64)
    x, head = np.where(length > 1, mix(names[starts] + length), names[starts]), head[starts]
    label = x
    for _ in range(3):
        before = np.append(label[:1] ^ _ONE, label[:-1])
        before[head] = label[head] ^ _ONE
        label = _reduced(label, before)
    # Phrases begin at local maxima and at the beginning of a text.
    peak = np.zeros(len(x), bool)
    peak[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] >= label[2:])
    peak[np.append(head[1:], True)] = False  # a text's last symbol has no neighbour to compare
    begins = np.flatnonzero(peak | head)
    place = np.arange(len(x)) - np.repeat(begins, np.diff(np.append(begins, len(x))))
    phrases = mix(np.add.reduceat(mix(x) * _TURNS[place % len(_TURNS)], begins))
    return phrases, np.searchsorted(starts[begins], first)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of VALUES 16-bit values per text.  Empty texts have all zeros."""
    out = np.zeros((len(offsets) - 1, VALUES), np.uint16)
    full = np.flatnonzero(np.diff(offsets))
    for i, j in row_groups(offsets):
        rows = full[(full >= i) & (full < j)]
        if not len(rows):
            continue
        names, first = mix(data[offsets[i]:offsets[j]].astype(np.uint64)), np.append(offsets[rows], offsets[j]) - offsets[i]
        levels = []
        for level in range(LEVELS):
            names, first = parse(names, first)
            if level:
                levels.append((names, first))
        for k, row in enumerate(rows):
            own = np.unique(np.concatenate([n[f[k]:f[k + 1]] for n, f in levels]))
            least = np.full(VALUES, 2**64 - 1, np.uint64)
            for a in range(0, len(own), 512):
                least = np.minimum(least, (own[a:a + 512, None] * _FACTORS).min(axis=0))
            out[row] = mix(least) >> np.uint64(48)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of values that two fingerprints have in common, from 0 to 1."""
    return (a == b).mean(axis=-1)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal) of every row.  Null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [p.tobytes().hex() for p in fingerprints(*buffers(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    texts = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), texts.alias("text")).mapInArrow(run, "doc_id long, fingerprint string")


def _with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Rows (part, doc_id, text, borrowed), each part a range of doc_ids in descending
    order, followed by a borrowed copy of the row that comes after it."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ids = rows.select("doc_id")
    cuts = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    # Rows without a doc_id come last, as the lowest part.
    part = F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0))
    rows = rows.withColumn("part", part)
    # One row per part: its first document, which the part above it borrows; the lowest part borrows the very first.
    heads = saved(rows.groupBy("part").agg(F.max(F.struct("doc_id", F.xxhash64("text").alias("h"))).alias("m")), "part-heads")
    above = F.lead("part").over(Window.orderBy("part"))
    lowest = F.min("part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select(F.col("m.doc_id").alias("_id"), F.col("m.h").alias("_h"), F.coalesce(above, lowest).alias("_to"))
    lent = rows.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("_id"))).filter(F.xxhash64("text") == F.col("_h")) \
               .select("doc_id", "text", F.col("_to").alias("part"), F.lit(True).alias("borrowed"))
    both = rows.select("doc_id", "text", "part", F.lit(False).alias("borrowed")).unionByName(lent)
    return both.repartition(parts, "part").sortWithinPartitions("part", "borrowed", F.col("doc_id").desc_nulls_last(), F.xxhash64("text").desc())


def edit_trial(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """How fingerprints react to an edit and to another text.

    The edited text of a row has its last third replaced by the beginning of the
    next document in descending order of doc_id; the first follows the last.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: the likeness of
    the row's fingerprint to the edited text's and to the next document's.  Null
    texts count as empty.  Rows that share a doc_id follow in order of a hash.
    """
    def results(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, after = zip(*rows)
        edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, after)]
        raw = [t.encode() for t in edited]
        own, new, other = (fingerprints(*_joined(x)) for x in ([t.encode() for t in texts], raw, [after[-1].encode()]))
        following = np.concatenate([own[1:], other])
        for i in np.flatnonzero([a is not b for a, b in zip(after[:-1], texts[1:])]):
            following[i] = fingerprints(*_joined([after[i].encode()]))[0]
        hexes = lambda prints: pa.array([p.tobytes().hex() for p in prints], pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array([sha256(t).hexdigest() for t in raw], pa.string()),
             hexes(own), hexes(new), pa.array(likeness(own, new)), pa.array(likeness(own, following))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, size = [], None, 0
        for batch in batches:
            for part, doc, text, borrowed in zip(*(c.to_pylist() for c in batch.columns)):
                if last is not None:
                    held.append((*last, text))
                    size += len(text)
                last = None if borrowed else (doc, text)
                if size > 1 << 22:
                    yield results(held)
                    held, size = [], 0
        if held:
            yield results(held)

    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _with_next(docs, parts).select("part", "doc_id", "text", "borrowed") \
        .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
