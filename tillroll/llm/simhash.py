"""Near duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit in the hashes of a
text's shingles, so similar texts differ in few bits.  Fingerprints that differ
in two bits or fewer are found by tables over their halves: if the first halves
differ by one bit at most, one of the 33 values within a bit of the one half is
the other half; else the second halves are equal.  Distances are verified on all
64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import connected_components
from .text import buffers, lowered, row_groups, saved, utf8, word_spans

#: Bits in which linked fingerprints differ at most.
NEAR_BITS = 2
#: Fingerprints under one value of a table that are compared pair by pair at most.
BUCKET = 32
_SEED = 42
_CHUNK = 1 << 16


def _majorities(hashes: Iterator[np.ndarray], rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Fingerprints of ``n_rows`` rows, from pieces of their shingles' hashes; ``rows`` has each hash's row."""
    votes, at = np.zeros((n_rows, 64), np.int64), 0
    for piece in hashes:
        own = rows[at:at + len(piece)]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        bits = np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        at += len(piece)
    most = 2 * votes > np.bincount(rows, minlength=n_rows)[:, None]
    return np.packbits(most, axis=1, bitorder="little").view(np.uint64).reshape(-1)


def _fingerprints(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of some texts over shingles of ``size`` words, repeats included."""
    data, at = lowered(data[offsets[0]:offsets[-1]]), offsets - offsets[0]
    starts, ends, first = word_spans(data, at)
    # The words once more, with a single blank after each.
    wide = ends - starts + 1
    to = np.cumsum(wide) - wide
    spaced = np.full(int(wide.sum()), 0x20, np.uint8)
    keep = np.repeat(starts - to, wide - 1)
    places = np.ones(len(spaced), bool)
    places[to + wide - 1] = False
    spaced[places] = data[np.flatnonzero(places) + keep]
    text = spaced.tobytes()
    count = np.diff(first)
    shingles = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), shingles)
    word = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[:-1][row]
    last = word + np.minimum(size, count[row]) - 1
    begin, end = to[word], to[last] + wide[last] - 1

    def hashes() -> Iterator[np.ndarray]:
        for i in range(0, len(row), _CHUNK):
            cut = zip(begin[i:i + _CHUNK].tolist(), end[i:i + _CHUNK].tolist())
            yield np.array([xxh64_intdigest(text[a:b], _SEED) for a, b in cut], np.uint64)

    return _majorities(hashes(), row, len(count))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, 64 bits as a long, of every row of ``docs``.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer
    than ``shingle_words`` words is one shingle; one without words, or null, has
    fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            found = [_fingerprints(data, offsets[i:j + 1], shingle_words) for i, j in row_groups(offsets)]
            all_of = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(all_of)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def _ball(half: Column) -> Column:
    """The 33 values that differ from a 32-bit half in one bit at most."""
    flips = F.array(*[F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(32)]])
    return F.transform(flips, lambda flip: half.bitwiseXOR(flip))


def near_links(vertices: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all ``vertices`` (``doc``, distinct ``fingerprint``) within NEAR_BITS bits.

    Small buckets of the tables are compared pair by pair.  In a crowded bucket,
    which a large family of near copies fills, the other half is looked up by its
    neighbourhood too: its members meet at 64-bit values within one bit of
    them.  At most 65 members meet there, all within two bits of each other, so
    one link for each member is enough and none is lost.
    """
    whole = F.col("fingerprint")
    first, second = F.shiftrightunsigned(whole, 32), whole.bitwiseAND(F.lit(2**32 - 1))
    entry = lambda number, value: F.struct(F.lit(number).alias("half"), value.alias("value"))
    entries = vertices.select("doc", "fingerprint", F.inline(F.array(entry(0, first), entry(1, second))))
    probes = F.concat(F.transform(_ball(first), lambda v: entry(0, v)), F.array(entry(1, second)))
    probes = vertices.select("doc", "fingerprint", F.inline(probes))
    crowded = saved(entries.groupBy("half", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BUCKET).select("half", "value"), "crowded-buckets")

    table = entries.join(crowded, ["half", "value"], "left_anti").select("half", "value", F.col("doc").alias("other"), F.col("fingerprint").alias("theirs"))
    pairs = probes.join(table, ["half", "value"]).filter((F.col("doc") != F.col("other")) & (F.bit_count(whole.bitwiseXOR(F.col("theirs"))) <= NEAR_BITS))
    pairs = pairs.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b"))

    joined = lambda one, other: F.shiftleft(one, 32).bitwiseOR(other)
    meeting = F.when(F.col("half") == 1, F.transform(_ball(first), lambda v: joined(v, second))) \
               .when(F.col("value") == first, F.transform(_ball(second), lambda v: joined(first, v))) \
               .otherwise(F.array(joined(F.col("value"), second)))
    places = probes.join(crowded, ["half", "value"], "left_semi").select("doc", F.explode(meeting).alias("place"))
    met = places.groupBy("place").agg(F.collect_set("doc").alias("docs")).filter(F.size("docs") > 1)
    stars = met.select(F.array_min("docs").alias("a"), F.explode("docs").alias("b")).filter("a < b")
    return pairs.unionByName(stars).distinct()


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints differ in NEAR_BITS bits at most, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (a long) and
    ``component_id``, the smallest doc_id reachable.  Texts without words share
    fingerprint zero and are linked like any others.  A row without a doc_id is
    linked with nothing and has a null ``component_id``.
    """
    every = saved(fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints are one vertex, named after their smallest doc_id.
    vertices = saved(every.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc")), "vertices")
    found = connected_components(saved(near_links(vertices), "links"))
    classes = vertices.join(found.withColumnRenamed("node", "doc"), "doc", "left").select("fingerprint", F.coalesce("component", "doc").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    return every.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", own.alias("component_id"))
