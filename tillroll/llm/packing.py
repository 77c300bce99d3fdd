"""Batches of similar length: optimal length buckets and a token budget per batch.

Texts in a batch are padded to the bucket's length.  Dynamic programming over
the histogram of all lengths picks the bucket boundaries with the least padding.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .numbering import numbered

#: Histogram bins per doubling of the length; with it a table has at most a few thousand bins.
BINS_PER_DOUBLING = 128


def _bin(length: Column) -> Column:
    """A bin per length up to BINS_PER_DOUBLING, then BINS_PER_DOUBLING bins per doubling."""
    power = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - int(np.log2(BINS_PER_DOUBLING)))
    return power * 2 * BINS_PER_DOUBLING + F.floor(length / F.pow(F.lit(2), power))


def optimal_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths with the least total padding, at most ``buckets`` of them.

    ``longest`` are the bins' greatest lengths in ascending order, ``counts``
    their texts.  A bucket pads its texts to the greatest length in it, so the
    cost of bins i..j is their count times longest[j], less a constant.
    """
    n = len(longest)
    before = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    cost, back = longest * before[1:], [np.zeros(n, int)]
    for _ in range(min(buckets, n) - 1):
        # The last bucket holds bins i..j; the rest ends at i - 1.
        total = np.concatenate([[0.0], cost[:-1]])[None, :] + longest[:, None] * (before[1:, None] - before[None, :-1])
        total[np.triu_indices(n, 1)] = np.inf
        back.append(total.argmin(axis=1))
        cost = total[np.arange(n), back[-1]]
    ends, j = [], n - 1
    for step in reversed(back):
        ends.append(int(longest[j]))
        if step[j] == 0:
            break
        j = step[j] - 1
    return ends[::-1]


def pack(lengths: DataFrame, buckets: int = 16, token_budget: int = 1 << 16) -> DataFrame:
    """Assigns rows with ``n_tokens`` to batches of at most ``token_budget`` padded tokens.

    Adds ``bucket`` (from 0, short first), ``padded_to``, ``batch`` (a number
    within the bucket, from 0) and ``place`` in the batch.  A text longer than the
    budget is a batch of its own.  Rows are spread over batches by a hash of their
    doc_id.  A null length counts as 0.  An empty table gives an empty result.
    """
    lengths = lengths.withColumn("n_tokens", F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long"))
    bins = lengths.groupBy(_bin(F.col("n_tokens")).alias("bin")).agg(F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("n"))
    histogram = sorted((r.longest, r.n) for r in bins.collect())
    ends = optimal_boundaries(*(np.array(c) for c in zip(*histogram)), buckets) if histogram else [0]
    bucket = sum((F.col("n_tokens") > e).cast("int") for e in ends[:-1]) if len(ends) > 1 else F.lit(0)
    rows = lengths.withColumn("bucket", bucket).withColumn("padded_to", F.element_at(F.array(*[F.lit(e).cast("long") for e in ends]), F.col("bucket") + 1))
    size = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.col("padded_to"), F.lit(1)))).cast("long")
    slots = numbered(rows, "bucket", "_slot")
    return slots.withColumn("batch", F.floor(F.col("_slot") / size)).withColumn("place", F.col("_slot") % size).drop("_slot")


def with_byte_lengths(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens`` of each text under a byte-level vocabulary: its UTF-8
    bytes and one end-of-text token.  Null counts as empty."""
    return docs.withColumn("n_tokens", (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1).cast("long"))


def byte_lengths(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each text under a byte-level vocabulary."""
    return with_byte_lengths(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "n_tokens")
