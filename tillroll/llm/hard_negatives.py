"""Hard negatives for contrastive training, by vertical scans over vector components.

For an anchor and one of its positives (near vectors with the same label), hard
negatives are vectors with another label that score nearly as high.  All
vectors are held column by column in blocks.  A scan reads the columns in the
order of the anchor's largest components and adds up inner products; after a few
columns, the least and greatest values of the others bound what each row
can still reach, and rows that can't matter any more are left out (BOND).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import saved

#: Vectors and anchors that a task compares at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 15, 1 << 12
#: Columns read before rows are left out again.
_STRIDE = 8


def _vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label``, ``size`` and whole-numbered ``vector`` of complete rows."""
    value = lambda x: x.cast("double")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() \
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return rows.filter(usable).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), F.size("embedding").alias("size"),
                                      F.transform("embedding", lambda x: F.floor(value(x) * scale)).alias("vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one size as the columns of a matrix: one row per component."""
    flat = pa.concat_arrays(column.chunks).flatten().to_numpy().astype(np.float64)
    return np.ascontiguousarray(flat.reshape(len(column), -1).T)


def scan(columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that ``wanted`` keeps to the end, and their inner products with ``anchor``.

    ``wanted`` gets the least and greatest score that each row can reach and says
    which rows still matter.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack([columns.min(axis=1) * anchor, columns.max(axis=1) * anchor]), axis=0)[:, order]
    rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
    scores = np.zeros(len(rows))
    for i in range(0, len(order), _STRIDE):
        read = order[i:i + _STRIDE]
        scores += anchor[read] @ columns[read[:, None], rows]
        low, high = rest[:, min(i + _STRIDE, len(order))]
        keep = wanted(scores + low, scores + high)
        rows, scores = rows[keep], scores[keep]
    return rows, scores


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _reach(low: np.ndarray, k: int) -> float:
    """The score that ``k`` rows are sure to reach."""
    return np.partition(low, -k)[-k] if len(low) >= k else -np.inf


def _met(anchors: DataFrame, vectors: DataFrame, by: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` applied to each block of anchors with each block of vectors that agree in ``by``.

    However many rows share one value, a task holds a block of each side.
    """
    number = lambda rows, name, block: rows.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
    blocks = saved(number(anchors, "_anchors", BLOCK_ANCHORS).join(number(vectors, "_rows", BLOCK_ROWS), by), "blocks")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = anchors.join(blocks, by).select(*anchors.columns, own("_anchors").alias("_anchor"), every("_rows").alias("_row"))
    right = vectors.join(blocks, by).select(*vectors.columns, every("_anchors").alias("_anchor"), own("_rows").alias("_row"))
    key = [*by, "_anchor", "_row"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, schema)


def nearest_positives(anchors: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Each anchor's ``k`` best other vectors of the same label: ``anchor_id``, ``positive_id``, ``positive_score``."""
    def compare(few: pa.Table, many: pa.Table) -> pa.Table:
        out = []
        if few.num_rows and many.num_rows:
            columns, ids = _matrix(many["vector"]), many["id"].to_numpy()
            for own, anchor in zip(few["id"].to_numpy(), _matrix(few["vector"]).T):
                rows, scores = scan(columns, anchor, np.flatnonzero(ids != own), lambda low, high: high >= _reach(low, k))
                best = _first(ids[rows], scores, k)
                out.append(np.stack([np.full(len(best), own), ids[rows[best]], scores[best].astype(np.int64)]))
        found = np.concatenate(out or [np.zeros((3, 0), np.int64)], axis=1)
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), found)))

    met = _met(anchors, vectors, ["size", "label"], compare, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return met.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= k).drop("_place")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that are hard but no better.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` says which of
    them are anchors.  Scores are inner products of components rounded down to
    1 / ``scale``, as whole numbers.  A negative has another label and between
    ``percent`` % and all of the positive's score.  Higher scores come first, ties by
    smaller vec_id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.  Rows with a null id,
    label, vector or component, or one that isn't finite, take no part; vectors are
    only compared with those of their own size.
    """
    marked = rows.select("vec_id", "embedding", "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    vectors = saved(_vectors(marked, scale), "vectors")
    anchors = saved(_vectors(marked.filter("is_anchor"), scale), "anchors")
    best = saved(nearest_positives(anchors, vectors, positives), "positives")
    asked = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))

    def compare(few: pa.Table, many: pa.Table) -> pa.Table:
        out = []
        if few.num_rows and many.num_rows:
            columns, ids = _matrix(many["vector"]), many["id"].to_numpy()
            labels = np.array(many["label"].to_pylist())
            for own, label, anchor, near, tops in zip(few["id"].to_pylist(), few["label"].to_pylist(), _matrix(few["vector"]).T, few["positive_ids"].to_pylist(), few["positive_scores"].to_pylist()):
                def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    keep = np.zeros(len(low), bool)
                    for top in set(tops):
                        sure = low[(100 * low >= percent * top) & (high <= top)]
                        keep |= (100 * high >= percent * top) & (low <= top) & (high >= _reach(sure, negatives))
                    return keep

                at, scores = scan(columns, anchor, np.flatnonzero(labels != label), wanted)
                for positive, top in zip(near, tops):
                    inside = np.flatnonzero((100 * scores >= percent * top) & (scores <= top))
                    chosen = inside[_first(ids[at[inside]], scores[inside], negatives)]
                    n = len(chosen)
                    out.append(np.stack([np.full(n, own), np.full(n, positive), ids[at[chosen]], np.full(n, top), scores[chosen].astype(np.int64)]))
        found = np.concatenate(out or [np.zeros((5, 0), np.int64)], axis=1)
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), found)))

    met = _met(anchors.join(asked, "id"), vectors, ["size"], compare, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives) \
              .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
