"""Gradient-boosted trees whose tasks keep their rows and exchange histograms.

Hundreds of deep trees would take thousands of Spark jobs, one or more a level.
Here one job grows all of them: each task holds its share of the rows as bin
numbers, a byte a value, and sums gradients per node, column and bin.  The tasks
add up these sums, whose size doesn't depend on the number of rows, and all choose
the same splits.  Random forests are grown in the same way.

Rows with the same bin numbers always share a leaf, so for classifiers Spark first
makes one row of them, with their number and mean label.  Their encoded columns take a
few values each, which leaves far fewer rows to go through for every tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .together import solve

#: Ranges that a column is cut into: of equal row counts, but finer for the largest values.
BINS = 64
SHARES = [*(i / (BINS - 3) for i in range(1, BINS - 3)), 0.985, 0.995, 0.999]


@dataclass(frozen=True)
class Settings:
    """How trees are grown.  ``l2`` shrinks leaves; a child needs ``child_weight``, the
    sum of second derivatives, and a split a gain of ``min_gain``.  ``columns`` is how many
    columns, drawn anew for each node, a split may choose from (0: all).  A ``forest``'s trees
    each fit a random draw of the rows, and their mean is the prediction."""
    trees: int = 500
    rate: float = 0.1
    depth: int = 6
    l2: float = 1.0
    child_weight: float = 1.0
    min_gain: float = 0.0
    columns: int = 0
    forest: bool = False


@dataclass(frozen=True)
class BoostedTrees:
    """Fitted trees.  Node i of a tree has the children 2i + 1 and 2i + 2; a row goes to the
    second if its value is above the node's threshold.  A leaf's column is -1."""
    columns: list[str]
    binary: bool
    base: float
    split: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gains: np.ndarray
    averaged: bool = False

    @property
    def importances(self) -> np.ndarray:
        """Each column's share of all gains."""
        return self.gains / (self.gains.sum() or 1.0)

    def first(self, trees: int) -> BoostedTrees:
        """The model as it was after its first ``trees`` trees."""
        return replace(self, split=self.split[:trees], threshold=self.threshold[:trees], value=self.value[:trees])

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Summed leaf values of rows: the prediction, or the log-odds of label 1.  For a forest, their mean."""
        *_, total = self.steps(x)
        return total

    def steps(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """The margins after none, one, two and so on of the trees."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        yield total
        for t, (split, threshold, value) in enumerate(zip(self.split, self.threshold, self.value)):
            node = np.zeros(len(x), np.int64)
            while True:
                column = split[node]
                inner = column >= 0
                if not inner.any():
                    break
                node = np.where(inner, 2 * node + 1 + (x[rows, column] > threshold[node]), node)
            total = total + (value[node] - total) / (t + 1) if self.averaged else total + value[node]
            yield total

    def predict(self, df: DataFrame, keep: list[str], name: str = "prediction") -> DataFrame:
        """The columns ``keep`` of ``df`` and the prediction, for labels the probability of 1."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.column_stack([batch.column(len(keep) + i).to_numpy(zero_copy_only=False) for i in range(len(self.columns))])
                y = self.margins(x)
                y = 1 / (1 + np.exp(-y)) if self.binary and not self.averaged else y
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(y)], [*batch.schema.names[:len(keep)], name])

        rows = df.select(*keep, *[_number(c).alias(f"_x{i}") for i, c in enumerate(self.columns)])
        return rows.mapInArrow(run, df.select(*keep).withColumn(name, F.lit(0.0)).schema)

    def scores_after(self, df: DataFrame, label: str, sizes: list[int]) -> list[tuple[float, float]]:
        """Accuracy and mean squared error of the first trees alone, for each of some numbers of them."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                y, cut = x[:, -1], 0.5 if self.averaged else 0.0
                kept = [m for t, m in enumerate(self.steps(x[:, :-1])) if t in sizes]
                yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64()), pa.array([int(((m > cut) == (y > 0.5)).sum()) for m in kept]),
                                                  pa.array([float(((m - y) ** 2).sum()) for m in kept]), pa.array([len(x)] * len(sizes))], ["size", "hits", "squares", "n"])

        rows = df.select(*[_number(c).alias(f"_x{i}") for i, c in enumerate(self.columns)], F.col(label).cast("double").alias("_y")).filter("_y is not null")
        sums = rows.mapInArrow(run, "size long, hits long, squares double, n long").groupBy("size").agg(F.sum("hits") / F.sum("n"), F.sum("squares") / F.sum("n"))
        found = {r[0]: (r[1], r[2]) for r in sums.collect()}
        return [found[s] for s in sizes]

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the model as a table of one row."""
        shape = list(self.split.shape)
        row = (self.columns, self.binary, self.base, shape, *(a.ravel().tolist() for a in (self.split, self.threshold, self.value, self.gains)), self.averaged)
        spark.createDataFrame([row], "columns array<string>, binary boolean, base double, shape array<int>, split array<int>, threshold array<double>, value array<double>, gains array<double>, averaged boolean") \
             .coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        """The model that ``save`` wrote."""
        r = spark.read.parquet(path).first()
        split, threshold, value = (np.array(a).reshape(r.shape) for a in (r.split, r.threshold, r.value))
        return BoostedTrees(r.columns, r.binary, r.base, split, threshold, value, np.array(r.gains), r.averaged)


def _number(column: str):
    return F.coalesce(F.col(column).cast("double"), F.lit(0.0))


def _sums(bins: np.ndarray, own: np.ndarray, n_nodes: int, slopes: np.ndarray, n_bins: int = BINS) -> np.ndarray:
    """Sums of each of the ``slopes`` per node, column and bin, of rows in the nodes ``own``.
    ``bins`` has a row a column, so that each pass fills a table small enough for the cache."""
    found = np.empty((len(slopes), n_nodes, len(bins), n_bins))
    # Slopes that are all one need only be counted, which is faster.
    weights = [None if (w == 1).all() else w for w in slopes]
    first, place = own * n_bins, np.empty(len(own), np.int64)
    for c, column in enumerate(bins):
        np.add(first, column, out=place)
        for i, w in enumerate(weights):
            found[i, :, c] = np.bincount(place, w, n_nodes * n_bins).reshape(n_nodes, n_bins)
    return found


def _grow(bins: np.ndarray, y: np.ndarray, edges: list[np.ndarray], binary: bool, s: Settings, total, size: np.ndarray | None = None) -> tuple:
    """All trees over the rows of all tasks; ``total`` adds an array up over the tasks.
    A row stands for ``size`` equal ones, or for itself."""
    n, width = bins.shape
    if size is None:
        size = np.ones(n)
    else:
        # Groups arrive in any order; in a fixed one, equal input gives equal trees.
        order = np.lexsort((y, *bins.T))
        bins, y, size = bins[order], y[order], size[order]
    bins = np.ascontiguousarray(bins.T)
    count, mean = total(np.array([size.sum(), (size * y).sum()], float))
    mean = mean / max(count, 1)
    rate, l2 = (1.0, 0.0) if s.forest else (s.rate, s.l2)
    # Tasks draw their own rows, but all the same columns.
    luck = np.random.default_rng([44, n, int(1e6 * y[:9].sum()) % 2**31])
    base = 0.0 if s.forest else float(np.log((mean + 1e-6) / (1 - mean + 1e-6))) if binary else float(mean)
    # Whether a column has an edge, and so a split, at a bin.
    n_bins = 1 + max(len(e) for e in edges)
    able = np.arange(n_bins) < np.array([len(e) for e in edges])[:, None]
    nodes = 2 ** (s.depth + 1) - 1
    split, threshold, value = np.full((s.trees, nodes), -1), np.zeros((s.trees, nodes)), np.zeros((s.trees, nodes))
    margin, gains, draws = np.full(n, base), np.zeros(width), np.random.default_rng(44)
    for t in range(s.trees):
        p = 1 / (1 + np.exp(-margin)) if binary else margin
        slopes = size * np.stack([p - y, p * (1 - p) if binary else np.ones(n)])
        if s.forest:
            drawn = luck.poisson(size)
            slopes = np.stack([-drawn * y, drawn])
        node = np.zeros(n, np.int64)
        live, open_nodes = np.arange(n), np.zeros(1, np.int64)
        for level in range(s.depth + 1):
            first = 2**level - 1
            # Open nodes are numbered without gaps.
            number = np.full(2**level, -1)
            number[open_nodes - first] = np.arange(len(open_nodes))
            own = number[node[live] - first]
            if level == s.depth:
                g, h = total(np.stack([np.bincount(own, w[live], len(open_nodes)) for w in slopes]))
                value[t, open_nodes] = -rate * g / np.maximum(h + l2, 1e-9)
                break
            held = (bins, slopes) if len(live) == n else (bins[:, live], slopes[:, live])
            sums = total(_sums(held[0], own, len(open_nodes), held[1], n_bins))
            left = np.cumsum(sums, axis=3)
            whole = left[:, :, :1, -1:]
            right = whole - left
            worth = lambda part: part[0] ** 2 / np.maximum(part[1] + l2, 1e-9)
            gain = worth(left) + worth(right) - worth(whole)
            gain[~((left[1] >= s.child_weight) & (right[1] >= s.child_weight) & able)] = -1
            if s.columns:
                gain[draws.random((len(open_nodes), width)).argsort(axis=1).argsort(axis=1) >= s.columns] = -1
            flat = gain.reshape(len(open_nodes), -1)
            best = flat.argmax(axis=1)
            most = flat[np.arange(len(best)), best]
            parted = most / 2 > max(s.min_gain, 1e-9)
            value[t, open_nodes] = np.where(parted, 0, -rate * whole[0, :, 0, 0] / np.maximum(whole[1, :, 0, 0] + l2, 1e-9))
            column, at = best // n_bins, best % n_bins
            np.add.at(gains, column[parted], most[parted])
            split[t, open_nodes[parted]] = column[parted]
            threshold[t, open_nodes[parted]] = [edges[c][b] for c, b in zip(column[parted], at[parted])]
            stays = parted[own]
            live, own = live[stays], own[stays]
            node[live] = 2 * node[live] + 1 + (bins[column[own], live] > at[own])
            open_nodes = (2 * open_nodes[parted][:, None] + [1, 2]).ravel()
            if not len(open_nodes):
                break
        if not s.forest:
            margin += value[t, node]
    return base, split, threshold, value, gains


def _bins(batch: pa.RecordBatch, edges: list[np.ndarray]) -> np.ndarray:
    """Bin numbers of the columns that follow the label."""
    values = (batch.column(i + 1).to_numpy(zero_copy_only=False) for i in range(len(edges)))
    return np.column_stack([np.searchsorted(e, x) for e, x in zip(edges, values)]).astype(np.uint8)


def _grouped(rows: DataFrame, edges: list[np.ndarray], by_label: bool) -> DataFrame:
    """A row for all ``rows`` with the same ``bins``: their mean label ``y`` and their number ``size``.
    With ``by_label``, only rows with the same label are put together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = _bins(batch, edges)
            flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins.tobytes())])
            yield pa.RecordBatch.from_arrays([flat.cast(pa.binary()), batch.column(0)], ["bins", "y"])

    binned = rows.mapInArrow(run, "bins binary, y double")
    count = F.count(F.lit(1)).cast("double").alias("size")
    return binned.groupBy("bins", "y").agg(count) if by_label else binned.groupBy("bins").agg(F.avg("y").alias("y"), count)


def fit(df: DataFrame, columns: list[str], label: str, settings: Settings, binary: bool) -> BoostedTrees:
    """Boosted trees for ``label``: of 0 and 1 if ``binary`` (logistic loss), else a number
    (squared loss).  Nulls in ``columns`` count as 0; rows without a label are left out."""
    rows = df.select(F.col(label).cast("double").alias("_y"), *[_number(c).alias(f"_x{i}") for i, c in enumerate(columns)]).filter("_y is not null")
    facts = rows.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(f"_x{i}", SHARES, 10_000).alias(f"e{i}") for i in range(len(columns))]).first()
    edges = [np.unique(facts[f"e{i}"] or []) for i in range(len(columns))]
    grow = lambda bins, y, total, size=None: _grow(bins, y, edges, binary, settings, total, size)
    if not binary:
        read = lambda batch: (_bins(batch, edges), batch.column(0).to_numpy(zero_copy_only=False))
        return BoostedTrees(list(columns), binary, *solve(rows, facts["n"], read, grow, lighter=2), settings.forest)
    # The loss depends on the mean label of equal rows alone, but a forest draws rows one by one.
    grouped = _grouped(rows, edges, settings.forest).select("bins", "y", "size").persist()

    def read_groups(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bins = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, len(edges))
        return bins, batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False)

    found = solve(grouped, grouped.count(), read_groups, lambda bins, y, size, total: grow(bins, y, total, size), lighter=2, row_bytes=len(edges))
    grouped.unpersist()
    return BoostedTrees(list(columns), binary, *found, settings.forest)


@dataclass(frozen=True)
class Booster:
    """``fit`` and ``transform`` in the manner of the other model families, for searches over all of them."""
    columns: list[str]
    label: str
    settings: Settings
    binary: bool = False
    model: BoostedTrees | None = None

    def fit(self, df: DataFrame) -> Booster:
        return replace(self, model=fit(df, self.columns, self.label, self.settings, self.binary))

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` without its vector columns, with ``prediction`` and for labels ``probability``."""
        keep = [f.name for f in df.schema if f.dataType.typeName() != "udt"]
        if not self.binary:
            return self.model.predict(df, keep)
        return self.model.predict(df, keep, "probability").withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
