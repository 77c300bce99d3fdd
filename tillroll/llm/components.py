"""Connected components of a large link table, computed by Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import saved

#: Links that a task looks at together.
LINKS_TOGETHER = 1 << 20


def _forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node reachable) that join the same nodes as the links (u, v)."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    u, v = at[:len(u)], at[len(u):]
    top = np.arange(len(nodes))
    while len(u):
        np.minimum.at(top, np.maximum(u, v), np.minimum(u, v))
        while (top[top] != top).any():
            top = top[top]
        u, v = top[u], top[v]
        u, v = u[u != v], v[u != v]
    below = np.flatnonzero(top != np.arange(len(nodes)))
    return nodes[below], nodes[top[below]]


def _fewer(links: DataFrame) -> DataFrame:
    """Links (u, v) of the same components, at most one a node from each million links of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            n += batch.num_rows
            if n >= LINKS_TOGETHER:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _forest(*map(np.concatenate, zip(*held)))], ["u", "v"])
                held, n = [], 0
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _forest(*map(np.concatenate, zip(*held)))], ["u", "v"])

    return links.mapInArrow(run, "u long, v long")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link to another in ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node reachable.  Tasks first
    replace their links by fewer that join the same nodes, so that a group in which
    many nodes are linked with many others costs no more than a chain.  Each
    round then points every larger neighbour, then every smaller one, to the
    smallest node seen (large-star and small-star), until every node has one
    component and no component belongs to another, after about log(n) rounds.
    The smallest neighbour is an aggregate that is joined back, so that the links
    of a node with very many of them are dealt to several tasks.  Only the answer
    whether a round was the last reaches the driver.
    """
    edges = saved(links.select(F.col("a").cast("long").alias("u"), F.col("b").cast("long").alias("v")).filter("u != v"), "links")
    # No more tasks than these links can fill, as rounds are for what tasks can't see together.
    edges = edges.coalesce(max(1, -(-edges.count() // LINKS_TOGETHER)))
    while True:
        edges = saved(_fewer(edges), "links")
        found = edges.selectExpr("inline(array(struct(u AS node, v), struct(v AS node, v)))") \
                     .groupBy("node").agg(F.min("v").alias("component"), F.max("v").alias("other"))
        found = saved(found, "components")
        if found.filter("component < other").isEmpty():
            return found.select("node", "component")
        both = edges.selectExpr("inline(array(struct(u, v), struct(v AS u, u AS v)))")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = saved(large.distinct(), "links")
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        edges = small.selectExpr("inline(array(struct(v AS u, m AS v), struct(u, m AS v)))").filter("u > v").distinct()


def merged_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups``, as ``connected_components`` returns them, after further ``links`` (``a``, ``b``)."""
    top = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"c{c}"))
    ends = links.join(top("a"), "a", "left").join(top("b"), "b", "left").select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b"))
    above = connected_components(ends)
    every = groups.unionByName(above.select("node", F.col("node").alias("component"))).distinct()
    return saved(every.join(above.toDF("component", "top"), "component", "left").select("node", F.coalesce("top", "component").alias("component")), "components")
