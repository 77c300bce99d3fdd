"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents are sets of word shingles.  Each set gets a sketch of minwise
hashes.  In several independent trees, every node picks a few sketch positions
at random and sends its documents to a child per position and value, so
similar documents keep meeting while others part.  A node with few documents
compares them all.  A large node compares its documents with one of them; if
that joins them all it is done, else they go on to the next level.  Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merged_components
from .text import buffers, mix, saved, shingle_sets, utf8

POSITIONS = 64
#: Documents in a block of a large family.
BLOCK_DOCS = 256
#: Documents whose numbers are sent to every task, so that the sets of all others stay where they are.
NUMBERS_SENT = 1 << 21
_FACTORS = np.random.default_rng(11).integers(1, 2**62, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """The least of the hashes under each of POSITIONS orders."""
    least = np.full(POSITIONS, 2**64 - 1, np.uint64)
    for i in range(0, len(hashes), 512):
        least = np.minimum(least, (hashes[i:i + 512, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def shingle_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: size, 128-bit key and sketch of its shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for s in shingle_sets(*buffers(batch.column(1)), shingle_words):
                sizes.append(len(s))
                turn = mix(s + np.uint64(0x632BE59BD9B4E019))
                keys.append(np.array([s.sum(), turn.sum()], np.uint64).tobytes())
                sketches.append(_sketch(s).tobytes() if len(s) else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")) \
               .mapInArrow(run, "doc_id long, n_shingles long, set_key binary, sketch binary")


def _branches(nodes: DataFrame, threshold: float) -> DataFrame:
    """The children of each (node, doc, sketch): at least one sketch position a
    node, and 1 / threshold on average, so that similar pairs survive a level."""
    limit = np.uint64(int(2**64 / (threshold * POSITIONS)))
    places = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            node = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            doc = batch.column(1).to_numpy(zero_copy_only=False)
            sketch = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, POSITIONS)
            draws = mix(node[:, None] ^ places)
            picked = draws < limit
            picked[np.arange(len(node)), draws.argmin(axis=1)] = True
            row, place = np.nonzero(picked)
            child = mix(mix(node[row] + places[place]) ^ sketch[row, place].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)), pa.array(doc[row])], ["node", "doc"])

    return nodes.select("node", "doc", "sketch").mapInArrow(run, "node long, doc long")


def _shared_nodes(level: DataFrame, step: int) -> DataFrame:
    """Members (node, doc) of nodes with several documents, the node's size and its
    pivot: the first document in an order that all nodes of a level have in common,
    so that a group that meets in many nodes is compared with few pivots."""
    sizes = level.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct(F.xxhash64("doc", F.lit(step)), "doc")).alias("pivot")).filter("size > 1")
    return level.join(sizes.select("node", "size", F.col("pivot.doc").alias("pivot")), "node")


def _meetings(shared: DataFrame, leaf: int) -> DataFrame:
    """Pairs (a, b) to compare: all of a small node, and each document of a large one with its pivot."""
    few = shared.filter(F.col("size") <= leaf)
    met = few.select("node", F.col("doc").alias("a")).join(few.select("node", F.col("doc").alias("b")), "node").filter("a < b").select("a", "b")
    star = shared.filter((F.col("size") > leaf) & (F.col("doc") != F.col("pivot")))
    return met.unionByName(star.select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b"))).distinct()


def _resembling(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sketches agree on nearly as many positions as the threshold
    asks for; five standard deviations are allowed for chance."""
    least = threshold - 5 * (threshold * (1 - threshold) / POSITIONS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, POSITIONS) for c in (2, 3))
            alike = (x == y).mean(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike)],
                                             ["a", "b", "alike"]).filter(pa.array(alike >= least))

    both = pairs.join(sketches.select(F.col("doc").alias("a"), F.col("sketch").alias("sa")), "a") \
                .join(sketches.select(F.col("doc").alias("b"), F.col("sketch").alias("sb")), "b")
    return both.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long, alike double")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with 100 * intersection >= percent * union on their full shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.select("a", "b").join(sets.select(F.col("doc").alias("a"), F.col("hashes").alias("ha")), "a") \
                .join(sets.select(F.col("doc").alias("b"), F.col("hashes").alias("hb")), "b")
    return both.select("a", "b", "ha", "hb").mapInArrow(run, "a long, b long")


def _few_confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """As ``_confirmed``, for a saved table of pairs of few documents: only their sets are moved."""
    ends = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "ends")
    ends = F.broadcast(ends) if ends.count() <= NUMBERS_SENT else ends
    return _confirmed(pairs, sets.join(ends, "doc", "left_semi"), percent)


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [s.tobytes() for s in shingle_sets(*buffers(batch.column(1)), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.binary())], ["doc", "hashes"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc"), utf8().alias("text")).join(wanted, "doc", "left_semi")
    return rows.mapInArrow(run, "doc long, hashes binary")


def _nearest_pivots(pairs: DataFrame, threshold: float) -> DataFrame:
    """For each document, of those like it, the one that comes first in the order of
    the pivots: a group that met in many nodes mostly agrees on it."""
    turn = lambda c: F.struct(F.xxhash64(c, F.lit(0)).alias("turn"), F.col(c).alias("doc"))
    ranked = pairs.filter(F.col("alike") >= threshold).select(F.least(turn("a"), turn("b")).alias("first"), F.greatest(turn("a"), turn("b"))["doc"].alias("b"))
    return ranked.groupBy("b").agg(F.min("first").alias("first")).select(F.col("first.doc").alias("a"), "b")


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs that ``groups`` (node, component) doesn't already link."""
    side = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"c{c}"))
    own = lambda c: F.coalesce(F.col(f"c{c}"), F.col(c))
    return pairs.join(side("a"), "a", "left").join(side("b"), "b", "left").filter(own("a") != own("b")).select("a", "b")


def _divided(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Members of nodes that hold several components, with their component."""
    member = nodes.select("node", "doc").join(components.withColumnRenamed("node", "doc"), "doc", "left").select("node", "doc", F.coalesce("component", "doc").alias("component"))
    several = member.groupBy("node").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    return member.join(several.select("node"), "node")


def _common(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets in ``x`` with all in ``y``, as products
    of 0/1 matrices, some thousand shingles at a time."""
    values, column, times = np.unique(np.concatenate([*x, *y]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(x) + len(y)), [len(s) for s in (*x, *y)])
    # Shingles that only one set holds are in no intersection.
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column, width = owner[order], column[order], 4096
    total = np.zeros((len(x), len(y)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(x) + len(y), width), np.float32)
        held[owner[i:j], column[i:j] - start] = 1
        total += held[:len(x)] @ held[len(x):].T
    return total


def _links_between_components(dense: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components in nodes that stayed large to the end.

    Nodes that share documents form a family.  In each family, the documents
    outside the largest component meet all others, block by block, so a task
    holds two blocks however large the family is.  Returns linked components
    (a, b), once per block.
    """
    def compare(group: pa.Table) -> pa.Table:
        left = group.column("left").to_numpy()
        component = group.column("component").to_numpy()
        hashes = [np.frombuffer(h, np.uint64) for h in group.column("hashes").to_pylist()]
        x, y = np.flatnonzero(left), np.flatnonzero(~left)
        common, size = _common([hashes[i] for i in x], [hashes[i] for i in y]), np.array([len(h) for h in hashes])
        union = size[x][:, None] + size[y] - common
        i, j = np.nonzero((100 * common >= percent * union) & (component[x][:, None] != component[y]))
        linked = np.unique(np.stack([component[x][i], component[y][j]]), axis=1)
        return pa.table({"a": linked[0], "b": linked[1]})

    firsts = dense.groupBy("node").agg(F.min("doc").alias("first"))
    family = connected_components(dense.join(firsts, "node").select(F.col("doc").alias("a"), F.col("first").alias("b"))) \
        .select(F.col("node").alias("doc"), F.col("component").alias("family"))
    member = saved(dense.select("doc", "component").distinct().join(family, "doc"), "families")
    parts = member.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    blocks = lambda n: F.ceil(n / BLOCK_DOCS).cast("int")
    main = parts.groupBy("family").agg(F.max(F.struct("n", "component")).alias("m"), F.sum("n").alias("n")) \
                .select("family", F.col("m.component").alias("main"), blocks(F.col("n") - F.col("m.n")).alias("rows"), blocks(F.col("n")).alias("columns")).filter("rows > 0")
    placed = member.join(main, "family").join(sets, "doc")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("doc"), F.col(count)).cast("int")
    rest = ("component", "hashes")
    x = placed.filter("component != main").select("family", own("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("left"), *rest)
    y = placed.select("family", every("rows").alias("row"), own("columns").alias("column"), F.lit(False).alias("left"), *rest)
    return x.unionByName(y).groupBy("family", "row", "column").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, trees: int = 16, leaf: int = 24,
                    depth: int = 3) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of at
    least ``percent`` / 100, directly or through other documents.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable) and ``kept`` (true for
    that document).  Null and empty texts, and texts of white space, have no
    shingles and are linked with nothing.  A row without a doc_id is linked
    with nothing, has a null ``component_id`` and is kept.  Rows that repeat a
    doc_id count as one document.  A pair at the threshold is missed by all
    16 trees with a probability below 1 in 1,000, and by less the more
    documents link it indirectly.
    """
    threshold = percent / 100
    every = saved(shingle_sketches(docs, shingle_words), "sketches")
    named = every.filter("n_shingles > 0 and doc_id is not null")
    # Equal sets are one vertex, named after their smallest doc_id.
    sketches = saved(named.groupBy("set_key").agg(F.min(F.struct("doc_id", "sketch")).alias("s"))
                          .select("set_key", F.col("s.doc_id").alias("doc"), F.col("s.sketch").alias("sketch")), "sets")
    vertices = sketches.select("doc", "sketch")
    roots = F.explode(F.transform(F.sequence(F.lit(1), F.lit(trees)), lambda t: F.xxhash64(t)))
    level = vertices.select(roots.alias("node"), "doc", "sketch")
    found, later = None, []
    for step in range(depth):
        shared = saved(_shared_nodes(saved(_branches(level, threshold), "nodes"), step), "shared-nodes")
        dense = shared.filter(F.col("size") > leaf).select("node", "doc")
        pairs = _meetings(shared, leaf)
        pairs = saved(_resembling(pairs if found is None else _across(pairs, found), vertices, threshold), "pairs")
        if found is None:
            # Documents that meet at a later level are members of a large node now.
            wanted = pairs.select("a").union(pairs.select("b")).union(dense.select("doc")).toDF("doc").distinct()
            sets = saved(_full_sets(docs, wanted, shingle_words), "shingles")
            # First one link for each document; then only pairs that the groups of these leave apart.
            found = connected_components(_confirmed(_nearest_pivots(pairs, threshold), sets, percent))
            found = merged_components(found, _few_confirmed(saved(_across(pairs, found), "pairs"), sets, percent))
        else:
            later.append(saved(_few_confirmed(pairs, sets, percent), "links"))
        # A node whose documents are all in one component is done.
        dense = saved(_divided(dense, found), "divided-nodes")
        if dense.isEmpty():
            break
        level = dense.join(vertices, "doc").select("node", "doc", "sketch")

    if later:
        found = merged_components(found, reduce(DataFrame.unionByName, later))
        dense = saved(_divided(dense, found), "divided-nodes")
    if not dense.isEmpty():
        found = merged_components(found, _links_between_components(dense, sets, percent))

    classes = sketches.select("set_key", "doc").join(found.withColumnRenamed("node", "doc"), "doc", "left") \
                      .select("set_key", F.coalesce("component", "doc").alias("component"))
    own = F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(F.coalesce("component", "doc_id"))
    return every.join(classes, "set_key", "left") \
                .select("doc_id", "n_shingles", own.cast("long").alias("component_id")) \
                .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near duplicates: of each group the smallest doc_id stays."""
    gone = near_duplicates(docs, **options).filter("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
