"""Shards by a hierarchical weighted hash tree: regions hold racks, racks hold shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.random import uniform

from .numbering import numbered
from .text import saved, utf8

SEED = 20
RACK_SHARDS, REGION_RACKS = 4, 2

#: region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]


def even_tree(shards: int) -> Tree:
    """``shards`` shards of equal weight, four to a rack and two racks to a region."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // RACK_SHARDS
        tree.setdefault(rack // REGION_RACKS, {}).setdefault(rack, {})[s] = 1.0
    return tree


def _choice(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The node that ``key`` draws: each draws an exponential number from a hash, divided
    by its weight, and the least wins, so a node wins in proportion to its weight."""
    draws = [F.struct((-F.log(uniform(SEED, key, F.lit(level), F.lit(n))) / F.lit(float(w))).alias("draw"), F.lit(n).alias("node")) for n, w in weights.items() if w > 0]
    return F.array_min(F.array(*draws))["node"]


def descend(rows: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """``rows`` with the shard (``name``) that column ``key`` falls to, its ``rack`` and its ``region``.

    A key draws one of the regions by their summed weights, then one of that
    region's racks, then one of that rack's shards.  A changed weight alters one
    draw a level, on the path to it: keys move into or out of the subtrees whose
    weights changed, and among the others none moves.  A shard that opens a
    region of its own takes keys only into itself.
    """
    racks = {r: sum(shards.values()) for region in tree.values() for r, shards in region.items()}
    regions = {g: sum(racks[r] for r in region) for g, region in tree.items()}
    below = lambda parent, of, level: F.coalesce(*[F.when(F.col(parent) == n, _choice(F.col(key), level, weights)) for n, weights in of.items() if any(weights.values())])
    chosen = rows.withColumn("region", _choice(F.col(key), "region", regions))
    chosen = chosen.withColumn("rack", below("region", {g: {r: racks[r] for r in region} for g, region in tree.items()}, "rack"))
    return chosen.withColumn(name, below("rack", {r: shards for region in tree.values() for r, shards in region.items()}, "shard"))


def assign(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Each row's shard, its place (``slot``, from 0 without gaps) in it, and the shard
    it would fall to if there were one more (``grown_shard``).

    Only doc_id and the number of shards decide; rows that repeat a doc_id, or
    have none, share a shard.  With a multiple of eight shards, one more opens a
    region, so keys only move into it.  ``size`` is the text's UTF-8 bytes plus 8
    for the id, ``text_crc32`` its checksum; a null text counts as empty.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    rows = rows.select("doc_id", (F.octet_length("text") + 8).cast("long").alias("size"), F.crc32("text").alias("text_crc32"))
    rows = descend(rows, "doc_id", even_tree(shards + 1), "grown_shard").drop("region", "rack")
    return numbered(saved(descend(rows, "doc_id", even_tree(shards)), "shards"), "shard", "slot")
