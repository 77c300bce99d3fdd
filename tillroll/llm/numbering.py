"""Gapless row numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group is cut into; each is numbered by a task of its own.
PARTS = 1024


def numbered(rows: DataFrame, group: str, name: str, key: str = "doc_id") -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each value of ``group``.

    Groups are cut into PARTS by a hash of ``key``.  Parts are numbered on their
    own; their sizes give each part its first number.  That table has PARTS rows
    a group at most, and groups are buckets or shards, so it is small enough to
    broadcast and the rows are moved once.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    sizes = parted.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)) - 1
    joined = parted.withColumn("_within", within).join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return joined.withColumn(name, (F.col("_start") + F.col("_within")).cast("long")).select(*rows.columns, name)
