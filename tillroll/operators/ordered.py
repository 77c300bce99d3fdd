"""Running sums and neighbours in value order, without one big ordered window.

ROC curves, rank-based AUC, distribution distances and exact quantiles all
need cumulative counts in value order within a group.  A window partitioned
only by the group would put every distinct value of a group into one task.
Instead, values are cut into equal-width ranges per group; each range is
scanned in its own task, and range totals (a small table: groups x ranges)
give each range its starting offset and the first value after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 1024


def prefix_scan(df: DataFrame, group: list[str], value: str, sums: list[str],
                ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Adds ``cum_<s>`` (inclusive running sum of each column in ascending
    ``value`` order within ``group``), ``tot_<s>`` (group total) and
    ``next_value`` (the following distinct value, null for the last).

    ``df`` must hold one row per (group, value); ``value`` is numeric.
    """
    v = F.col(value).cast("double")
    bounds = df.groupBy(*group).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"),
                                    *[F.sum(s).alias(f"tot_{s}") for s in sums])
    width = (F.col("_hi") - F.col("_lo")) / F.lit(ranges)
    bucket = F.when(width > 0, F.least(F.floor((v - F.col("_lo")) / width), F.lit(ranges - 1))) \
              .otherwise(F.lit(0)).cast("int")
    x = df.join(bounds, group, "left").withColumn("_b", bucket)

    per_bucket = x.groupBy(*group, "_b").agg(F.min(v).alias("_bmin"),
                                             *[F.sum(s).alias(f"_bt_{s}") for s in sums])
    order = Window.partitionBy(*group).orderBy("_b")
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *group, "_b", F.lead("_bmin").over(order).alias("_next_bmin"),
        *[F.coalesce(F.sum(f"_bt_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums])

    x = x.join(per_bucket, [*group, "_b"], "left")
    inner = Window.partitionBy(*group, "_b").orderBy(v)
    running = Window.partitionBy(*group, "_b").orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    out = x.select("*",
                   F.coalesce(F.lead(v).over(inner), F.col("_next_bmin")).alias("next_value"),
                   *[(F.sum(s).over(running) + F.col(f"_off_{s}")).alias(f"cum_{s}") for s in sums])
    drop = ["_lo", "_hi", "_b", "_next_bmin"] + [f"_off_{s}" for s in sums]
    return out.drop(*drop)


def exact_quantiles(df: DataFrame, group: list[str], value: str, qs: list[float],
                    ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Linearly interpolated quantiles (position (n-1)q of the sorted non-null
    values) per group: one row per group and q with columns ``q`` and ``quantile``."""
    if not group:
        out = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, qs, ranges)
        return out.drop("_all")
    counts = (df.filter(F.col(value).isNotNull())
                .groupBy(*group, F.col(value).cast("double").alias("_v"))
                .agg(F.count(F.lit(1)).alias("_c")))
    scan = prefix_scan(counts, group, "_v", ["_c"], ranges)
    # Rows of value v hold ranks [cum - c, cum) in 0-based sorted order.
    totals = scan.select(*group, "tot__c").distinct()
    targets = totals.select("*", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    pos = (F.col("tot__c") - 1) * F.col("q")
    targets = targets.select(*group, "q", pos.alias("_pos"),
                             F.floor(pos).alias("_r_lo"), F.ceil(pos).alias("_r_hi"))
    ranks = targets.select(*group, "q", "_pos", F.inline(F.array(
            F.struct(F.lit(0).alias("_which"), F.col("_r_lo").alias("_r")),
            F.struct(F.lit(1).alias("_which"), F.col("_r_hi").alias("_r")))))
    # The target side is groups x quantiles x 2 rows: small, so each value row
    # is compared with only a few targets of its own group.
    hit = scan.join(ranks, group).filter((F.col("cum__c") - F.col("_c") <= F.col("_r")) & (F.col("_r") < F.col("cum__c")))
    picked = hit.groupBy(*group, "q", "_pos").agg(
        F.max(F.when(F.col("_which") == 0, F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("_which") == 1, F.col("_v"))).alias("_hi_v"))
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    return picked.select(*group, "q", (F.col("_lo_v") + frac * (F.col("_hi_v") - F.col("_lo_v"))).alias("quantile"))
