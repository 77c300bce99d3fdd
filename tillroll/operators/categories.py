"""Category counts and spend per trip, and their weekly totals.

Item lines are tagged by name with compiled rule expressions and aggregated
to one row per receipt *before* they meet the trips (aggregate before join).
They are shuffled once, as flags and prices.  Venue rules
apply to a whole receipt, so they are resolved at receipt grain: when the
receipt's venue matches, every line of the receipt counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from .trips import week_window

#: Rules whose matches one whole number holds.
MASK_BITS = 62


def _zero(precision: int = 28):
    return F.lit(0).cast(f"decimal({precision},2)")


def receipt_line_totals(lines: DataFrame, rules: list[R.Rule], key: str = "receipt_id",
                        name_col: str = "item_name", price_col: str = "item_price",
                        line_id: str | None = None) -> DataFrame:
    """Per receipt (or other ``key``): line count, line total, and per category
    the count and spend of lines whose *name* matches.

    The name is lower-cased once and each rule evaluated once per line in a
    projection; the aggregate then only counts and sums flags.  With
    ``line_id``, rows of one ``key`` that are equal in it count once: lines are
    dealt by ``key``, without their names, and that one exchange also serves
    the sums and a later join on ``key``.
    """
    ids = [] if line_id is None else [line_id]
    lowered = lines.select(key, *ids, F.col(price_col).alias("_price"), R.lowered(F.col(name_col)).alias("_name"))
    # Each mask holds the matches of up to MASK_BITS rules, so that a line stays a few numbers wide.
    masks = [rules[i:i + MASK_BITS] for i in range(0, len(rules), MASK_BITS)]
    bits = lambda part: reduce(lambda m, c: m.bitwiseOR(c), [F.when(R.name_match(r, F.col("_name")), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(part)])
    flagged = lowered.select(key, *ids, "_price", *[bits(part).alias(f"_m{j}") for j, part in enumerate(masks)])
    if ids:
        flagged = flagged.filter(F.col(key).isNotNull()).repartition(key).dropDuplicates([key, *ids])
    price = F.col("_price")
    aggs = [F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.sum(price), _zero()).alias("lines_total")]
    for j, part in enumerate(masks):
        for i, r in enumerate(part):
            hit = F.col(f"_m{j}").bitwiseAND(F.lit(1 << i)) != 0
            aggs.append(F.count_if(hit).alias(f"_n_{r.category}"))
            aggs.append(F.coalesce(F.sum(F.when(hit, price)), _zero()).alias(f"_s_{r.category}"))
    return flagged.groupBy(key).agg(*aggs)


def add_category_counts(trips: DataFrame, line_totals: DataFrame,
                        rules: list[R.Rule], key: str = "receipt_id") -> DataFrame:
    """Adds ``n_<c>`` and ``s_<c>`` per category to trips (venue rules included)."""
    out = trips.join(line_totals, key, "left")
    cols = []
    for r in rules:
        c = r.category
        by_venue = R.venue_match(r, F.col("venue_id"), F.col("venue"))
        n = F.when(by_venue, F.col("n_lines")).otherwise(F.col(f"_n_{c}"))
        s = F.when(by_venue, F.col("lines_total")).otherwise(F.col(f"_s_{c}"))
        cols += [F.coalesce(n, F.lit(0)).cast("bigint").alias(f"n_{c}"),
                 F.coalesce(s, _zero()).alias(f"s_{c}")]
    keep = [c for c in trips.columns]
    return out.select(*keep, *cols)


def add_category_week_totals(df: DataFrame, rules: list[R.Rule],
                             by=("household_id",)) -> DataFrame:
    """Adds weekly sums ``wn_<c>`` and ``ws_<c>`` over the same window as the trip totals."""
    w = week_window(by)
    cols = []
    for r in rules:
        c = r.category
        cols += [F.sum(f"n_{c}").over(w).alias(f"wn_{c}"), F.sum(f"s_{c}").over(w).alias(f"ws_{c}")]
    return df.select("*", *cols)


def category_long(df: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """One row per trip and category with the count, spend, weekly totals and shares."""
    entries = [F.struct(F.lit(r.category).alias("category"),
                        F.col(f"n_{r.category}").alias("n"),
                        F.col(f"s_{r.category}").alias("spend"),
                        F.col(f"wn_{r.category}").alias("wk_count"),
                        F.col(f"ws_{r.category}").alias("S")) for r in rules]
    out = df.select("household_id", "receipt_id", "week",
                    F.inline(F.array(*entries)))
    n, N, s, S = F.col("n"), F.col("wk_count"), F.col("spend"), F.col("S")
    return out.select(
        "household_id", "receipt_id", "week", "category", "n", "spend", "wk_count",
        F.when(N == 0, F.lit(0.0)).otherwise(n.cast("double") / N.cast("double")).alias("wk_count_share"),
        F.when(n > 0, S).otherwise(_zero(38)).cast("decimal(38,2)").alias("wk_spend"),
        F.when((n > 0) & (S != 0), s.cast("double") / S.cast("double")).otherwise(F.lit(0.0))
         .alias("wk_spend_share"))


def category_wide_columns(rules: list[R.Rule]):
    """The wide category columns: every category's count first, then per
    category its receipt count, weekly count and share, spend, weekly spend
    and spend share."""
    counts, details = [], []
    for r in rules:
        c = r.category
        n, N, s, S = F.col(f"n_{c}"), F.col(f"wn_{c}"), F.col(f"s_{c}"), F.col(f"ws_{c}")
        counts.append(n.alias(c))
        details += [
            n.alias(f"{c}_receipt"),
            N.alias(f"{c}_wk"),
            F.when(N == 0, F.lit(0.0)).otherwise(n.cast("double") / N.cast("double")).alias(f"{c}_wk_perc"),
            F.when(n > 0, s).otherwise(_zero()).alias(f"{c}_exp_receipt"),
            F.when(n > 0, S).otherwise(_zero(38)).cast("decimal(38,2)").alias(f"{c}_exp_wk"),
            F.when((n > 0) & (S != 0), s.cast("double") / S.cast("double")).otherwise(F.lit(0.0))
             .alias(f"{c}_wk_exp_perc"),
        ]
    return counts + details


def category_wide_names(rules: list[R.Rule]) -> list[str]:
    names = [r.category for r in rules]
    for r in rules:
        c = r.category
        names += [f"{c}_receipt", f"{c}_wk", f"{c}_wk_perc", f"{c}_exp_receipt", f"{c}_exp_wk", f"{c}_wk_exp_perc"]
    return names


def line_tags(lines: DataFrame, receipts_venue: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """One row per line and matching category.

    ``receipts_venue`` holds receipt_id, venue_id and venue of each receipt's
    latest version; lines of unknown receipts can still match by name.
    """
    out = lines.join(receipts_venue, "receipt_id", "left")
    name = R.lowered(F.col("item_name"))
    hits = [F.when(R.name_match(r, name) | R.venue_match(r, F.col("venue_id"), F.col("venue")),
                   F.lit(r.category)) for r in rules]
    return (out.select("item_id", "receipt_id",
                       F.explode(F.array_compact(F.array(*hits))).alias("category")))
