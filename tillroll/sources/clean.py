"""Collapsing repeated loads and picking the latest version of each key.

Every source arrives dirty: batches loaded twice, receipts corrected by a
later load, baskets resubmitted.  These helpers are the single place that
turns raw rows into one row per key.  Each is one hash aggregate on the key
with map-side partial aggregation, so a key never gathers all of its copies
in one task before they are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIP_COLUMNS = ("household_id", "venue_id", "total_nbr_of_items", "total_price",
                "receipt_date", "receipt_time")


def latest_by(df: DataFrame, key: str, order: str, columns=None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Ties between distinct rows are broken by the remaining columns, so the
    choice is the same on every run and every partitioning.
    """
    cols = [c for c in (columns or df.columns) if c not in (key, order)]
    picked = F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_v")
    return (df.select(key, order, *cols)
              .groupBy(key).agg(picked)
              .select(key, *[F.col(f"_v.{c}").alias(c) for c in [order, *cols]]))


def latest_receipts(receipts: DataFrame, columns=TRIP_COLUMNS,
                    keep_date_added: bool = False) -> DataFrame:
    """Latest version of every receipt (greatest ``date_added``)."""
    out = latest_by(receipts, "receipt_id", "date_added", list(columns))
    return out if keep_date_added else out.drop("date_added")


def is_trip(df: DataFrame) -> Column:
    """A trip is a receipt with a positive total: refunds and zeros are not."""
    return F.col("total_price") > 0


def trips(receipts: DataFrame, columns=TRIP_COLUMNS) -> DataFrame:
    """Latest receipt versions with a positive total, one row each."""
    latest = latest_receipts(receipts, columns)
    return latest.filter(is_trip(latest))


def distinct_lines(items: DataFrame, columns=("item_id", "receipt_id", "item_name",
                                               "item_price")) -> DataFrame:
    """Distinct item lines: rows equal in ``item_id`` are copies of one line."""
    return items.select(*columns).dropDuplicates(["item_id"])


def distinct_payments(payments: DataFrame,
                      columns=("payment_id", "receipt_id", "payment_type",
                               "card_source")) -> DataFrame:
    """Distinct payments: rows equal in ``payment_id`` are copies."""
    return payments.select(*columns).dropDuplicates(["payment_id"])


def first_payment(payments: DataFrame) -> DataFrame:
    """Type and card source of each receipt's lowest payment id.

    A split payment must not turn one trip into two, so exactly one payment
    row per receipt survives.
    """
    return (payments.groupBy("receipt_id")
            .agg(F.min_by(F.struct("payment_type", "card_source"),
                          F.col("payment_id")).alias("_p"))
            .select("receipt_id", F.col("_p.payment_type").alias("payment_type"),
                    F.col("_p.card_source").alias("card_source")))


def latest_baskets(baskets: DataFrame, columns=None) -> DataFrame:
    """Latest submission of every planned basket (greatest ``submitted_at``).

    ``items`` is an array and cannot take part in an ordering, so the winner
    is picked on the scalar columns and the rest follows it with ``max_by``.
    """
    cols = [c for c in (columns or baskets.columns)
            if c not in ("basket_id", "submitted_at")]
    scalar = [c for c in cols if c != "items"]
    order = F.struct(F.col("submitted_at"), *[F.col(c) for c in scalar])
    agg = [F.max(order).alias("_v")]
    if "items" in cols:
        agg.append(F.max_by(F.col("items"), order).alias("items"))
    out = baskets.groupBy("basket_id").agg(*agg)
    return out.select("basket_id", *[
        F.col("items") if c == "items" else F.col(f"_v.{c}").alias(c) for c in cols])


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Distinct model score rows: rows equal in ``score_id`` are copies."""
    return scores.dropDuplicates(["score_id"])
