"""Per-trip features: day gaps, weekly totals and shares, calendar fields.

Weekly sums are windows partitioned by (household, ISO week) with no
ordering, so a household that shops a lot is still spread over its weeks.
The day gap needs the previous trip across week boundaries; instead of one
ordered window over all trips of a household (one task for a shared account
that holds a large part of all rows), it orders the household's distinct trip
days, whose number is bounded by the calendar, and joins the gap back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..sources import clean

TRIP_FEATURE_COLUMNS = [
    "household_id", "receipt_id", "receipt_date", "week", "venue", "payment_type",
    "card_source", "week_day_name", "part_of_day", "total_nbr_of_items", "date_diff",
    "hour", "nbr_trips_per_wk", "nbr_items_per_wk", "trips_lt_5", "total_price",
    "expenditure_per_wk", "nbr_items_wk_perc", "total_exp_wk_perc", "avg_exp_item_per_wk",
]

# Columns of the trip table that hold numbers, in output order (ids excluded).
TRIP_NUMERIC_COLUMNS = [
    "total_nbr_of_items", "date_diff", "hour", "nbr_trips_per_wk", "nbr_items_per_wk",
    "trips_lt_5", "total_price", "expenditure_per_wk", "nbr_items_wk_perc",
    "total_exp_wk_perc", "avg_exp_item_per_wk",
]
TRIP_TEXT_COLUMNS = ["venue", "payment_type", "card_source", "week_day_name", "part_of_day"]


def join_venue(df: DataFrame, venues: DataFrame) -> DataFrame:
    """Adds the venue name; receipts whose venue is unknown keep a null name.

    The venue table is a fixed-size dimension; the adaptive planner broadcasts
    it by its measured size.
    """
    return df.join(venues.select("venue_id", "venue"), "venue_id", "left")


def join_payment(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Adds type and card source of the receipt's lowest payment id."""
    return df.join(clean.first_payment(payments), "receipt_id", "left")


def trip_base(receipts: DataFrame, payments: DataFrame, venues: DataFrame) -> DataFrame:
    """Trips with venue name, first payment and ISO week."""
    t = clean.trips(receipts)
    t = join_payment(t, payments)
    t = join_venue(t, venues)
    return t.withColumn("week", cal.iso_week_key(F.col("receipt_date")))


def add_day_gaps(df: DataFrame, by=("household_id",)) -> DataFrame:
    """``date_diff``: days since the previous trip of the group, ordered by
    (receipt_date, receipt_id); 0 for the first trip and later trips of a day."""
    by = list(by)
    days = (df.groupBy(*by, "receipt_date")
              .agg(F.min("receipt_id").alias("_first_of_day")))
    order = Window.partitionBy(*by).orderBy("receipt_date")
    days = days.withColumn("_prev_day", F.lag("receipt_date").over(order))
    out = df.join(days, [*by, "receipt_date"], "left")
    gap = F.when((F.col("receipt_id") == F.col("_first_of_day")) & F.col("_prev_day").isNotNull(),
                 F.datediff("receipt_date", "_prev_day")).otherwise(0)
    return out.withColumn("date_diff", gap.cast("int")).drop("_first_of_day", "_prev_day")


def week_window(by=("household_id",)):
    return Window.partitionBy(*by, "week")


def add_week_totals(df: DataFrame, by=("household_id",)) -> DataFrame:
    """Weekly trips, items and spend on every trip of the week, plus shares."""
    w = week_window(by)
    out = (df.withColumn("nbr_trips_per_wk", F.count(F.lit(1)).over(w))
             .withColumn("nbr_items_per_wk", F.sum(F.col("total_nbr_of_items").cast("bigint")).over(w))
             .withColumn("expenditure_per_wk", F.sum("total_price").over(w)))
    return add_week_shares(out)


def add_week_shares(df: DataFrame) -> DataFrame:
    d = lambda c: F.col(c).cast("double")
    return (df.withColumn("nbr_items_wk_perc", F.try_divide(d("total_nbr_of_items"), d("nbr_items_per_wk")))
              .withColumn("total_exp_wk_perc", F.try_divide(d("total_price"), d("expenditure_per_wk")))
              .withColumn("avg_exp_item_per_wk", F.try_divide(d("expenditure_per_wk"), d("nbr_items_per_wk")))
              .withColumn("trips_lt_5", (F.col("nbr_trips_per_wk") < 5).cast("int")))


def add_calendar(df: DataFrame) -> DataFrame:
    hour = cal.hour_of(F.col("receipt_time"))
    return (df.withColumn("week_day_name", cal.weekday_name(F.col("receipt_date")))
              .withColumn("hour", hour)
              .withColumn("part_of_day", cal.part_of_day(F.col("hour"))))


def trip_features(base: DataFrame, by=("household_id",)) -> DataFrame:
    """All per-trip features from ``trip_base``-shaped rows."""
    out = add_day_gaps(base, by)
    out = add_week_totals(out, by)
    return add_calendar(out)


def threshold_labels(df: DataFrame, col: str = "trips", ks=(4, 5, 6)) -> DataFrame:
    """``trips_lt_k`` = 1 when ``col`` < k, for each k."""
    for k in ks:
        df = df.withColumn(f"trips_lt_{k}", (F.col(col) < k).cast("int"))
    return df
