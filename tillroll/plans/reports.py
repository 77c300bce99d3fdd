"""Descriptive reports over trips, lines and payments.

Each job takes a SparkSession and the data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import rules as R
from ..operators import categories as cat
from ..operators import stats
from ..operators import trips as tr
from ..sources import clean
from ..sources.tables import Tables
from .features import receipt_features_frame, trip_rows


def _trips(t: Tables) -> DataFrame:
    return clean.trips(t.receipts).withColumn("week", cal.iso_week_key(F.col("receipt_date")))


def trip_threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household and ISO week: trip count and labels for fewer than 4, 5 and 6 trips."""
    weeks = (_trips(Tables(spark, data_dir)).groupBy("household_id", "week")
             .agg(F.count(F.lit(1)).alias("trips")))
    return tr.threshold_labels(weeks, "trips", (4, 5, 6))


def receipt_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and clock fields of every receipt's latest version (refunds kept)."""
    r = clean.latest_receipts(Tables(spark, data_dir).receipts, ("receipt_date", "receipt_time"))
    d = F.col("receipt_date")
    hour = cal.hour_of(F.col("receipt_time"))
    return r.select("receipt_id", "receipt_date",
                    cal.weekday_number(d).alias("week_day_numeric"),
                    cal.weekday_name(d).alias("week_day_name"),
                    cal.iso_week_key(d).alias("iso_week"),
                    cal.sunday_week_key(d).alias("sunday_week"),
                    hour.alias("hour"), cal.part_of_day(hour).alias("part_of_day"))


def item_category_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item line with each product category its name or venue matches."""
    t = Tables(spark, data_dir)
    rules = R.load_rules(t.category_rules)
    lines = clean.distinct_lines(t.receipt_items, ("item_id", "receipt_id", "item_name"))
    venues = tr.join_venue(clean.latest_receipts(t.receipts, ("venue_id",)), t.venue_details)
    return cat.line_tags(lines, venues.select("receipt_id", "venue_id", "venue"), rules)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each stored payment type and card source value."""
    p = clean.distinct_payments(Tables(spark, data_dir).payments)
    return stats.value_counts(p, ["payment_type", "card_source"]).select(
        "column", "value", "count", "share")


def trips_by_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by the week's trip count and the fewer-than-5-trips label."""
    ct = stats.crosstab(trip_rows(Tables(spark, data_dir)), "nbr_trips_per_wk", "trips_lt_5", [0, 1])
    return ct.select("nbr_trips_per_wk", F.col("trips_lt_5_0").alias("label_0"),
                     F.col("trips_lt_5_1").alias("label_1"))


def receipt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null count, mean, sample deviation, min and max of each numeric trip column."""
    return stats.profile(trip_rows(Tables(spark, data_dir)), tr.TRIP_NUMERIC_COLUMNS)


def spend_histogram(spark: SparkSession, data_dir: str, bins: int = 4) -> DataFrame:
    """Four equal-width bins of trip totals, with counts."""
    return stats.equal_width_histogram(_trips(Tables(spark, data_dir)), "total_price", bins)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric trip columns."""
    return stats.pair_correlations(trip_rows(Tables(spark, data_dir)), tr.TRIP_NUMERIC_COLUMNS)


def spend_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and trips per household and venue, ranked within the household."""
    t = Tables(spark, data_dir)
    per = (_trips(t).groupBy("household_id", "venue_id")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_price").alias("spend")))
    per = tr.join_venue(per, t.venue_details)
    rank = F.rank().over(Window.partitionBy("household_id").orderBy(F.col("spend").desc()))
    return per.select("household_id", "venue_id", "venue", "trips", "spend", rank.cast("int").alias("rank"))


def spend_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and spend by weekday and part of day, with both subtotals and the total."""
    t = _trips(Tables(spark, data_dir))
    t = t.select("household_id", "total_price",
                 cal.weekday_name(F.col("receipt_date")).alias("week_day_name"),
                 cal.part_of_day(cal.hour_of(F.col("receipt_time"))).alias("part_of_day"))
    h = "household_id"
    g = t.groupingSets([[h, "week_day_name", "part_of_day"], [h, "week_day_name"], [h, "part_of_day"], [h]],
                       "household_id", "week_day_name", "part_of_day")
    return g.agg((F.grouping("week_day_name") * 2 + F.grouping("part_of_day")).cast("int").alias("level"),
                 F.count(F.lit(1)).alias("trips"), F.sum("total_price").alias("spend")) \
            .select("household_id", "week_day_name", "part_of_day", "level", "trips", "spend")


# White space runs, the no-break space included, collapse to one space.
_SPACES = r"[\s\u00a0]+"


def product_name(name):
    """Trimmed, single-spaced, lower-cased product name (no Unicode normalization)."""
    return F.lower(F.trim(F.regexp_replace(name, _SPACES, " ")))


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each household's top products by spend and by units."""
    t = Tables(spark, data_dir)
    trips = clean.trips(t.receipts, ("household_id", "total_price"))
    lines = clean.distinct_lines(t.receipt_items).join(trips.select("receipt_id", "household_id"), "receipt_id")
    per = (lines.withColumn("product", product_name(F.col("item_name")))
           .filter(F.col("product").isNotNull())
           .groupBy("household_id", "product")
           .agg(F.count(F.lit(1)).alias("units"),
                F.coalesce(F.sum("item_price"), F.lit(0).cast("decimal(28,2)")).alias("spend")))
    per = per.select("*", F.explode(F.array(F.lit("spend"), F.lit("units"))).alias("measure"))
    value = F.when(F.col("measure") == "spend", F.col("spend").cast("double")).otherwise(F.col("units").cast("double"))
    per = per.withColumn("_v", value)
    ranked = stats.top_k_per_group(per, ["household_id", "measure"], [F.col("_v").desc(), F.col("product")], k)
    return ranked.select("household_id", "measure", F.col("rank").cast("int"), "product", "units", "spend")


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, items and spend per household by ISO week, calendar month and year."""
    t = _trips(Tables(spark, data_dir))
    d = F.col("receipt_date")
    periods = F.array(F.struct(F.lit("week").alias("period_type"), F.col("week").alias("period")),
                      F.struct(F.lit("month").alias("period_type"), F.date_format(d, "yyyy-MM").alias("period")),
                      F.struct(F.lit("year").alias("period_type"), F.date_format(d, "yyyy").alias("period")))
    return (t.select("household_id", "total_nbr_of_items", "total_price", F.inline(periods))
             .groupBy("household_id", "period_type", "period")
             .agg(F.count(F.lit(1)).alias("trips"),
                  F.sum(F.col("total_nbr_of_items").cast("bigint")).alias("items"),
                  F.sum("total_price").alias("spend")))


def overspend_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks in which a household spent more than its weekly mean, and by how much.

    The mean is over all ISO weeks from the household's first trip to its last, empty ones included.
    """
    trips = clean.trips(Tables(spark, data_dir).receipts, ("household_id", "total_price", "receipt_date"))
    weeks = trips.groupBy("household_id", cal.iso_week_start(F.col("receipt_date")).alias("monday")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_price").alias("spend")).filter("monday is not null")
    # One row a week and household: bounded by the calendar.
    household = Window.partitionBy("household_id")
    span = F.datediff(F.max("monday").over(household), F.min("monday").over(household)) / 7 + 1
    weeks = weeks.select("*", span.cast("int").alias("span"), F.sum("spend").over(household).alias("total"))
    heavy = weeks.filter(F.col("spend") * F.col("span") > F.col("total"))
    # Mondays of consecutive weeks, less a week for each one before, give the same day.
    run = F.date_sub("monday", 7 * F.row_number().over(household.orderBy("monday")))
    phases = heavy.withColumn("run", run).groupBy("household_id", "run").agg(
        F.min("monday").alias("first_day"), F.date_add(F.max("monday"), 6).alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("weeks"), F.sum("trips").alias("trips"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.first(F.col("total").cast("double") / F.col("span")).alias("usual"))
    return phases.select("household_id", "first_day", "last_day", "weeks", "trips", "spend",
                         (F.col("spend").cast("double") - F.col("weeks") * F.col("usual")).alias("excess"))


def largest_trips(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each household's three most expensive trips."""
    t = clean.trips(Tables(spark, data_dir).receipts, ("household_id", "total_price", "receipt_date"))
    ranked = stats.top_k_per_group(t, ["household_id"], [F.col("total_price").desc(), F.col("receipt_id")], k)
    return ranked.select("household_id", F.col("rank").cast("int"), "receipt_id", "receipt_date", "total_price")


def latest_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lines of each household's trip with the greatest receipt id."""
    t = Tables(spark, data_dir)
    trips = clean.trips(t.receipts, ("household_id", "total_price"))
    last = trips.groupBy("household_id").agg(F.max("receipt_id").alias("receipt_id"))
    lines = clean.distinct_lines(t.receipt_items)
    return (last.join(lines, "receipt_id", "left")
            .select("household_id", "receipt_id", "item_id", "item_name", "item_price"))


def numeric_feature_columns(df: DataFrame, exclude=("household_id", "receipt_id")) -> list[str]:
    """Columns typed INT, BIGINT, DECIMAL or DOUBLE, in table order."""
    keep = ("int", "bigint", "double")
    return [c for c, ty in df.dtypes
            if c not in exclude and (ty in keep or ty.startswith("decimal"))]


def top_correlates(spark: SparkSession, data_dir: str, target: str = "expenditure_per_wk",
                   k: int = 10) -> DataFrame:
    """The ten columns most positively correlated with weekly spend (itself included)."""
    feats = receipt_features_frame(Tables(spark, data_dir))
    cols = numeric_feature_columns(feats)
    ti = cols.index(target)
    corr = stats.pair_correlations(feats, cols, [(i, ti) for i in range(len(cols))])
    corr = corr.filter(F.col("r").isNotNull())
    rank = F.row_number().over(Window.orderBy(F.col("r").desc(), F.col("col_a")))
    # The ranking sees one row per feature column: a bounded, small input.
    return corr.select(rank.cast("int").alias("rank"), F.col("col_a").alias("column"), "r").filter(F.col("rank") <= k)


def correct_known_values(spark: SparkSession, data_dir: str, col: str = "transport",
                         wrong=(19, 11), right: int = 1) -> DataFrame:
    """Transport counts keyed by the litre (19 or 11) become one item."""
    feats = receipt_features_frame(Tables(spark, data_dir))
    return feats.select("receipt_id", F.col(col).alias("transport"),
                        F.when(F.col(col).isin(list(wrong)), F.lit(right).cast("bigint"))
                         .otherwise(F.col(col)).alias("transport_corrected"))


def household_visit_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each household shops: shopping days, days between consecutive
    shopping days (mean, median, 90th percentile, longest), active ISO weeks,
    trips per active week and the share of active weeks with fewer than 5 trips."""
    from ..operators.ordered import exact_quantiles
    t = _trips(Tables(spark, data_dir))
    days = t.groupBy("household_id", "receipt_date").agg(F.count(F.lit(1)).alias("_n"))
    # One row per household and shopping day: bounded by the calendar.
    order = Window.partitionBy("household_id").orderBy("receipt_date")
    gaps = days.select("household_id", F.datediff("receipt_date", F.lag("receipt_date").over(order)).alias("gap"))
    gap_stats = gaps.groupBy("household_id").agg(F.avg("gap").alias("mean_gap"), F.max("gap").alias("max_gap"))
    q = exact_quantiles(gaps, ["household_id"], "gap", [0.5, 0.9])
    q = q.groupBy("household_id").agg(F.max(F.when(F.col("q") == 0.5, F.col("quantile"))).alias("median_gap"),
                                      F.max(F.when(F.col("q") == 0.9, F.col("quantile"))).alias("p90_gap"))
    weeks = t.groupBy("household_id", "week").agg(F.count(F.lit(1)).alias("_trips"))
    per_week = weeks.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("active_weeks"), F.sum("_trips").alias("trips"),
        F.avg((F.col("_trips") < 5).cast("double")).alias("share_weeks_lt_5"))
    shop_days = days.groupBy("household_id").agg(F.count(F.lit(1)).alias("shopping_days"))
    out = per_week.join(shop_days, "household_id").join(gap_stats, "household_id", "left").join(q, "household_id", "left")
    return out.select("household_id", "trips", "shopping_days", "active_weeks",
                      (F.col("trips") / F.col("active_weeks")).alias("trips_per_active_week"),
                      "share_weeks_lt_5", "mean_gap", "median_gap", "p90_gap", F.col("max_gap").cast("int").alias("max_gap"))
