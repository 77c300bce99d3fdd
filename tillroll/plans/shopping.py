"""Jobs that help a household shop: gaps in item lines, prices by venue, products due again,
trips that could have been saved, and how much similar trips differ in cost."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import rules as R
from ..operators import categories as cat
from ..operators import trips as tr
from ..sources import clean
from ..sources.tables import Tables
from .reports import product_name


def _trip_lines(t: Tables, trips: DataFrame, columns=("item_name", "item_price")) -> DataFrame:
    """Distinct item lines of ``trips``, with the trips' columns."""
    return clean.distinct_lines(t.receipt_items, ("item_id", "receipt_id", *columns)).join(trips, "receipt_id")


# --- gaps in item lines -------------------------------------------------------------------------

def _common_names(lines: DataFrame) -> DataFrame:
    """For lines without a name, the most common name of their code; ties to the smallest text."""
    counts = lines.filter("venue_item_code is not null and item_name is not null").groupBy("venue_item_code", "item_name").count()
    best = counts.groupBy("venue_item_code").agg(F.min(F.struct(-F.col("count"), "item_name"))["item_name"].alias("_name"))
    return lines.filter("item_name is null").select("item_id", "venue_item_code").join(best, "venue_item_code").select("item_id", "_name")


def _nearest_prices(lines: DataFrame) -> DataFrame:
    """For lines without a price, the latest earlier price of their code, else the first later one.

    A code's hours are put in order, and lines only within hours that hold a gap, so that no
    task orders all lines of a popular product.
    """
    code, order = "venue_item_code", F.struct("date_added", "item_id")
    coded = lines.filter(F.col(code).isNotNull()).select(code, "date_added", "item_id", "item_price", F.date_trunc("hour", "date_added").alias("_hour"))
    given = F.when(F.col("item_price").isNotNull(), order)
    hours = coded.groupBy(code, "_hour").agg(F.max_by("item_price", given).alias("_last"), F.min_by("item_price", given).alias("_first"),
                                             F.count_if(F.col("item_price").isNull()).alias("_gaps"))
    # Later rows are found by descending order, which Spark evaluates in one pass.
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    down = lambda *names: [F.col(n).desc() for n in names]
    hours = hours.select(code, "_hour", "_gaps", F.last("_last", True).over(earlier([code], ["_hour"])).alias("_hours_before"),
                         F.last("_first", True).over(earlier([code], down("_hour"))).alias("_hours_after")).filter("_gaps > 0")
    near = coded.withColumn("_key", F.coalesce("_hour", F.lit(0).cast("timestamp"))).join(
        hours.withColumn("_key", F.coalesce("_hour", F.lit(0).cast("timestamp"))).drop("_hour"), [code, "_key"])
    before = F.last("item_price", True).over(earlier([code, "_key"], ["date_added", "item_id"]))
    after = F.last("item_price", True).over(earlier([code, "_key"], down("date_added", "item_id")))
    return near.withColumn("_price", F.coalesce(before, "_hours_before", after, "_hours_after")).filter("item_price is null").select("item_id", "_price")


def fill_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item line of a trip, with a missing venue, name or price taken from lines that agree with it.

    Venues come from the receipt's other lines, then from the receipt; names and prices from
    lines with the same item code.  Given values stay, and filled ones are never a source.
    """
    t = Tables(spark, data_dir)
    trips = clean.trips(t.receipts, ("venue_id", "total_price")).select("receipt_id", F.col("venue_id").alias("_receipt_venue"))
    lines = _trip_lines(t, trips, ("venue_id", "venue_item_code", "item_name", "item_price", "date_added"))
    near = F.max("venue_id").over(Window.partitionBy("receipt_id"))
    out = lines.withColumn("_venue", F.coalesce("venue_id", near, "_receipt_venue"))
    out = out.join(_common_names(lines), "item_id", "left").join(_nearest_prices(lines), "item_id", "left")
    values = {"venue_id": "_venue", "item_name": "_name", "item_price": "_price"}
    filled = sum((F.col(c).isNull() & F.col(new).isNotNull()).cast("int") for c, new in values.items())
    return out.select("item_id", "receipt_id", *[F.coalesce(c, new).alias(c) for c, new in values.items()], filled.alias("n_filled"))


# --- planned baskets ----------------------------------------------------------------------------

def _entries(baskets: DataFrame) -> DataFrame:
    """Products named by each basket's list, and how often."""
    named = baskets.select("basket_id", "receipt_date", F.explode("items.name").alias("_name"))
    return named.withColumn("product", product_name(F.col("_name"))).filter("product is not null") \
                .groupBy("basket_id", "receipt_date", "product").agg(F.count(F.lit(1)).alias("_n"))


def prices_before(prices: DataFrame, asks: DataFrame) -> DataFrame:
    """Each venue's latest price of a product before a day, for every (product, receipt_date) of ``asks``.

    ``prices`` has a row per product, venue and day.  Asks and prices are put in order together
    for each product and venue, so no ask ever meets all earlier prices.
    """
    asks = asks.select("product", "receipt_date").filter("receipt_date is not null").distinct()
    sold = prices.select("product", "venue_id").distinct().join(asks, "product")
    both = prices.join(asks.select("product").distinct(), "product", "left_semi").select("product", "venue_id", "receipt_date", "price").unionByName(sold, True)
    # An ask, which has no price, comes before the prices of its own day.
    by = Window.partitionBy("product", "venue_id").orderBy("receipt_date", F.col("price").isNotNull())
    return both.select("product", "venue_id", "receipt_date", F.col("price").isNull().alias("_ask"),
                       F.last("price", True).over(by.rowsBetween(Window.unboundedPreceding, 0)).alias("price")).filter("_ask and price is not null").drop("_ask")


def price_shopping_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each planned list would cost at every venue, by the latest prices paid there before
    its day, the venue that sells most of it for the least first."""
    t = Tables(spark, data_dir)
    baskets = clean.latest_baskets(t.baskets, ["receipt_date", "items"])
    trips = clean.trips(t.receipts, ("venue_id", "total_price", "receipt_date")).filter("venue_id is not null").select("receipt_id", "venue_id", "receipt_date")
    lines = _trip_lines(t, trips).filter("item_price > 0").withColumn("product", product_name(F.col("item_name"))).filter("product is not null")
    prices = lines.groupBy("product", "venue_id", "receipt_date").agg(F.max_by("item_price", "item_id").alias("price"))
    entries = _entries(baskets)
    found = entries.join(prices_before(prices, entries), ["product", "receipt_date"]).groupBy("basket_id", "venue_id").agg(
        F.sum("_n").cast("int").alias("priced"), F.sum(F.col("price") * F.col("_n")).cast("decimal(28,2)").alias("estimate"))
    size = F.greatest(F.size("items"), F.lit(0))
    out = tr.join_venue(baskets.select("basket_id", F.coalesce(size, F.lit(0)).alias("entries")).join(found, "basket_id", "left"), t.venue_details)
    best = Window.partitionBy("basket_id").orderBy(F.col("priced").desc(), "estimate", "venue_id")
    return out.select("basket_id", "venue_id", "venue", "entries", F.coalesce("priced", F.lit(0)).alias("priced"),
                      F.coalesce("estimate", F.lit(0).cast("decimal(28,2)")).alias("estimate"), F.row_number().over(best).alias("rank"))


#: Days that a product's due dates are cut into before they meet the baskets.
_DUE_DAYS = 28


def shopping_list_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that a household is due to buy again by its own habit and that its planned list lacks.

    A product is due from its usual gap after the last purchase until twice that gap.
    """
    t = Tables(spark, data_dir)
    baskets = clean.latest_baskets(t.baskets, ["household_id", "receipt_date", "items"])
    trips = clean.trips(t.receipts, ("household_id", "total_price", "receipt_date")).select("receipt_id", "household_id", "receipt_date")
    lines = _trip_lines(t, trips).filter("item_price > 0").withColumn("product", product_name(F.col("item_name")))
    days = lines.filter("product is not null and receipt_date is not null").select("household_id", "product", F.col("receipt_date").alias("last_bought")).distinct()
    # One row per day on which the household bought the product: bounded by the calendar.
    by = Window.partitionBy("household_id", "product").orderBy("last_bought")
    days = days.select("*", F.row_number().over(by).cast("bigint").alias("buying_days"), F.lead("last_bought").over(by).alias("_next"),
                       F.datediff("last_bought", F.first("last_bought").over(by)).alias("_span")).filter("buying_days > 1")
    gap = F.col("_span") / (F.col("buying_days") - 1)
    until = F.date_add("last_bought", F.ceil(2 * gap).cast("int") - 1)
    due = days.select("household_id", "product", "buying_days", "last_bought", gap.alias("usual_gap"),
                      F.date_add("last_bought", F.ceil(gap).cast("int")).alias("_from"), F.least(until, "_next").alias("_to")).filter("_from <= _to")
    part = lambda day: F.floor(F.unix_date(day) / _DUE_DAYS)
    due = due.withColumn("_part", F.explode(F.sequence(part(F.col("_from")), part(F.col("_to")))))
    planned = baskets.select("basket_id", "household_id", "receipt_date", part(F.col("receipt_date")).alias("_part"))
    met = planned.join(due, ["household_id", "_part"]).filter("receipt_date between _from and _to")
    return met.join(_entries(baskets), ["basket_id", "product"], "left_anti").select(
        "basket_id", "product", "household_id", "buying_days", "last_bought", "usual_gap", F.datediff("receipt_date", "last_bought").alias("days_since"))


# --- trips --------------------------------------------------------------------------------------

def _taken_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For trips in order, each week's together: the earlier trip that could have taken each one in.

    Kept are only the first trip per venue and day of the current week.
    """
    week, open_trips = None, {}
    for batch in batches:
        into = []
        for household, own_week, day, receipt, venue, options in zip(*(c.to_pylist() for c in batch.columns)):
            if (household, own_week) != week:
                week, open_trips = (household, own_week), {}
            found = [first for o in options or () for first in open_trips.get(o["venue"], {}).items() if first[0] >= o["since"]]
            into.append(min(found)[1] if found else None)
            if not found and venue is not None:
                open_trips.setdefault(venue, {}).setdefault(day, receipt)
        yield pa.RecordBatch.from_arrays([batch.column(3), batch.column(0), batch.column(1), pa.array(into, pa.int64())], ["receipt_id", "household_id", "week", "into_receipt_id"])


def combinable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that a household could have saved, as an earlier trip of the week went to a venue that
    sold all it bought, and how many trips the week needed."""
    t = Tables(spark, data_dir)
    trips = clean.trips(t.receipts, ("household_id", "venue_id", "total_price", "receipt_date")).select(
        "receipt_id", "household_id", "venue_id", "receipt_date", cal.iso_week_key(F.col("receipt_date")).alias("week"))
    lines = _trip_lines(t, trips, ("item_name",)).withColumn("product", product_name(F.col("item_name")))
    sold = lines.filter("product is not null and venue_id is not null").groupBy("product", "venue_id").agg(F.min("receipt_date").alias("since"))
    bought = lines.select("receipt_id", "household_id", "week", "receipt_date", "product").distinct()
    # Only venues that the household went to earlier in the week can take a trip in.
    seen = trips.filter("venue_id is not null").groupBy("household_id", "week", "venue_id").agg(F.min(F.struct("receipt_date", "receipt_id")).alias("_first"))
    asked = bought.join(seen, ["household_id", "week"]).filter(F.col("_first") < F.struct("receipt_date", "receipt_id"))
    # A product without a name is sold nowhere, so its trip keeps no venue.
    venues = asked.join(sold, ["product", "venue_id"], "left").groupBy("receipt_id", "venue_id").agg(
        F.max("since").alias("since"), F.count_if(F.col("since").isNull()).alias("_lacking"), F.max("receipt_date").alias("_day")).filter("_lacking = 0 and since <= _day")
    options = venues.groupBy("receipt_id").agg(F.collect_list(F.struct(F.col("venue_id").alias("venue"), F.unix_date("since").alias("since"))).alias("options"))
    rows = trips.join(options, "receipt_id", "left").select("household_id", "week", F.unix_date("receipt_date").alias("day"), "receipt_id", "venue_id", "options")
    rows = rows.repartition("household_id", "week").sortWithinPartitions("household_id", "week", "day", "receipt_id")
    out = rows.mapInArrow(_taken_in, "receipt_id long, household_id long, week string, into_receipt_id long")
    week = Window.partitionBy("household_id", "week")
    return out.select("*", F.count(F.lit(1)).over(week).alias("nbr_trips_per_wk"), F.count_if(F.col("into_receipt_id").isNull()).over(week).alias("trips_needed"))


def similar_trip_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a household's similar trips differ in cost, and how far each trip is above their mean.

    Trips are similar if they share at least half of the categories that either has.  Trips with
    the same categories are summed up first, and only these sums are compared: of a set of n
    categories, one of any n // 2 + 1 lies in every similar set.
    """
    t = Tables(spark, data_dir)
    rules = R.load_rules(t.category_rules)
    trips = tr.join_venue(clean.trips(t.receipts, ("household_id", "venue_id", "total_price")), t.venue_details)
    counted = cat.add_category_counts(trips, cat.receipt_line_totals(t.receipt_items, rules, line_id="item_id"), rules)
    masks = [reduce(lambda a, b: a.bitwiseOR(b), [F.when(F.col(f"n_{r.category}") > 0, F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                                                  for i, r in enumerate(rules[at:at + cat.MASK_BITS])]) for at in range(0, len(rules), cat.MASK_BITS)]
    names = [f"_m{j}" for j in range(len(masks))]
    trips = counted.select("receipt_id", "household_id", "total_price", *[m.alias(n) for m, n in zip(masks, names)])
    price = F.col("total_price")
    sets = trips.groupBy("household_id", *names).agg(F.count(F.lit(1)).alias("_n"), F.sum(price).cast("decimal(28,2)").alias("_sum"), F.sum(price * price).cast("decimal(38,4)").alias("_squares"))
    held = F.array_compact(F.array(*[F.when(F.col(names[i // cat.MASK_BITS]).bitwiseAND(F.lit(1 << i % cat.MASK_BITS)) != 0, F.lit(i)) for i in range(len(rules))]))
    sets = sets.withColumn("_held", held).withColumn("_size", F.size("_held")).withColumn("_some", F.slice("_held", 1, F.floor(F.col("_size") / 2).cast("int") + 1))
    sets = sets.drop("_held").select("*", F.explode("_some").alias("_one"))
    other = sets.select("household_id", "_one", *[F.col(c).alias(f"_o{c}") for c in (*names, "_size", "_some", "_n", "_sum", "_squares")])
    shared = reduce(lambda a, b: a + b, [F.bit_count(F.col(n).bitwiseAND(F.col(f"_o{n}"))) for n in names])
    pairs = sets.join(other, ["household_id", "_one"]).filter(3 * shared >= F.col("_size") + F.col("_o_size"))
    # Sets that meet at several categories count at the first.
    pairs = pairs.filter(F.array_min(F.array_intersect("_some", "_o_some")) == F.col("_one"))
    like = pairs.groupBy("household_id", *names).agg(F.sum("_o_n").alias("_n"), F.sum("_o_sum").cast("decimal(28,2)").alias("_sum"), F.sum("_o_squares").cast("decimal(38,4)").alias("_squares"))
    out = trips.join(like, ["household_id", *names], "left")
    n = F.col("_n")
    # n times the squares less the squared sum is exact, so equal prices have no deviation.
    spread = F.sqrt((n * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast("double")) / n
    mean = F.coalesce(F.col("_sum").cast("double") / n, price.cast("double"))
    return out.select("receipt_id", "household_id", "total_price", F.coalesce(n - 1, F.lit(0)).cast("bigint").alias("similar_trips"), mean.alias("mean_spend"),
                      F.coalesce(spread, F.lit(0.0)).alias("std_spend"), (price.cast("double") - mean).alias("excess"))
