"""Feature jobs: per-trip features, per-category features and the wide table.

Each job takes a SparkSession and the folder holding the source tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import rules as R
from ..operators import categories as cat
from ..operators import trips as tr
from ..sources import sinks
from ..sources.tables import Tables
from . import store


def trip_rows(t: Tables) -> DataFrame:
    """Trip features of every household (one row per trip)."""
    base = tr.trip_base(t.receipts, t.payments, t.venue_details)
    return tr.trip_features(base).select(*tr.TRIP_FEATURE_COLUMNS)


def receipt_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trip features: day gap, weekly totals and shares, calendar, payment,
    venue and the fewer-than-5-trips label."""
    return trip_rows(Tables(spark, data_dir))


def trip_features_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled trip features as CSV files for modelling tools, returned as read back from
    them.  Every run writes to a folder of its own, or into the new folder ``out_dir``."""
    rows = trip_rows(Tables(spark, data_dir))
    path = os.path.join(out_dir or session.new_work_dir(spark, "trip-features-csv"), "trips")
    sinks.write_csv(rows, path)
    return sinks.read_csv(spark, path, rows.schema)


#: Loads before this moment are in the saved trip table that a refresh starts from.
LAST_LOAD = "2022-07-01T00:00:00Z"


def trip_changes(saved: DataFrame, t: Tables, since: str) -> DataFrame:
    """Rows that differ between the ``saved`` trip table, made from what was loaded before ``since``,
    and the trip features of all rows, with the ``action`` that brings each up to date.

    A trip's features depend on its household's trips alone, so only households with a newly
    loaded receipt or payment are worked out again.
    """
    new = ~F.coalesce(F.col("date_added") < F.lit(since).cast("timestamp"), F.lit(False))
    loaded = t.receipts.filter(new).select("receipt_id").union(t.payments.filter(new).select("receipt_id")).distinct()
    touched = t.receipts.join(loaded, "receipt_id", "left_semi").select("household_id").distinct()
    mine = lambda df: df.join(touched.withColumnRenamed("household_id", "_h"), F.col("household_id").eqNullSafe(F.col("_h")), "left_semi")
    # All versions of a receipt are needed, also those under another household.
    receipts = t.receipts.join(mine(t.receipts).select("receipt_id").distinct(), "receipt_id", "left_semi")
    now = mine(tr.trip_features(tr.trip_base(receipts, t.payments, t.venue_details)).select(*tr.TRIP_FEATURE_COLUMNS))
    columns = ["household_id", *[c for c in tr.TRIP_FEATURE_COLUMNS if c not in ("household_id", "receipt_id")]]
    row = F.struct(*columns)
    both = mine(saved).select("receipt_id", row.alias("_old")).join(now.select("receipt_id", row.alias("_new")), "receipt_id", "full")
    action = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    return both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select("receipt_id", action.alias("action"), *[F.col(f"_new.{c}").alias(c) for c in columns])


def with_changes(saved: DataFrame, changes: DataFrame) -> DataFrame:
    """The ``saved`` trip table with ``changes`` applied; applying them again changes nothing."""
    kept = saved.join(changes.select("receipt_id"), "receipt_id", "left_anti")
    return kept.select(*saved.columns).unionByName(changes.filter("action != 'delete'").select(*saved.columns))


def refresh_trip_features(spark: SparkSession, data_dir: str, since: str = LAST_LOAD, out_dir: str | None = None) -> DataFrame:
    """Brings the saved trip table up to date with all that was loaded from ``since`` on, and
    returns what changed.

    The folder ``out_dir`` gets the tables ``saved`` (if it isn't there yet), ``changes`` and
    ``refreshed``.  Each is committed whole and made from those before it, so a run that
    was stopped goes on at the first table that is missing.
    """
    t = Tables(spark, data_dir)
    folder = out_dir or store.model_dir(spark, data_dir, "trip-refresh", since)
    written = lambda name, build: sinks.write_table_once(spark, os.path.join(folder, name), build)
    before = lambda df: df.filter(F.col("date_added") < F.lit(since).cast("timestamp"))
    saved = written("saved", lambda: tr.trip_features(tr.trip_base(before(t.receipts), before(t.payments), t.venue_details)).select(*tr.TRIP_FEATURE_COLUMNS))
    changes = written("changes", lambda: trip_changes(saved, t, since))
    written("refreshed", lambda: with_changes(saved, changes))
    return changes


def _category_frame(t: Tables, rules: list[R.Rule]) -> DataFrame:
    base = tr.trip_base(t.receipts, t.payments, t.venue_details)
    totals = cat.receipt_line_totals(t.receipt_items, rules, line_id="item_id")
    with_counts = cat.add_category_counts(base, totals, rules)
    out = tr.trip_features(with_counts)
    return cat.add_category_week_totals(out, rules)


def receipt_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip and category: matching count and spend, the household's ISO-week
    totals for the category, and the trip's shares of them."""
    t = Tables(spark, data_dir)
    rules = R.load_rules(t.category_rules)
    return cat.category_long(_category_frame(t, rules), rules)


def receipt_features_frame(t: Tables, rules: list[R.Rule] | None = None) -> DataFrame:
    """The wide labelled feature table: trip features plus seven columns per category."""
    rules = rules if rules is not None else R.load_rules(t.category_rules)
    wide = _category_frame(t, rules)
    return wide.select(*tr.TRIP_FEATURE_COLUMNS, *cat.category_wide_columns(rules))


def receipt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide per-trip feature table: the trip features and, per product category,
    count, weekly count, shares, spend and weekly spend."""
    return receipt_features_frame(Tables(spark, data_dir))


def saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``receipt_features`` as a table that is written once for this data, for jobs that
    read it in several passes."""
    return store.table(spark, data_dir, "trip-features", lambda: receipt_features_frame(Tables(spark, data_dir)))
