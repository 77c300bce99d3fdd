"""Loading raw receipts, item lines and payments into clean tables.

Repeated loads collapse, later corrections win, rows failing validation go
to a quarantine table, and the clean tables exclude them.  Receipts are
shuffled once by ``receipt_id``; collapsing exact repeats and picking the
latest version both reuse that partitioning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources import clean
from ..sources import sinks
from ..sources.schemas import RECEIPTS
from ..sources.tables import Tables

RECEIPT_COLUMNS = [f.name for f in RECEIPTS.fields]
PAYMENT_TYPES = ["card", "cash", "plan"]


def receipt_versions(receipts: DataFrame) -> DataFrame:
    """Per receipt_id: its latest version and the number of distinct rows."""
    others = [c for c in RECEIPT_COLUMNS if c not in ("receipt_id", "date_added")]
    distinct = receipts.repartition("receipt_id").dropDuplicates()
    latest = F.max(F.struct("date_added", *others)).alias("_v")
    g = distinct.groupBy("receipt_id").agg(latest, F.count(F.lit(1)).cast("int").alias("n_versions"))
    return g.select("receipt_id", *[F.col(f"_v.{c}").alias(c) for c in ["date_added", *others]], "n_versions")


def quarantine_rows(t: Tables) -> DataFrame:
    """One row per failing row and reason, for receipts, item lines and payments."""
    venues = t.venue_details.select("venue_id").distinct()
    latest = clean.latest_receipts(t.receipts, ("venue_id", "total_price"))
    known = latest.join(venues.withColumn("_known", F.lit(True)), "venue_id", "left")
    receipt_reasons = F.array_compact(F.array(
        F.when(F.col("total_price").isNull(), F.lit("null_total")),
        F.when(F.col("venue_id").isNull(), F.lit("null_venue")),
        F.when(F.col("venue_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_venue"))))
    r = known.select(F.lit("receipts").alias("source_table"), F.col("receipt_id").alias("row_id"),
                     F.explode(receipt_reasons).alias("reason"))
    ids = t.receipts.select("receipt_id").distinct().withColumn("_has", F.lit(True))
    lines = clean.distinct_lines(t.receipt_items).join(ids, "receipt_id", "left")
    line_reasons = F.array_compact(F.array(
        F.when(F.col("_has").isNull(), F.lit("orphan_line")),
        F.when(F.col("item_name").isNull(), F.lit("null_name")),
        F.when(F.col("item_price").isNull(), F.lit("null_price"))))
    li = lines.select(F.lit("receipt_items").alias("source_table"), F.col("item_id").alias("row_id"),
                      F.explode(line_reasons).alias("reason"))
    pays = clean.distinct_payments(t.payments).join(ids, "receipt_id", "left")
    ptype = F.lower(F.trim(F.col("payment_type")))
    pay_reasons = F.array_compact(F.array(
        F.when(F.col("_has").isNull(), F.lit("orphan_payment")),
        F.when(F.col("payment_type").isNull() | ~ptype.isin(PAYMENT_TYPES), F.lit("bad_payment_type"))))
    p = pays.select(F.lit("payments").alias("source_table"), F.col("payment_id").alias("row_id"),
                    F.explode(pay_reasons).alias("reason"))
    return r.unionByName(li).unionByName(p)


def receipt_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every receipt, item line and payment failing validation, with its reason (written as a table)."""
    out_dir = out_dir or session.new_work_dir(spark, "quarantine")
    return sinks.write_table(quarantine_rows(Tables(spark, data_dir)), os.path.join(out_dir, "quarantine"))


def receipt_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool = True) -> DataFrame:
    """Clean receipts, lines and payments written as tables, bad rows quarantined;
    returns one row per receipt_id with its version, line and payment counts and validity."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or session.new_work_dir(spark, "ingest")
    versions = receipt_versions(t.receipts)
    lines = clean.distinct_lines(t.receipt_items)
    pays = clean.distinct_payments(t.payments)
    line_stats = lines.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("item_price"), F.lit(0).cast("decimal(28,2)")).alias("lines_total"))
    pay_stats = pays.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n_payments"))
    venues = t.venue_details.select("venue_id").distinct().withColumn("_known", F.lit(True))
    summary = (versions.join(line_stats, "receipt_id", "left").join(pay_stats, "receipt_id", "left")
               .join(venues, "venue_id", "left"))
    valid = F.col("total_price").isNotNull() & F.col("venue_id").isNotNull() & F.col("_known").isNotNull()
    summary = summary.select(
        "receipt_id", "household_id", "venue_id", "total_nbr_of_items", "total_price", "receipt_date",
        "receipt_time", "date_added", "n_versions", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("lines_total", F.lit(0).cast("decimal(28,2)")).alias("lines_total"),
        F.coalesce("n_payments", F.lit(0)).alias("n_payments"), valid.alias("valid"))
    summary = sinks.write_table(summary, os.path.join(out_dir, "receipt_summary"), resume)
    quarantine = sinks.write_table(quarantine_rows(t), os.path.join(out_dir, "quarantine"), resume)
    held = quarantine.select(F.col("source_table"), F.col("row_id")).distinct()
    clean_receipts = (versions.join(summary.filter("valid").select("receipt_id"), "receipt_id", "left_semi"))
    sinks.write_table(clean_receipts, os.path.join(out_dir, "receipts"), resume)
    for name, df, key in (("receipt_items", lines, "item_id"), ("payments", pays, "payment_id")):
        bad = held.filter(F.col("source_table") == name).select(F.col("row_id").alias(key))
        sinks.write_table(df.join(bad, key, "left_anti"), os.path.join(out_dir, name), resume)
    return summary
