"""Structured Streaming jobs over arriving receipts.

``upsert_receipts`` keeps a receipt table that resolves to each receipt's
latest version.  The table is an append-only log partitioned by ranges of
``receipt_id``: every micro-batch appends its rows, and reading keeps the
greatest version per key.  Nothing is ever deleted, and keeping the maximum
is idempotent, so a batch replayed after a failure, or rows arriving in any
order or batching, resolve to the same table.

``weekly_spend`` also keeps per-household ISO-week totals as a log
partitioned by week.  Each batch recomputes only the household-weeks it
touches, including the weeks of the versions it replaces, and appends them
stamped with the batch id; a week left without trips gets a zero row, so a
correction moves its contribution and a corrected refund leaves its week.
Reading keeps the newest row per household-week and drops zero rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import calendar as cal
from ..sources import clean
from ..sources.schemas import RECEIPTS

RANGE_SPAN = 1_000_000
TABLE_COLUMNS = ["receipt_id", "household_id", "receipt_nbr", "venue_id", "total_nbr_of_items", "total_price",
                 "receipt_date", "receipt_time", "date_added"]
WEEK_COLUMNS = ["household_id", "week", "week_start", "trips", "items", "spend"]
TABLE_SCHEMA = T.StructType([f for f in RECEIPTS.fields if f.name in TABLE_COLUMNS]
                            + [T.StructField("id_range", T.LongType())])
WEEK_SCHEMA = T.StructType([
    T.StructField("household_id", T.LongType()), T.StructField("week", T.StringType()),
    T.StructField("trips", T.LongType()), T.StructField("items", T.LongType()),
    T.StructField("spend", T.DecimalType(28, 2)), T.StructField("batch_id", T.LongType()),
    T.StructField("week_start", T.DateType())])


def read_receipt_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Receipts as a stream from Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(RECEIPTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _id_range(col="receipt_id"):
    return F.floor(F.col(col) / F.lit(RANGE_SPAN)).cast("long")


def _latest(df: DataFrame) -> DataFrame:
    out = clean.latest_by(df.select(*TABLE_COLUMNS), "receipt_id", "date_added", TABLE_COLUMNS)
    return out.select(*TABLE_COLUMNS)


def read_receipt_table(spark: SparkSession, table: str) -> DataFrame:
    """The receipt table: latest version per receipt_id over the log."""
    return _latest(spark.read.schema(TABLE_SCHEMA).parquet(table))


def merge_receipts(batch: DataFrame, table: str) -> None:
    """Appends the latest version of each of a batch's receipts to the receipt log."""
    _latest(batch).withColumn("id_range", _id_range()).write.mode("append").partitionBy("id_range").parquet(table)


def upsert_receipts(spark: SparkSession, source: str, table: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Streams receipts from ``source`` into the receipt log at ``table`` until the
    input available now is consumed; restarts resume from ``checkpoint``."""
    stream = read_receipt_stream(spark, source, files_per_batch)

    def apply(batch, batch_id):
        merge_receipts(batch, table)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_receipt_table(spark, table)


def _with_week(df: DataFrame) -> DataFrame:
    d = F.col("receipt_date")
    return df.withColumn("week", cal.iso_week_key(d)).withColumn("week_start", cal.iso_week_start(d))


def read_weekly(spark: SparkSession, weekly: str) -> DataFrame:
    """Weekly totals: the newest row per household-week, weeks without trips left out."""
    log = spark.read.schema(WEEK_SCHEMA).parquet(weekly)
    keyed = log.withColumn("_key", F.struct("household_id", "week"))
    latest = keyed.groupBy("_key").agg(F.max(F.struct("batch_id", *WEEK_COLUMNS)).alias("_v"))
    return latest.select(*[F.col(f"_v.{c}").alias(c) for c in WEEK_COLUMNS]).filter(F.col("trips") > 0)


def weekly_spend(spark: SparkSession, source: str, table: str, weekly: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Streams receipts, keeps the receipt log and the household ISO-week totals
    of trips (positive totals) up to date at ``weekly``."""
    stream = read_receipt_stream(spark, source, files_per_batch)

    def apply(batch, batch_id):
        batch = batch.cache()
        merge_receipts(batch, table)
        log = spark.read.schema(TABLE_SCHEMA).parquet(table)
        # Every logged version of the batch's receipts names a week to total anew, so a
        # correction leaves its old week, and a replay after a stop finds it again.
        ids = batch.select("receipt_id", _id_range().alias("id_range")).distinct()
        keys = _with_week(log.join(ids, ["id_range", "receipt_id"], "left_semi")).select("household_id", "week", "week_start").distinct().cache()
        bounds = keys.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).first()
        # Only receipts with a version in one of these weeks are resolved.
        near = _with_week(log.filter(F.col("receipt_date").between(F.lit(bounds["lo"]), F.date_add(F.lit(bounds["hi"]), 6))))
        here = near.join(keys.select("household_id", "week"), ["household_id", "week"], "left_semi").select("id_range", "receipt_id").distinct()
        recent = _latest(log.join(here, ["id_range", "receipt_id"], "left_semi"))
        trips = _with_week(recent.filter(F.col("total_price") > 0)).join(
            keys.select("household_id", "week"), ["household_id", "week"], "left_semi")
        fresh = trips.groupBy("household_id", "week").agg(
            F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_nbr_of_items").cast("bigint")).alias("items"),
            F.sum("total_price").alias("spend"))
        rows = keys.join(fresh, ["household_id", "week"], "left").select(
            "household_id", "week", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
            F.coalesce("spend", F.lit(0).cast("decimal(28,2)")).alias("spend"),
            F.lit(batch_id).cast("bigint").alias("batch_id"), "week_start")
        rows.write.mode("append").partitionBy("week_start").parquet(weekly)
        batch.unpersist()
        keys.unpersist()

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_weekly(spark, weekly)
