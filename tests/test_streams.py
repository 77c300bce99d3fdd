"""Streaming upsert and weekly totals: batch-boundary and arrival-order independence, restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.sources import clean
from tillroll.sources.tables import read_table
from tillroll.streaming import receipts as st


def _arrivals(spark, data_dir, parts, reverse):
    """Splits the receipts into files that arrive one per micro-batch, in load order or reversed."""
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    src = os.path.join(root, "incoming")
    rows = read_table(spark, data_dir, "receipts").withColumn(
        "_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(
            F.col("date_added").desc() if reverse else F.col("date_added"), "receipt_id")))
    names = []
    for p in range(1, parts + 1):
        path = os.path.join(root, "staged", f"{p:03d}")
        rows.filter(F.col("_part") == p).drop("_part").write.parquet(path)
        names.append(path)
    os.makedirs(src)
    return root, src, names


def _release(names, src, upto):
    for i, path in enumerate(names[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(src, f"{i:03d}-{f}")):
                os.link(os.path.join(path, f), os.path.join(src, f"{i:03d}-{f}"))


def test_upsert_matches_batch_latest(spark, odd):
    want = sorted(clean.latest_receipts(read_table(spark, odd, "receipts"), st.TABLE_COLUMNS[1:], True)
                  .select(*st.TABLE_COLUMNS).collect())
    for reverse in (False, True):
        root, src, names = _arrivals(spark, odd, 6, reverse)
        _release(names, src, 3)
        table, cp = os.path.join(root, "t"), os.path.join(root, "cp")
        st.upsert_receipts(spark, src, table, cp, files_per_batch=1)
        _release(names, src, 6)
        got = st.upsert_receipts(spark, src, table, cp, files_per_batch=1)
        assert sorted(got.collect()) == want


def test_weekly_totals_match_batch(spark, odd):
    trips = clean.trips(read_table(spark, odd, "receipts"))
    want = sorted(trips.groupBy("household_id", cal.iso_week_key(F.col("receipt_date")).alias("week"))
                  .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_nbr_of_items").cast("bigint")).alias("items"),
                       F.sum("total_price").alias("spend")).collect())
    root, src, names = _arrivals(spark, odd, 5, True)
    _release(names, src, 2)
    args = (os.path.join(root, "t"), os.path.join(root, "w"), os.path.join(root, "cp"))
    st.weekly_spend(spark, src, *args, files_per_batch=1)
    _release(names, src, 5)
    got = st.weekly_spend(spark, src, *args, files_per_batch=1)
    assert sorted(got.select("household_id", "week", "trips", "items", "spend").collect()) == want


def _receipt(spark, rows):
    """Made-up receipts: (receipt_id, household_id, total, day, loaded)."""
    import datetime as dt
    import decimal
    full = [(i, h, "n", None, None, 1, 2, decimal.Decimal(t), dt.date.fromisoformat(d), None, dt.datetime.fromisoformat(a)) for i, h, t, d, a in rows]
    return spark.createDataFrame(full, st.RECEIPTS)


def _totals(df):
    return sorted((r.household_id, r.week, r.trips, float(r.spend)) for r in df.collect())


def test_corrections_move_to_another_week_and_household(spark):
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    args = [os.path.join(root, p) for p in ("in", "t", "w", "cp")]
    _receipt(spark, [(1, 7, 10, "2023-01-03", "2023-01-04"), (2, 7, 5, "2023-01-03", "2023-01-04"), (3, 8, 1, "2023-01-03", "2023-01-04")]).write.parquet(args[0])
    assert _totals(st.weekly_spend(spark, *args)) == [(7, "2023_1", 2, 15.0), (8, "2023_1", 1, 1.0)]
    _receipt(spark, [(1, 7, 10, "2023-02-08", "2023-02-09"), (3, 9, 1, "2023-01-03", "2023-02-09")]).write.mode("append").parquet(args[0])
    assert _totals(st.weekly_spend(spark, *args)) == [(7, "2023_1", 1, 5.0), (7, "2023_6", 1, 10.0), (9, "2023_1", 1, 1.0)]


def test_replay_of_a_batch_that_stopped_between_its_writes(spark):
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    args = [os.path.join(root, p) for p in ("in", "t", "w", "cp")]
    _receipt(spark, [(1, 7, 10, "2023-01-03", "2023-01-04")]).write.parquet(args[0])
    st.weekly_spend(spark, *args)
    moved = _receipt(spark, [(1, 7, 10, "2023-02-08", "2023-02-09")])
    st.merge_receipts(moved, args[1])  # the receipt log was written, the totals were not
    moved.write.mode("append").parquet(args[0])
    assert _totals(st.weekly_spend(spark, *args)) == [(7, "2023_6", 1, 10.0)]
