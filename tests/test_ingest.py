"""Ingest and quarantine against check SQL, and reruns that leave the same tables."""

import os
import tempfile

import pytest
from tillroll.plans import ingest
from tillroll.sources import sinks

from .oracle import assert_matches


def test_rerun_and_resume_give_same_tables(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-test-"), "ingest")
    first = sorted(ingest.receipt_ingest(spark, odd, out).collect())
    counts = {n: spark.read.parquet(os.path.join(out, n)).count()
              for n in ("receipts", "receipt_items", "payments", "quarantine")}
    with pytest.raises(FileExistsError):
        ingest.receipt_ingest(spark, odd, out, resume=False)
    again = sorted(ingest.receipt_ingest(spark, odd, out + "-again").collect())
    assert again == first
    resumed = sorted(ingest.receipt_ingest(spark, odd, out, resume=True).collect())
    assert resumed == first
    for n, c in counts.items():
        assert spark.read.parquet(os.path.join(out, n)).count() == c
    held = spark.read.parquet(os.path.join(out, "quarantine"))
    bad_lines = held.filter("source_table = 'receipt_items'").select("row_id")
    clean_lines = spark.read.parquet(os.path.join(out, "receipt_items"))
    assert clean_lines.join(bad_lines, clean_lines.item_id == bad_lines.row_id).count() == 0


def test_resume_after_a_write_that_stopped_halfway(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-test-"), "ingest")
    want = sorted(ingest.receipt_ingest(spark, odd, out + "-whole").collect())
    # Made for the test: what a stopped write leaves is a folder without a success marker.
    spark.range(5).write.parquet(os.path.join(out, "receipt_summary"))
    os.remove(os.path.join(out, "receipt_summary", "_SUCCESS"))
    assert sorted(ingest.receipt_ingest(spark, odd, out).collect()) == want
    assert sinks.table_at(spark, os.path.join(out, "receipt_summary")) == (os.path.join(out, "receipt_summary-2"), True)
