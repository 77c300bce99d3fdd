"""Streaming jobs over the receipts table: upserted receipts and weekly totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..sources.tables import table_path
from ..streaming import receipts as st


def _source(data_dir: str) -> str:
    # The file source takes a folder or a glob; a one-file glob names the table file.
    path = table_path(data_dir, "receipts")
    return path[:-1] + "[" + path[-1] + "]"


def receipt_upsert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Receipts read as a stream and upserted into a table holding each receipt's latest version."""
    out = out_dir or session.new_work_dir(spark, "receipt-upsert")
    return st.upsert_receipts(spark, _source(data_dir), os.path.join(out, "receipts"),
                              os.path.join(out, "checkpoint"))


def weekly_spend_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Household ISO-week trips, items and spend kept up to date as receipts stream in."""
    out = out_dir or session.new_work_dir(spark, "weekly-spend")
    return st.weekly_spend(spark, _source(data_dir), os.path.join(out, "receipts"), os.path.join(out, "weekly"),
                           os.path.join(out, "checkpoint"))
