"""Fitted state shared between jobs, stored under the session's work folder.

Entries are keyed by the job name, the data folder and the sizes and times of all
its files on whatever file system holds them, so a job reuses a fit made on the
same inputs and refits after the inputs change.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..sources import sinks
from ..sources.tables import table_path

LAYOUT = "v1"
KEY_TABLES = ("receipts", "receipt_items", "payments", "venue_details", "category_rules")


def _data_key(spark: SparkSession, data_dir: str, name: str, extra=None) -> str:
    parts = [LAYOUT, name, data_dir, json.dumps(extra, sort_keys=True)]
    parts += [f"{t}:{sinks.fingerprint(spark, table_path(data_dir, t))}" for t in KEY_TABLES]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def model_dir(spark: SparkSession, data_dir: str, name: str, extra=None) -> str:
    """Folder for the fitted state ``name`` of the data in ``data_dir``."""
    return os.path.join(session.work_root(spark), "models", f"{name}-{_data_key(spark, data_dir, name, extra)}")


def parts(spark: SparkSession, data_dir: str, name: str, build, extra=None) -> str:
    """Folder holding all parts of a fitted model of this data.

    ``build(folder)`` saves the parts.  A record that names the folder is written
    last: after a stop between two parts there is none, and the next run builds the
    model anew in another folder.
    """
    def recorded() -> DataFrame:
        folder = session.new_work_dir(spark, name)
        build(folder)
        return spark.createDataFrame([(folder,)], "folder string")

    return table(spark, data_dir, f"{name}-record", recorded, extra).first()["folder"]


def stage(spark: SparkSession, data_dir: str, name: str, fit, load, extra=None):
    """A fitted ML stage: loaded if saved for this data, else fitted by ``fit()`` and saved."""
    folder = parts(spark, data_dir, name, lambda at: fit().write().save(os.path.join(at, "stage")), extra)
    return load(os.path.join(folder, "stage"))


def table(spark: SparkSession, data_dir: str, name: str, build, extra=None) -> DataFrame:
    """A derived table: read if written for this data, else built and written."""
    return sinks.write_table_once(spark, model_dir(spark, data_dir, name, extra), build)
