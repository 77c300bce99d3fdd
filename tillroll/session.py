"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew-join
# splitting, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app)
    settings = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the driver JVM runs every task.
            settings["spark.driver.memory"] = "12g"
    for key, value in {**settings, **(conf or {})}.items():
        builder = builder.config(key, value)
    return ship_package(builder.getOrCreate())


def ship_package(spark: SparkSession) -> SparkSession:
    """Sends this package to the session's Python workers, once per application, so
    that functions that run in them find it wherever the job was started."""
    package = Path(__file__).parent
    name = f"{package.name}-package.zip"
    if not any(str(f).endswith(name) for f in spark.sparkContext._python_includes):
        archive = os.path.join(tempfile.mkdtemp(prefix=f"{package.name}-"), name)
        with zipfile.ZipFile(archive, "w") as z:
            for f in sorted(package.rglob("*")):
                if f.suffix in (".py", ".sql"):
                    z.write(f, f.relative_to(package.parent))
        spark.sparkContext.addPyFile(archive)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh private folder (set on the session so later calls
    agree); on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work root for one run."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Computes ``df`` once and cuts its lineage with a reliable checkpoint in the
    shared work folder, for inputs read by several fitting passes."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
