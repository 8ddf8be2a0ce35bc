"""Session helpers: the shared folder for written tables and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Intermediate tables and default job outputs live here, and ``DataFrame.checkpoint``
    writes under it.  Spark's per-session subfolder of the configured folder is used, so
    concurrent sessions never append to the same table folder (they would share its
    staging folder); pass an explicit output root to keep tables across sessions.  The
    cluster owns the setting; only a local session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        # A local session runs every task on this machine, so a local folder is shared.
        folder = tempfile.mkdtemp(prefix="velocast-ckpt-")
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that all executors can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder for one run's intermediate table."""
    return f"{shared_dir(spark)}/velocast-scratch/{name}-{uuid.uuid4().hex}"


def tables_root(spark: SparkSession) -> str:
    """Default root for the tables that jobs write under their own names."""
    return f"{shared_dir(spark)}/velocast-tables"


def local_session(app_name: str = "velocast", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A ``local[cores]`` session for tests and single-machine runs.

    A checkpoint folder is created only when the session has none, which is the case for
    a bare local install; a configured cluster keeps its own.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("VELOCAST_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="velocast-ckpt-"))
    return spark
