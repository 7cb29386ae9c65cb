"""Session settings and the shared work folder.

Jobs that write (warehouse loads, key staging, streaming checkpoints) write
under the cluster's shared checkpoint folder, read from the session setting
``spark.checkpoint.dir``.  ``ensure_checkpoint_dir`` sets one only when the
session has none, as local runs and tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_SETTING, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder, setting ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.conf.set(CHECKPOINT_SETTING, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also registered for ``DataFrame.checkpoint``.

    On a cluster the folder must come from the session setting.  A local
    session without one (a single machine, where a local folder is shared by
    all executor threads) gets a new temporary folder.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} is not set; jobs that write need a folder every executor can reach"
            )
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="claimlens-"))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return os.path.join(shared_root(spark), "claimlens", f"{purpose}-{uuid.uuid4().hex[:12]}")


def local_session(app: str = "claimlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with settings suited to this library's jobs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
