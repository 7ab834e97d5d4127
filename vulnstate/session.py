"""Session helpers."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "vulnstate") -> SparkSession:
    """A local session configured as the library expects (UTC, adaptive execution on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors share, for intermediate tables.

    It is the one the cluster names for checkpoints. A local session without one gets a
    new temporary folder, since there all threads share the machine's disk; on a cluster
    such a folder would be local to each executor, so a missing setting is an error.
    """
    folder = checkpoint_dir(spark)
    if not folder and re.match(r"local(\[|$)", spark.sparkContext.master):
        folder = tempfile.mkdtemp(prefix="run-")
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()
