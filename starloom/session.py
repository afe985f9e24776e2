"""Session helpers: where shared scratch output goes, and table reading.

Intermediate tables and checkpoints must live in storage every executor can
reach. The location is taken from the session: ``starloom.work.dir`` if set,
else the cluster's checkpoint folder (``spark.checkpoint.dir``). Only when
neither is set in a local-mode session (a test, a laptop run) is a private
temporary folder used; on a cluster that is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Inputs of this many splits are read as they are; fewer splits hold at most a few GB.
SMALL_SPLITS = 16
WORK_DIR_CONF = "starloom.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private one only if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured and spark.conf.get(WORK_DIR_CONF, None):
        configured = spark.conf.get(WORK_DIR_CONF).rstrip("/") + "/checkpoints"
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir (or starloom.work.dir) to storage shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="starloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables this library writes when the caller names none."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/starloom-work"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run's output."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its scan yields fewer tasks.

    A small input stored as one Parquet row group is read by a single task, so
    all row-wise work on it would run on one core. Inputs of ``SMALL_SPLITS`` or
    more are returned unchanged, however many cores there are: no extra shuffle.
    Computing the split count plans the scan but runs no job.
    """
    target = min(df.sparkSession.sparkContext.defaultParallelism, SMALL_SPLITS)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
