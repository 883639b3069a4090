"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "metrolens") -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, ANSI arithmetic, AQE with skew-join handling and the
    web UI switched off.  On a cluster, pass the cluster master and a
    shuffle partition count sized to the data (about 128 MB per partition).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep streaming progress, saved models and lineage cuts there.  A
    cluster must name the folder; only a local session without one gets a
    fresh folder of its own (the case in tests).
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="metrolens-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared folder, e.g. ``job_dir(spark, "models", "salary")``."""
    return os.path.join(shared_dir(spark), *parts)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for what one run of job ``name`` writes."""
    return job_dir(spark, name, uuid.uuid4().hex)
