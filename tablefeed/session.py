"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder used to cut lineage and to keep streaming progress."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tablefeed") -> SparkSession:
    """A local session with UTC time, AQE and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent and the session is local, a fresh folder is
    made and registered; a cluster session without the setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder on the cluster")
    # The setting is static once the session exists, so a local session
    # without it registers the folder with the context only.
    path = tempfile.mkdtemp(prefix="tablefeed-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the results of one run, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "runs", f"{name}-{uuid.uuid4().hex}")
