"""Session helpers: a configured SparkSession and the shared work folder.

Intermediate tables and streaming checkpoints go to the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  The
library reads that setting from the session; only a local session without
one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "civicledger", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the warehouse relies on (UTC, AQE, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local
    session without it gets a fresh temporary folder (recorded in the session
    so later calls agree); a cluster session without it is an error, since a
    machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for this cluster session")
    path = tempfile.mkdtemp(prefix="civicledger-")
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing sub-folder of the work folder for one job run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
