"""Session and storage helpers.

Jobs that write intermediate or final tables put them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent and the
session runs in local mode (tests, a laptop) does :func:`shared_dir` create a private
folder and register it; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "ticketlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables and stream checkpoints written by the jobs."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or \
        spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="ticketlake-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never deleted here."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
