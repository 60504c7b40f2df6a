"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "spark.reelscope.workRoot"


def build_session(master: str = "local[*]", app_name: str = "reelscope", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    Arrow transfer, and no web UI.  Coalesced partitions stay at 256 KiB or
    more, not the 1 MiB default: the stages after a key shuffle parse nested
    text and are CPU-bound, so small inputs still spread over every core.
    On a cluster, pass the cluster's master and a shuffle partition count
    sized to the data (roughly input bytes / 128 MiB).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none (a laptop or a test), its own warehouse
    folder is used and registered as the checkpoint folder.  On a cluster that
    folder may exist on one machine only, so a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    path = warehouse.rstrip("/") + "/_reelscope_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: ``spark.reelscope.workRoot`` or a
    sub-folder of the checkpoint folder."""
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/reelscope"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job (never reused, never deleted here)."""
    return f"{work_root(spark)}/{name}/run-{os.getpid()}-{uuid.uuid4().hex[:12]}"
