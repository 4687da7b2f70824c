"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests.

    On a cluster, build the session with the cluster's own settings instead; the jobs
    only rely on AQE being on and on ``spark.checkpoint.dir`` naming a shared folder.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("plyframe")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints, job outputs and stream checkpoints live under it. A local session
    without the setting gets a fresh private folder; on a cluster every machine would see
    another one, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="plyframe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job's outputs over the tables in ``source``: the same one on every run, so
    that a rerun replaces them and a stopped stream goes on."""
    return f"{checkpoint_root(spark)}/outputs/{job}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
