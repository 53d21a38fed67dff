"""Session helpers: time zone and the shared folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so returned timestamps print as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh private
    folder, which is then registered as its checkpoint directory; a cluster
    session without a shared folder is an error, because a machine-local
    folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="loglens-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
