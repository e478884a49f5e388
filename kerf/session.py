"""Session-level helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local-mode session (tests, a laptop) names none, a fresh local
    folder is created and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint`` and stream checkpoints work there too.  A
    cluster session must name shared storage: executors on other machines
    cannot see a local folder, so an unset setting is an error there.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for this cluster")
    local = tempfile.mkdtemp(prefix="kerf-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"
