"""Where stored layers live: a folder under the session's shared checkpoint directory."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names as ``spark.checkpoint.dir``.

    On a cluster the setting must be present: stored layers must live on
    storage every executor reaches.  Only a local-mode session without the
    setting (a test or a laptop run) gets a fresh folder of its own, which is
    then registered as the session's checkpoint directory.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="workpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession, source_dir: str, name: str = "workpulse") -> str:
    """A store folder for one source directory, under the shared checkpoint directory."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/{name}/{tag}"
