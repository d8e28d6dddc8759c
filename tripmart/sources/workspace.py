"""Folders for tables that a run writes as intermediate or published output.

On a cluster the only folder every executor and the driver share is the one
the session names as its checkpoint directory (``spark.checkpoint.dir``), so
work tables go below it.  A local session without one gets a fresh temporary
folder; a cluster session without one is an error, because a machine-local
folder would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a temporary one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tripmart-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tripmart/{label}-{uuid.uuid4().hex[:12]}"
