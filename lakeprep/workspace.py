"""Where jobs put the folders they make (raw zone, staged tables, checkpoints).

On a cluster every folder a job writes must live on shared storage, so the
root is the session's ``spark.checkpoint.dir``.  Only a local-mode session
without that setting gets a folder on the local disk, and then it is also
registered as the session's checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for the files jobs make, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="lakeprep-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs need a shared folder for the files they write"
    )


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the work root for one job run."""
    return f"{work_root(spark)}/lakeprep/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local-filesystem form of ``path`` when it is on the local disk, else None."""
    if path.startswith("file://"):
        return path[len("file://"):] or "/"
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)
