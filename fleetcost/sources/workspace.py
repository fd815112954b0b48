"""Where jobs write the tables they publish.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir`` (the same folder used for checkpoints), so results
and stream checkpoints survive the loss of any executor. Only a local-mode
session without that setting gets a fresh private folder; a cluster session
without it is an error, because a machine-local folder would be lost.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF} to a shared folder; jobs publish their tables under it"
        )
    root = tempfile.mkdtemp(prefix="fleetcost-")
    spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for one job's output; ``fresh`` gives a new folder per run."""
    path = os.path.join(workspace_root(spark), "fleetcost", job)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path
