"""Where jobs keep their state: checkpoints, sink folders and written tables.

Everything goes under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster must be shared storage. Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="creditflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/creditflow/{job}-{uuid.uuid4().hex[:12]}"
