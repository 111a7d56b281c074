"""Shared work folder for tables, logs, staged replies and stream checkpoints.

Jobs that write (mart tables, the attempt log, streaming checkpoints) place
their files under the folder the cluster names in ``spark.checkpoint.dir``, so
every executor sees them and they survive the loss of any one machine. Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="shopflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "shopflow", f"{purpose}-{uuid.uuid4().hex[:12]}")
