"""Shared working folders for jobs that write tables or cut lineage.

On a cluster the shared folder comes from the session setting
spark.checkpoint.dir, which must name storage every executor can reach.
Only a local-mode session without that setting gets a local temporary
folder, since there every task runs on the same machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for DataFrame.checkpoint()."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="paymart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/paymart-work/{name}-{uuid.uuid4().hex[:12]}"
