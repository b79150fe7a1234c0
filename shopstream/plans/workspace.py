"""Where jobs keep their outputs, quarantines and streaming checkpoints.

Everything a job writes goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session, so outputs survive the loss
of any executor and every executor sees them. Each run takes a fresh,
uniquely named folder; nothing is ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When none is set and Spark runs in local mode (tests, a laptop), a fresh
    folder is made and set as the checkpoint folder. On a cluster a missing
    setting is an error: a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shopstream-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/shopstream-runs/{name}-{uuid.uuid4().hex[:12]}"
