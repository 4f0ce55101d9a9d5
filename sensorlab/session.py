"""Where jobs keep the tables, models and streaming checkpoints they write.

Everything a job persists lives below the shared folder that the cluster names in
``spark.checkpoint.dir``. Only when that setting is missing and Spark runs in local
mode does a job fall back to a fresh temporary folder (and record it as the
session's checkpoint folder), which is what tests and laptops need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on local sessions if unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="sensorlab-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, kind: str, name: str) -> str:
    """A fresh, unused path ``<checkpoint>/sensorlab/<kind>/<name>-<id>`` for one run.

    Nothing is created; the writer that uses the path creates it.
    """
    return f"{checkpoint_root(spark)}/sensorlab/{kind}/{name}-{uuid.uuid4().hex[:12]}"
